import re
import struct

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from xxhash import xxh64_intdigest

from riskloom.llm import jobs, sharding
from riskloom.runtime import create_local_df
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, get_query_plan, read_arrow_table

SHARD_ASSIGNMENT_SCHEMA = "doc_id long, n_bytes long, depth int, shard string, shard_bytes long, shard_docs long, oversized boolean"


def reference_shard_assignments(docs: list[dict], max_bytes: int) -> list[tuple]:
    def to_hashed_entry(doc: dict) -> tuple:
        text = (doc["text"] or "").encode()
        key = text if doc["doc_id"] is None else struct.pack("<q", doc["doc_id"])
        return f"{xxh64_intdigest(key, 42):064b}", doc["doc_id"], len(text)

    assignments = []
    buckets = [("", list(map(to_hashed_entry, docs)))]
    while buckets:
        prefix, members = buckets.pop()
        total_bytes = sum(size for _, _, size in members)
        if total_bytes > max_bytes and len({bits for bits, _, _ in members}) > 1:
            buckets += [
                (prefix + bit, [m for m in members if m[0].startswith(prefix + bit)])
                for bit in "01"
            ]
        else:
            shard = (
                len(prefix),
                f"h{prefix}",
                total_bytes,
                len(members),
                total_bytes > max_bytes,
            )
            assignments += [(doc_id, size, *shard) for _, doc_id, size in members]
    return assignments


def test_shards_match_reference_hash_prefix_split_and_preserve_all_rows(
    spark, odd_data, tmp_path
):
    assignments_df = jobs.document_shards(
        spark, odd_data, str(tmp_path), max_bytes=40_000
    )
    expected = reference_shard_assignments(
        read_arrow_table(odd_data, "documents").to_pylist(), 40_000
    )
    assert_same_rows(
        assignments_df, create_local_df(spark, expected, SHARD_ASSIGNMENT_SCHEMA)
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(assignments_df))

    written_df = spark.read.parquet(f"{tmp_path}/documents").drop("shard")
    assert_same_rows(written_df, read_table(spark, odd_data, "documents").drop("shard"))
    for shard in spark.read.parquet(f"{tmp_path}/manifest").collect():
        (file,) = tmp_path.glob(f"documents/shard={shard.shard}/*.parquet")
        sizes = [
            len((text or "").encode())
            for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert (sum(sizes), len(sizes)) == (shard.shard_bytes, shard.shard_docs)
        assert sum(sizes) <= 40_000 or len(sizes) == 1


def test_small_corpus_uses_one_shard_and_write_refuses_to_overwrite(spark, tmp_path):
    shards = sharding.Shards.plan(
        spark.range(5).selectExpr("id AS doc_id", "'é' AS text"), max_bytes=10
    )
    assert shards.manifest().collect() == [(0, "h", 10, 5, False)]
    shards.write(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        shards.write(str(tmp_path))
