import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from riskloom.llm import jobs
from riskloom.llm.__main__ import main
from riskloom.llm.jobs_sql import BASE_RULE_COUNTS
from riskloom.sources.tables import read_table, write_table
from tests.llm.test_simhash import plain_fingerprint, reachability_matrix
from tests.support import run_sql, read_arrow_table


def count_doc_ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def content_of(row: dict) -> bytes:
    return (row["text"] or "").encode()


def latest_id_per_text(rows: list[dict]) -> Counter:
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"])
    )
    return Counter(
        {content_of(row).lower(): row["doc_id"] for row in sorted_rows}.values()
    )


def min_id_per_component(rows: list[dict]) -> Counter:
    components = np.unique(
        reachability_matrix(
            np.array([plain_fingerprint(row["text"]) for row in rows], np.uint64)
        ),
        axis=0,
    )
    return Counter(
        min(
            {rows[i]["doc_id"] for i in np.flatnonzero(component)} - {None},
            default=None,
        )
        for component in components
    )


def test_each_stage_processes_full_output_of_previous_stage(spark, odd_data, tmp_path):
    docs = read_table(spark, odd_data, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, odd_data), f"{tmp_path}/{name}")
        stage_outputs.append(docs.toArrow().to_pylist())
    filtered, exact_deduped, near_deduped, mixed, encoded = stage_outputs

    original = read_arrow_table(odd_data, "documents").to_pylist()
    assert all(row in original for rows in stage_outputs[:-1] for row in rows)
    assert len(original) > len(filtered) > len(exact_deduped) > len(near_deduped)
    expected_filtered = run_sql(
        f"FROM ({BASE_RULE_COUNTS}) WHERE NOT base_failed", odd_data
    ).to_pylist()
    assert count_doc_ids(filtered) == count_doc_ids(expected_filtered)
    assert count_doc_ids(exact_deduped) == latest_id_per_text(filtered)
    assert count_doc_ids(near_deduped) == min_id_per_component(exact_deduped)
    before_mix, after_mix = (
        Counter(map(content_of, rows)) for rows in (near_deduped, mixed)
    )
    assert after_mix.keys() <= before_mix.keys() and max(after_mix.values()) == 2
    n_words_before, n_words_after = (
        sum(len(text.split()) for text in texts.elements())
        for texts in (before_mix, after_mix)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.1)
    expected_digests = Counter(
        (row["doc_id"], hashlib.sha256(content_of(row)).hexdigest()) for row in mixed
    )
    assert (
        Counter((row["doc_id"], row["decoded_sha256"]) for row in encoded)
        == expected_digests
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.document_languages,
        jobs.page_texts,
        jobs.token_counts,
        jobs.quality_scores,
        jobs.document_shards,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_tables_give_empty_results(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_cli_writes_result_and_side_output(spark, small_data, tmp_path):
    main(["document_shards", "--input", small_data, "--output", str(tmp_path)])
    counts = {
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("result", "documents")
    }
    assert counts == {read_arrow_table(small_data, "documents").num_rows}


def test_cli_does_not_overwrite_existing_result(spark, small_data, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/result")
    with pytest.raises(SystemExit):
        main(["token_counts", "--input", small_data, "--output", str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
