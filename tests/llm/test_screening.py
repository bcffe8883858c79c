import pytest

from riskloom.llm import screening
from riskloom.llm.screening import split_by_bloom_filter


def collect_ids_per_part(parts) -> list[list[int]]:
    return [sorted(part.toArrow()["id"].to_pylist()) for part in parts]


@pytest.mark.parametrize(
    ("max_bits", "most_strays"), [(1 << 29, 0.02), (1 << 15, 0.25)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bits, most_strays
):
    monkeypatch.setattr(screening, "MAX_BLOCKS", max_bits // screening.BLOCK_BITS)
    candidate_ids, rejected_ids = collect_ids_per_part(
        split_by_bloom_filter(
            spark.range(100_000), spark.range(0, 100_000, 10), "id", 10_000
        )
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(100_000))
    assert all(row_id % 10 for row_id in rejected_ids)
    assert len(candidate_ids) - 10_000 < most_strays * 90_000


def test_preserves_null_keys_duplicate_rows_and_conflicting_column_names(spark):
    df = spark.range(6).selectExpr(
        "id % 3 AS id", "nullif(id % 3, 0) AS key", "1 AS row", "2 AS screen_block"
    )
    parts = split_by_bloom_filter(df, df.filter("id < 2"), "key", 4)
    assert collect_ids_per_part(parts) == [[0, 0, 1, 1], [2, 2]]
    assert [part.columns for part in parts] == [df.columns] * 2


def test_rejects_all_rows_without_keys_and_passes_all_rows_above_max_keys(spark):
    df = spark.range(3)
    assert collect_ids_per_part(split_by_bloom_filter(df, df.limit(0), "id", 0)) == [
        [],
        [0, 1, 2],
    ]
    assert collect_ids_per_part(
        split_by_bloom_filter(df, df.limit(1), "id", screening.MAX_KEYS + 1)
    ) == [[0, 1, 2], []]
