import numpy as np
import pytest

from riskloom.operators import sampling
from riskloom.operators.selection import order_statistics
from riskloom.plans import datasets
from riskloom.runtime import create_local_df
from tests.support import as_pandas, assert_same_rows, read_arrow_table


def test_order_statistics_preserve_bigint_precision(spark):
    values = [-(2**63), -(2**63) + 1, -(2**63) + 2, 0, *range(2**63 - 9, 2**63)]
    df = create_local_df(spark, [(value,) for value in values], "x bigint")
    assert order_statistics(df, ["x"], lambda sizes: [list(range(sizes[0]))]) == (
        [len(values)],
        [values],
    )


def test_sample_has_exact_size_is_uniform_and_is_saved_with_all_columns(
    spark, medium_data, tmp_path
):
    sample = as_pandas(datasets.sample_payments(spark, medium_data, str(tmp_path)))
    payments = read_arrow_table(medium_data, "payments").to_pandas()
    assert (
        len(sample)
        == sample.transaction_id.nunique()
        == len(sample.merge(payments))
        == 10_000
    )
    assert spark.read.parquet(f"{tmp_path}/sample").columns == list(payments.columns)
    assert sample.is_fraud.mean() == pytest.approx(payments.is_fraud.mean(), abs=0.02)
    for column in ("transaction_dt", "transaction_amt"):
        is_sampled = payments.sort_values(
            [column, "transaction_id"]
        ).transaction_id.isin(sample.transaction_id)
        assert all(
            2300 <= quartile.sum() <= 2700
            for quartile in np.array_split(is_sampled.to_numpy(), 4)
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000).toDF("transaction_id")
    sample = sampling.sample_exact(df, 37)
    assert_same_rows(sampling.sample_exact(df.repartition(5), 37), sample)
    assert set(sampling.sample_exact(df, 37, seed=1).collect()) != set(sample.collect())
    assert [sampling.sample_exact(df, n).count() for n in (0, 1, 999, 1000, 5000)] == [
        0,
        1,
        999,
        1000,
        1000,
    ]


def test_sample_size_is_exact_with_duplicate_rows(spark):
    assert (
        sampling.sample_exact(
            spark.range(900).selectExpr("id % 3 AS x"), 400, key=None
        ).count()
        == 400
    )


@pytest.mark.parametrize("seed", [4, 42])
def test_duplicate_rows_are_sampled_independently(spark, monkeypatch, seed):
    monkeypatch.setattr(sampling, "COPIES_PER_LOT", 777)
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS x")
    counts = as_pandas(
        sampling.sample_exact(df, 10_000, key=None, seed=seed)
    ).x.value_counts()
    assert (
        counts.sum() == 10_000
        and 3200 <= counts[0] <= 3470
        and counts.drop(0).max() == 1
    )


@pytest.mark.parametrize(
    "sizes, quotas",
    [([95, 5], [19, 1]), ([7, 4], [2, 1]), ([3, 0], [1, 0]), ([0, 0], [0, 0])],
)
def test_class_quotas(sizes, quotas):
    assert sampling.allocate_class_quotas(sizes, 0.2) == quotas


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, awkward_data):
    split_df = datasets.stratified_split(spark, awkward_data)
    rows = as_pandas(split_df).sort_values("transaction_id")
    held_out = rows.data_split == "test"
    assert held_out.sum() == -(-len(rows) // 5)
    assert held_out.groupby(
        rows.is_fraud
    ).sum().tolist() == sampling.allocate_class_quotas(
        rows.groupby("is_fraud").size(), 0.2
    )
    assert all(
        0.15 <= half.mean() <= 0.25 for half in np.array_split(held_out.to_numpy(), 2)
    )
    assert_same_rows(
        sampling.with_stratified_split(split_df.drop("data_split").repartition(7)),
        split_df,
    )


@pytest.mark.parametrize("n", [0, 1, 10, 103])
def test_chronological_split_is_exact_with_tied_timestamps(spark, n):
    df = spark.range(n).selectExpr(
        "id AS transaction_id", "id DIV 50 AS transaction_dt"
    )
    split_df, sizes = sampling.split_chronologically(df.repartition(3))
    n_train_val = 8 * n // 10
    assert sizes == {
        "train": 9 * n_train_val // 10,
        "validation": n_train_val - 9 * n_train_val // 10,
        "test": n - n_train_val,
    }
    assert [row.data_split for row in sorted(split_df.collect())] == [
        name for name in sizes for _ in range(sizes[name])
    ]
