import random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from riskloom.operators import history
from riskloom.operators.cards import CardMeans
from riskloom.runtime import create_local_df

SCHEMA = "transaction_dt bigint, transaction_id bigint, card1 bigint"


def largest_partition_share(df, column: str) -> float:
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id()).agg(count(column)).collect()
    ]
    return max(sizes) / sum(sizes)


def test_trailing_mean_window_is_capped_at_six_rows(spark):
    df = spark.range(1, 8).selectExpr(
        "0L AS transaction_dt", "id AS transaction_id", "array(double(id)) AS features"
    )
    means = sorted(
        history.with_trailing_means(df).select("n_in_frame", "feature_means").collect()
    )
    assert means == [
        (1, [1]),
        (2, [1.5]),
        (3, [2]),
        (4, [2.5]),
        (5, [3]),
        (6, [3.5]),
        (6, [4.5]),
    ]


@pytest.fixture
def lopsided(spark):
    """Return skewed payments: half belong to one card, and all share the same timestamp."""
    df = spark.range(0, 4000, numPartitions=16)
    return df.selectExpr(
        "0L AS transaction_dt",
        "id AS transaction_id",
        "IF(id % 2 = 0, -1, id DIV 20) AS card1",
    )


def test_card_means_are_numerically_stable_for_extreme_amounts(spark):
    amounts = [(1, 1e14), (1, 0.01), (1, -1e14), (2, 1e300), (2, 3e300)]
    means = CardMeans.fit(
        create_local_df(spark, amounts, "card1 bigint, transaction_amt double")
    )
    assert dict(means.table.drop("n_payments").collect()) == pytest.approx(
        {1: 0.01 / 3, 2: 2e300}, rel=1e-12
    )
