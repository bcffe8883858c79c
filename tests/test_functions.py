import pytest
from pyspark.sql.functions import col

from riskloom.functions import decisions, fragments, payments
from riskloom.runtime import create_local_df
from tests.awkward import EDGE_CASE_TEXTS


def evaluate(spark, data_type, values, column_fn):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_hour_and_day_wrap_for_negative_timestamps(spark):
    times = [-1, 0, 3599, 3600, 86400, 604799, 2**62]
    assert evaluate(spark, "bigint", times, payments.hour_of_day) == [
        t // 3600 % 24 for t in times
    ]
    assert evaluate(spark, "bigint", times, payments.day_of_week) == [
        t // 86400 % 7 for t in times
    ]


def test_amount_features_at_boundary_values(spark):
    amounts = [-1.0, 0.0, 500.0, 1200.0, None]
    assert evaluate(spark, "double", amounts, payments.is_high_value) == [
        0,
        0,
        0,
        1,
        None,
    ]
    assert evaluate(spark, "double", amounts, lambda x: payments.clip(x, 0, 1000)) == [
        0,
        0,
        500,
        1000,
        None,
    ]
    assert evaluate(spark, "double", amounts[:2], payments.log_amount) == [None, 0]


def test_risk_level_and_prediction_thresholds_are_exclusive_by_default(spark):
    scores = [0.5, 0.50001, 0.8, 0.80001]
    assert evaluate(spark, "double", scores, decisions.risk_level) == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]
    assert evaluate(spark, "double", scores, decisions.prediction) == [0, 1, 1, 1]
    assert evaluate(
        spark, "double", scores, lambda x: decisions.prediction(x, 0.8, inclusive=True)
    ) == [0, 0, 1, 1]
    assert evaluate(
        spark, "double", scores, lambda x: decisions.prediction(x, None)
    ) == [0, 0, 0, 0]


def test_literals_round_trip_through_sql_parser(spark):
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308]
    literals = [*map(fragments.text, EDGE_CASE_TEXTS), *map(fragments.double, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [
        *EDGE_CASE_TEXTS,
        *numbers,
    ]


@pytest.mark.parametrize("name", ["a b", "a.b", "a`b", "select"])
def test_any_column_name_can_be_quoted(spark, name):
    assert spark.range(1).toDF(name).selectExpr(fragments.number(name)).first()[0] == 0
