import math
import re

import numpy as np
import pytest

from riskloom.operators import joins
from riskloom.operators.joins import attach_identity
from riskloom.operators.preparation import Preparation
from riskloom.operators.scaling import assemble_features
from riskloom.plans import datasets, preparing
from riskloom.plans.preparing_sql import PREPARE_PAYMENTS
from riskloom.runtime import create_local_df
from riskloom.schema import MissingInputError
from riskloom.sources.csv_tables import read_export
from tests.awkward import copy_with_transforms
from tests.support import (
    assert_same_rows,
    get_query_plan,
    read_report,
    run_sql,
    read_arrow_table,
)

# Synthetic payments, small enough to compute the expected output by hand.
PAYMENTS_CSV = """TransactionID,isFraud,TransactionDT,TransactionAmt,card1,channel,count1,sparse1
1,0,86400,100.0,1001,web,1,9
2,0,89999,500.0,1001,POS,2,
3,1,90000,1200.0,1001,,3,NA
4,0,172799,20.0,1002,app,10,
5,1,604800,501.0,1002,web,,9
6,0,694800,0.0,,web,NaN,
"""
IDENTITY_CSV = (
    "TransactionID,device,id_score\n1,mobile,-5\n3,desktop,\n5,mobile,0\n99,desktop,1\n"
)


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    (data_dir / "payments.csv").write_text(PAYMENTS_CSV)
    (data_dir / "payment_identity.csv").write_text(IDENTITY_CSV)
    preparing.prepare_payments(spark, str(data_dir), str(data_dir / "out"))
    return data_dir / "out"


def test_preparation_matches_hand_computed_values(spark, prepared):
    processed = spark.read.parquet(f"{prepared}/processed")
    assert processed.columns[3:8] == [
        "transaction_amt",
        "card1",
        "channel",
        "count1",
        "device",
    ]
    assert [row[4:] for row in sorted(processed.collect())] == [
        (1001, 3, 1, 1, 0, 1, 0, pytest.approx(math.log(101)), -350),
        (1001, 0, 2, 2, 0, 1, 0, pytest.approx(math.log(501)), 50),
        (1001, 2, 3, 0, 1, 1, 1, pytest.approx(math.log(1201)), 750),
        (1002, 1, 10, 2, 23, 1, 0, pytest.approx(math.log(21)), -240.5),
        (1002, 3, 2.5, 1, 0, 0, 1, pytest.approx(math.log(502)), 240.5),
        (1001, 3, 2.5, 2, 1, 1, 0, 0, -450),
    ]


def test_preparation_writes_csv_export_sample_and_report(spark, prepared):
    processed = spark.read.parquet(f"{prepared}/processed")
    assert_same_rows(
        read_export(spark, f"{prepared}/processed.csv", processed.schema), processed
    )
    assert_same_rows(spark.read.parquet(f"{prepared}/sample"), processed)
    report = read_report(prepared)
    assert [tuple(shape.values()) for shape in report["shapes"].values()] == [
        (6, 8),
        (4, 3),
        (6, 10),
        (6, 8),
        (6, 13),
    ]
    assert [(row["class_name"], row["n_payments"]) for row in report["classes"]] == [
        ("Legit", 4),
        ("Fraud", 2),
    ]


def test_saved_state_handles_unseen_categories_and_cards(spark, prepared):
    schema = """transaction_id bigint, is_fraud int, transaction_dt bigint, transaction_amt double, card1 bigint,
                channel string, count1 double, device string"""
    unseen_df = create_local_df(
        spark, [(7, None, 0, 400.0, 5, "kiosk", float("nan"), None)], schema
    )
    preparation = Preparation.load(spark, f"{prepared}/state")
    row = preparation.transform(unseen_df).first()
    assert preparation.transform(unseen_df.drop("is_fraud")).first() == row
    assert (row.is_fraud, row.channel, row.count1, row.device) == (None, 4, 2.5, 2)
    assert row.amt_vs_mean == pytest.approx(400 - 2321 / 6)
    with pytest.raises(MissingInputError, match="count1"):
        preparation.transform(unseen_df.drop("count1"))
    with pytest.raises(MissingInputError, match="is_fraud, card1"):
        Preparation.fit(unseen_df.drop("is_fraud", "card1"))


def test_handles_table_without_string_or_identity_columns(spark):
    columns = (
        "id AS transaction_id",
        "0 AS is_fraud",
        "id AS transaction_dt",
        "id AS transaction_amt",
        "1 AS card1",
    )
    payments = spark.range(3).selectExpr(*columns)
    processed = Preparation.fit(payments).transform(payments)
    assert [row.amt_vs_mean for row in sorted(processed.collect())] == [-1, 0, 1]


def test_large_card_ids_keep_precision_and_sparse_columns_are_not_joined(spark):
    schema = "transaction_id long, is_fraud int, transaction_dt long, transaction_amt double, card1 long, rare double"
    cards = [2**53, 2**53 + 1, 2**53 + 2, None]
    payments = create_local_df(
        spark,
        [(key, 0, key, 100.0 * key, card, None) for key, card in enumerate(cards)],
        schema,
    )
    preparation, joined = preparing.fit_preparation(
        payments, payments.select("transaction_id", "rare")
    )
    assert joined.columns == payments.columns[:-1]
    processed = sorted(preparation.transform(joined, with_card_key=True).collect())
    assert [row.amt_vs_mean for row in processed] == [0, -100, 0, 100]
    assert [row.card_key for row in processed] == [*cards[:3], 2**53 + 1]


def test_dropped_card_column_is_still_the_grouping_key_for_means(
    spark, small_data, tmp_path
):
    def make_card_column_sparse(rows):
        return [
            row | {"card1": None} if i % 3 else row for i, row in enumerate(rows[:90])
        ]

    data_dir = copy_with_transforms(
        small_data,
        tmp_path,
        payments=make_card_column_sparse,
        payment_identity=lambda _: [],
    )
    assert_same_rows(
        preparing.prepare_payments(spark, data_dir), run_sql(PREPARE_PAYMENTS, data_dir)
    )


def test_approx_medians_are_within_rank_error(spark, medium_data):
    payments = read_arrow_table(medium_data, "payments").to_pandas()
    estimates = preparing.approx_column_medians(spark, medium_data).collect()
    assert len(estimates) == len(payments.select_dtypes("number").columns) - 2
    for name, n_non_null, estimate in estimates:
        values = payments[name].dropna().to_numpy()
        assert n_non_null == len(values) and (estimate is None) == (n_non_null == 0)
        assert (
            not n_non_null
            or max(np.sum(values < estimate), np.sum(values > estimate))
            <= 0.501 * n_non_null + 1
        )


def test_error_names_missing_table_or_feature_column(spark, small_data, tmp_path):
    spark.read.parquet(f"{small_data}/payments.parquet").drop("v12").write.parquet(
        f"{tmp_path}/payments.parquet"
    )
    with pytest.raises(MissingInputError, match="model_features"):
        datasets.model_input_vectors(spark, str(tmp_path))
    spark.read.parquet(f"{small_data}/model_features.parquet").write.parquet(
        f"{tmp_path}/model_features.parquet"
    )
    with pytest.raises(MissingInputError, match="v12"):
        datasets.model_input_vectors(spark, str(tmp_path))


def test_identity_table_is_not_broadcast_when_only_its_file_size_is_small(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    spark.range(5000).toDF("transaction_id").write.parquet(f"{tmp_path}/identity")
    joined = attach_identity(
        spark.range(6000).toDF("transaction_id"),
        spark.read.parquet(f"{tmp_path}/identity"),
    )
    assert len(joined.collect()) == 6000 and "Broadcast" not in get_query_plan(joined)


def test_wide_schema_codegen_stays_within_jit_method_size_limit(
    spark, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    names = (
        "transaction_id",
        "is_fraud",
        "transaction_dt",
        "transaction_amt",
        "card1",
        *(f"v{i}" for i in range(70)),
    )
    session.range(2).selectExpr(*(f"id AS {name}" for name in names)).write.parquet(
        f"{tmp_path}/payments"
    )
    payments = session.read.parquet(f"{tmp_path}/payments")
    preparation = Preparation.fit(payments)
    processed = preparation.transform(payments)
    for df in (processed, processed.select(assemble_features(preparation.features))):
        df.explain("codegen")
        assert (
            max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            <= 8000
        )


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(6400, 200), (8000, 200), (8010, 801)])
def test_identity_join_avoids_sort_based_shuffle_while_hash_tables_fit(
    spark, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HASH_TABLE_BYTES", 10 * (joins.BYTES_PER_ENTRY + 8))
    joined = attach_identity(
        spark.range(9000).toDF("transaction_id"),
        spark.range(n_rows).toDF("transaction_id"),
    )
    assert set(
        re.findall(
            r"hashpartitioning\(transaction_id#\w+, (\d+)\)", get_query_plan(joined)
        )
    ) == {str(n_tasks)}
