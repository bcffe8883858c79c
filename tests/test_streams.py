"""Test streaming jobs with out-of-order and duplicate deliveries, restarting from persisted state on each run."""

from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.models.saved import NETWORKS_TABLE, TREES_TABLE, SavedModels
from riskloom.operators.batches import deduplicate_within_batches
from riskloom.plans.ingest_sql import CSV_INGEST
from riskloom.plans.scores import Deployment
from riskloom.runtime import get_shared_dir
from riskloom.sources import files
from riskloom.sources.batch_tables import BatchTable
from riskloom.sources.deliveries import split_by_key
from riskloom.sources.tables import read_table
from riskloom.streaming import decisions, intake, monitors, results_sql
from riskloom.streaming.identity import IdentityJoin, stream_identity_join
from riskloom.streaming.inbox import LandingZone
from tests.awkward import copy_with_transforms
from tests.support import as_pandas, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def saved(spark, awkward_data) -> SavedModels:
    return SavedModels.load(spark, awkward_data, TREES_TABLE, NETWORKS_TABLE)


@pytest.fixture
def shuffled_feed(spark, awkward_data, tmp_path):
    """Return a generator that yields the feed stream after each delivery.

    Record versions arrive out of order, and the first delivery is sent twice.
    """
    feed_df = read_table(spark, awkward_data, "payment_feed")
    landing_zone = LandingZone(spark, f"{tmp_path}/inbox", feed_df.schema)
    splits = split_by_key(feed_df, "received_dt", 3)

    def generate_streams():
        for delivery_df in (splits[0], splits[1], splits[2].union(splits[0])):
            landing_zone.deliver(delivery_df)
            yield landing_zone.stream()

    return generate_streams()


def assert_matches_sql(actual_df, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_hourly_fraud_rate_does_not_leak_rdd_checkpoints(
    spark, awkward_data, shuffled_feed, tmp_path
):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    checkpoints_before = set(shared_dir.glob("**/rdd-*"))
    for feed_stream in shuffled_feed:
        monitor = monitors.HourlyFraudRate(spark, str(tmp_path))
        monitor.start(feed_stream).awaitTermination()
    assert_matches_sql(monitor.read(), results_sql.HOURLY_FRAUD_RATE, awkward_data)
    assert set(shared_dir.glob("**/rdd-*")) <= checkpoints_before


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (monitors.stream_hourly_fraud_rate, results_sql.HOURLY_FRAUD_RATE),
        (stream_identity_join, results_sql.ENRICHED_MESSAGES),
        (intake.stream_csv_ingest, results_sql.CSV_LEDGER),
    ],
    ids=["hourly", "identity", "csv"],
)
def test_rerun_processes_all_new_and_late_arriving_records(
    spark, awkward_data, tmp_path, job, sql
):
    def sample_alternate_rows(rows):
        return [
            row for i, row in enumerate(rows[:-3]) if i % 2 or row.get("line_no") == 1
        ]

    transforms = dict.fromkeys(
        ("payment_feed", "payment_identity", "payment_csv"), sample_alternate_rows
    )
    job(
        spark,
        copy_with_transforms(awkward_data, tmp_path, **transforms),
        f"{tmp_path}/out",
    )
    assert_matches_sql(job(spark, awkward_data, f"{tmp_path}/out"), sql, awkward_data)


def test_card_risk_matches_reference_sql(saved, awkward_data, shuffled_feed, tmp_path):
    for feed_stream in shuffled_feed:
        monitor = monitors.CardRisk(saved, str(tmp_path))
        monitor.start(feed_stream).awaitTermination()
    assert_matches_sql(monitor.read(), results_sql.CARD_RISK, awkward_data)


def test_alert_stream_recovers_from_failure_after_batch_is_published(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_publish_once = files.publish_once

    def fail_after_publish(session, path, write):
        original_publish_once(session, path, write)
        if path.endswith("alerts/batch_no=0"):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(files, "publish_once", fail_after_publish)
        decisions.stream_fraud_alerts(spark, awkward_data, str(tmp_path))
    feed_df = read_table(spark, awkward_data, "payment_feed")
    LandingZone(spark, f"{tmp_path}/inbox", feed_df.schema).deliver(feed_df)
    recovered_df = decisions.stream_fraud_alerts(spark, awkward_data, str(tmp_path))
    assert_matches_sql(recovered_df, results_sql.FRAUD_ALERTS, awkward_data)


def test_hot_keys_are_deduplicated_before_shuffle(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE 9223372036854775807 - id END AS transaction_id"
    skewed_df = spark.range(0, 900, numPartitions=3).selectExpr(
        key_expr, "id % 2 AS received_dt", "array(1D) AS features"
    )
    deduplicated_df = deduplicate_within_batches(
        skewed_df, ["transaction_id", "received_dt"]
    )
    assert_same_rows(deduplicated_df.distinct(), skewed_df.distinct())
    assert deduplicated_df.where("transaction_id = 7").count() == 3 * 2


def test_identity_join_handles_early_and_late_identity_rows(
    spark, awkward_data, shuffled_feed, tmp_path
):
    identity_df = read_table(spark, awkward_data, "payment_identity")
    landing_zone = LandingZone(spark, f"{tmp_path}/identity", identity_df.schema)
    for feed_stream, delivery_df in zip(
        shuffled_feed, split_by_key(identity_df, "device_info", 3)
    ):
        landing_zone.deliver(delivery_df)
        identity_join = IdentityJoin(
            spark, str(tmp_path), feed_stream.schema, identity_df.schema
        )
        identity_join.start(feed_stream, landing_zone.stream()).awaitTermination()
    assert_matches_sql(
        identity_join.read(), results_sql.ENRICHED_MESSAGES, awkward_data
    )


def test_identity_stream_recovers_from_mid_batch_failure(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_append = BatchTable.append

    def fail_after_join_inputs_are_written(table, batch_no, df):
        if batch_no == 1 and table.folder.endswith("enriched"):
            raise InterruptedError
        return original_append(table, batch_no, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchTable, "append", fail_after_join_inputs_are_written)
        stream_identity_join(spark, awkward_data, str(tmp_path))
    recovered_df = stream_identity_join(spark, awkward_data, str(tmp_path))
    assert_matches_sql(recovered_df, results_sql.ENRICHED_MESSAGES, awkward_data)


def test_csv_stream_recovers_from_mid_batch_failure(
    spark, awkward_data, tmp_path, monkeypatch
):
    original_append = BatchTable.append

    def fail_on_ledger_append(table, batch_no, df):
        if table.folder.endswith("ledger"):
            raise InterruptedError
        return original_append(table, batch_no, df)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(BatchTable, "append", fail_on_ledger_append)
        intake.stream_csv_ingest(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        intake.stream_csv_ingest(spark, awkward_data, str(tmp_path)),
        results_sql.CSV_LEDGER,
        awkward_data,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/accepted"), CSV_INGEST, awkward_data
    )


def test_arrival_decisions_match_sequential_processing(
    spark, saved, awkward_data, tmp_path
):
    actual_pdf = as_pandas(
        decisions.stream_decisions_at_arrival(spark, awkward_data, str(tmp_path))
    )
    key_cols = "transaction_dt", "transaction_id", "card1"
    stored_payments = sorted(saved.vectors(saved.payments, *key_cols).collect())
    feed_df = saved.vectors(
        read_table(spark, awkward_data, "payment_feed"), *key_cols, "received_dt"
    )

    history_by_card = defaultdict(list)
    stored_ids = {row.transaction_id for row in stored_payments}
    expected = {}
    for payment in stored_payments:
        history_by_card[payment.card1].append(payment)
    for message in feed_df.orderBy("received_dt", *key_cols).collect():
        if message.transaction_id in expected:
            continue
        is_new_card_payment = (
            message.card1 is not None and message.transaction_id not in stored_ids
        )
        recent_payments = (
            sorted(history_by_card[message.card1][-5:], key=lambda row: row[:2])
            if is_new_card_payment
            else []
        )
        expected[message.transaction_id] = message.received_dt, (
            recent_payments if len(recent_payments) == 5 else [message] * 5
        )
        if is_new_card_payment:
            history_by_card[message.card1].append(message)

    assert sorted(actual_pdf.transaction_id) == sorted(
        expected
    ) and 0 < actual_pdf.has_history.sum() < len(actual_pdf)
    received_times, histories = zip(
        *(expected[transaction_id] for transaction_id in actual_pdf.transaction_id)
    )
    sequences = np.array([[row.features for row in history] for history in histories])
    assert actual_pdf.received_dt.tolist() == list(received_times)
    assert np.allclose(
        actual_pdf.seq_score,
        saved.sequence_model.probabilities(sequences),
        rtol=0,
        atol=1e-12,
    )
    threshold = Deployment.open(
        spark, awkward_data, f"{tmp_path}/settings"
    ).settings.threshold
    assert (actual_pdf.prediction == (actual_pdf.score > threshold)).all()
