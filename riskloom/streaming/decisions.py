"""Streaming jobs that score live payments and emit fraud decisions and alerts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.ensemble import SCORE_COLUMNS
from riskloom.models.saved import TREES_TABLE, SavedModels
from riskloom.models.scoring import HISTORY_COLUMN
from riskloom.operators.batches import deduplicate_within_batches
from riskloom.operators.history import with_card_history
from riskloom.operators.joins import distinct_join_keys
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.versions import as_oldest_version
from riskloom.plans.explanations import (
    explain_flagged,
    explanation_records,
    reason_rows,
)
from riskloom.plans.scores import Deployment
from riskloom.runtime import materialize, new_temp_path, get_parallelism
from riskloom.schema import CARD, FEATURES, ID, MESSAGE_KEY, RECEIVED, TIME, TIME_ORDER
from riskloom.sources import files
from riskloom.sources.keyed_tables import KeyedTables
from riskloom.sources.tables import read_table
from riskloom.streaming.inbox import (
    AVAILABLE_NOW_TRIGGER,
    backfill,
    start_foreach_batch,
)
from riskloom.streaming.monitors import last_five_per_card, latest_per_card

DECISION_SCHEMA = f"{ID} bigint, {RECEIVED} bigint, score double, prediction int"
ALERT_SCHEMA = f"""transaction_idx bigint, fraud_probability double, is_fraud boolean, risk_level string,
                   top_reasons array<struct<feature: string, contribution_pct: double, direction: string>>,
                   {RECEIVED} bigint"""

# Stored payments have no arrival time, so they sort before all feed messages.
ARRIVAL_ORDER = (RECEIVED, *TIME_ORDER)


def _start_message_stream(
    feed: DataFrame,
    saved: SavedModels,
    write_fn: Callable[[DataFrame, str], None],
    out_dir: str,
    table_name: str,
    trigger: dict,
) -> StreamingQuery:
    """Deduplicate messages and pass their keys and feature vectors to ``write_fn``, one output partition per batch.

    The card lookup runs inside each micro-batch, where batch size and hot keys can be measured. A stream-static join
    would shuffle a large card table on every trigger.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Consume the batch even if it is already published, or its messages would be missing from the deduplication state.
        new_messages = materialize(batch_df)
        vectors = saved.narrowed_to(new_messages).vectors(new_messages, *MESSAGE_KEY)
        files.publish_once(
            batch_df.sparkSession,
            f"{out_dir}/{table_name}/batch_no={batch_id}",
            partial(write_fn, vectors),
        )

    messages = deduplicate_within_batches(
        saved.features.narrow(feed, *MESSAGE_KEY), MESSAGE_KEY
    ).dropDuplicates(list(MESSAGE_KEY))
    return start_foreach_batch(messages, publish_batch, out_dir, trigger)


def start_ensemble_decisions(
    feed: DataFrame,
    deployment: Deployment,
    out_dir: str,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append one decision per message to the ``decisions`` table."""

    def write_decisions(vectors: DataFrame, path: str) -> None:
        deployment.decide(vectors).select(
            *MESSAGE_KEY, "score", "prediction"
        ).write.parquet(path)

    return _start_message_stream(
        feed, deployment.saved, write_decisions, out_dir, "decisions", trigger
    )


def stream_ensemble_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each live message exactly once, using the three saved models and fixed ensemble settings.

    Each version of a payment gets its own score and decision, however late it arrives; redeliveries are dropped.
    Scores match those of ``score_feed_with_saved_config``.
    """
    out_dir = out_dir or new_temp_path(spark, "decision-stream")
    deployment = Deployment.open(spark, data_dir, f"{out_dir}/settings")
    start_query = partial(
        start_ensemble_decisions, deployment=deployment, out_dir=out_dir
    )
    backfill(read_table(spark, data_dir, "payment_feed"), out_dir, start_query)
    return spark.read.schema(DECISION_SCHEMA).parquet(
        *files.list_published(spark, f"{out_dir}/decisions")
    )


def start_fraud_alerts(
    feed: DataFrame,
    saved: SavedModels,
    out_dir: str,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append one JSON record per flagged message to ``alerts``."""

    def write_alerts(vectors: DataFrame, path: str) -> None:
        explanation_records(
            explain_flagged(vectors, saved.forest), RECEIVED
        ).write.json(path)

    return _start_message_stream(feed, saved, write_alerts, out_dir, "alerts", trigger)


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a JSON alert with an explanation for every live message flagged by the tree model.

    Returns the published alerts, one row per reason. Redeliveries do not raise duplicate alerts, and corrections do
    not retract earlier ones.
    """
    out_dir = out_dir or new_temp_path(spark, "alert-stream")
    saved = SavedModels.load(spark, data_dir, TREES_TABLE)
    start_query = partial(start_fraud_alerts, saved=saved, out_dir=out_dir)
    backfill(read_table(spark, data_dir, "payment_feed"), out_dir, start_query)
    reasons = reason_rows(
        spark.read.schema(ALERT_SCHEMA).json(
            files.list_published(spark, f"{out_dir}/alerts")
        )
    )
    return reasons.select(
        *MESSAGE_KEY,
        "reason_rank",
        "fraud_probability",
        "risk_level",
        "feature",
        "contribution_pct",
        "direction",
    )


class ArrivalDecisions:
    """Makes one final decision per payment, using only the data available when its first message arrives.

    The sequence model uses the card's five most recently received payments, sorted by event time. Payments with
    less history or no card are scored from their own feature vector. So are corrections of stored payments, which
    are not added to the history again. If messages arrive in order, decisions do not depend on batch boundaries.
    """

    def __init__(self, deployment: Deployment, folder: str):
        self._deployment = deployment
        self._folder = folder
        payments = deployment.saved.payments
        keys = {"cards": CARD, "decisions": ID, "stored_ids": ID}
        self._tables = KeyedTables(payments.sparkSession, f"{folder}/tables", keys)
        if not self._tables.exist():
            history = deployment.saved.vectors(
                as_oldest_version(last_five_per_card(payments)), CARD, *ARRIVAL_ORDER
            )
            empty_decisions = self._decide(
                history.limit(0).withColumn("is_correction", lit(False)),
                history.limit(0),
            )
            cards = latest_per_card(history, ARRIVAL_ORDER)
            self._tables.upsert(
                cards=cards, decisions=empty_decisions, stored_ids=payments.select(ID)
            )

    def start(
        self, feed: DataFrame, trigger: dict = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        messages = self._deployment.saved.features.narrow(feed, *MESSAGE_KEY)
        return start_foreach_batch(
            messages, lambda batch_df, _: self.apply(batch_df), self._folder, trigger
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Score the payments in ``batch_df`` that have no decision yet. This operation is idempotent."""
        saved = self._deployment.saved.narrowed_to(batch_df)
        first_messages = materialize(
            saved.vectors(
                top_n_per_group(batch_df, [ID], [RECEIVED], 1), CARD, *ARRIVAL_ORDER
            )
        )
        ids = distinct_join_keys(first_messages, ID)
        undecided = first_messages.join(
            self._tables.read("decisions", only=ids), ID, "left_anti"
        )
        corrected_ids = self._tables.read("stored_ids", only=ids).withColumn(
            "is_correction", lit(True)
        )
        arrivals = materialize(
            undecided.join(corrected_ids, ID, "left").fillna({"is_correction": False})
        )

        new_payments = arrivals.filter("NOT is_correction").drop("is_correction")
        history = materialize(
            self._tables.read(
                "cards", only=distinct_join_keys(new_payments, CARD)
            ).selectExpr(CARD, "inline(latest)")
        )
        self._tables.upsert(
            cards=latest_per_card(history.unionByName(new_payments), ARRIVAL_ORDER),
            decisions=self._decide(arrivals, history),
        )

    def read(self) -> DataFrame:
        return self._tables.read("decisions")

    def _decide(self, arrivals: DataFrame, history: DataFrame) -> DataFrame:
        payments = history.unionByName(
            arrivals.filter("NOT is_correction"), allowMissingColumns=True
        )
        steps = payments.withColumn("step", struct(*TIME_ORDER, FEATURES))
        # History rows have a null is_correction, so they sort first even if a message was delayed.
        with_history = with_card_history(
            steps, {"steps": "step"}, ("is_correction", *ARRIVAL_ORDER)
        )
        corrections = arrivals.filter("is_correction").withColumn(
            "has_history", lit(False)
        )
        pending = with_history.filter("is_correction IS NOT NULL").unionByName(
            corrections, allowMissingColumns=True
        )
        passthrough_cols = [*MESSAGE_KEY, CARD, TIME, "is_correction", "has_history"]
        inputs = pending.withColumn("steps", sort_array("steps")).selectExpr(
            *passthrough_cols,
            f"steps.{ID} AS history_ids",
            FEATURES,
            f"steps.{FEATURES} AS {HISTORY_COLUMN}",
        )
        decisions = self._deployment.decide(
            inputs.repartition(get_parallelism(inputs.sparkSession), ID)
        )
        return decisions.select(
            *passthrough_cols, "history_ids", *SCORE_COLUMNS.values(), "prediction"
        )


def stream_decisions_at_arrival(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Make a final decision for each live payment on arrival, using the card history received so far.

    Returns one row per payment with its scores, its decision and the IDs of the payments used as history.
    See ``ArrivalDecisions`` for the rules.
    """
    out_dir = out_dir or new_temp_path(spark, "arrival-stream")
    deployment = Deployment.open(
        spark, data_dir, f"{out_dir}/settings", with_history=True
    )
    decisions = ArrivalDecisions(deployment, out_dir)
    backfill(read_table(spark, data_dir, "payment_feed"), out_dir, decisions.start)
    return decisions.read()
