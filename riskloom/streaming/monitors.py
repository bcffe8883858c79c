"""Streams that incrementally update tables from new payments, late labels and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.decisions import percent
from riskloom.functions.payments import HOUR, period_start
from riskloom.models.saved import NETWORKS_TABLE, SavedModels
from riskloom.models.scoring import HISTORY_COLUMN, with_sequence_probability
from riskloom.operators.history import HISTORY_LENGTH
from riskloom.operators.joins import distinct_join_keys
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.versions import (
    CorrectableTotals,
    as_oldest_version,
    current_versions,
    newer_versions,
)
from riskloom.runtime import materialize, new_temp_path
from riskloom.schema import (
    CARD,
    FEATURES,
    ID,
    LABEL,
    MESSAGE_KEY,
    RECEIVED,
    TIME,
    TIME_ORDER,
)
from riskloom.sources.keyed_tables import KeyedTables
from riskloom.sources.tables import read_table
from riskloom.streaming.inbox import (
    AVAILABLE_NOW_TRIGGER,
    backfill,
    start_foreach_batch,
)

VERSION_COLUMNS = (CARD, RECEIVED, *TIME_ORDER)


class HourlyFraudRate:
    """Maintains hourly payment, label and fraud counts, using the latest version of each payment."""

    def __init__(self, spark: SparkSession, folder: str):
        measures = {
            "n_payments": lit(1),
            "n_labelled": expr(f"int({LABEL} IS NOT NULL)"),
            "n_fraud": expr(f"int({LABEL} <=> 1)"),
        }
        hour_start = period_start(col(TIME), HOUR)
        self._hours = CorrectableTotals(
            spark, f"{folder}/tables", "hour_start", hour_start, measures
        )
        self._folder = folder

    def start(
        self, feed: DataFrame, trigger: dict = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        messages = feed.select(ID, RECEIVED, TIME, LABEL)
        return start_foreach_batch(
            messages, lambda batch, _: self._hours.apply(batch), self._folder, trigger
        )

    def read(self) -> DataFrame:
        hourly_totals = self._hours.read().filter("n_payments > 0")
        return hourly_totals.withColumn(
            "fraud_rate_pct", percent(col("n_fraud"), col("n_labelled"))
        )


def stream_hourly_fraud_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hourly fraud rate from a stream of payments, late labels and corrections.

    Each payment is counted once, using its latest version. The rate is computed over labelled payments only, and is
    null for an hour that has none yet.
    """
    out_dir = out_dir or new_temp_path(spark, "hourly-stream")
    monitor = HourlyFraudRate(spark, out_dir)
    backfill(
        read_table(spark, data_dir, "payment_feed").select(ID, RECEIVED, TIME, LABEL),
        out_dir,
        monitor.start,
    )
    return monitor.read()


def last_five_per_card(
    df: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the latest five rows for each non-null card."""
    return top_n_per_group(
        df.filter(col(CARD).isNotNull()),
        [CARD],
        list(map(desc, order_by)),
        HISTORY_LENGTH,
    )


def latest_per_card(
    vectors: DataFrame, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Collect ``last_five_per_card`` into (card1, latest), with an array of (order_by..., features), oldest first."""
    latest = sort_array(collect_list(struct(*order_by, FEATURES)))
    return (
        last_five_per_card(vectors, order_by).groupBy(CARD).agg(latest.alias("latest"))
    )


class CardRisk:
    """Maintains each card's latest five payments and the sequence model's fraud probability for its next payment.

    A batch usually needs only those five. If a correction may have removed one of them, the card's history is rebuilt
    from the ids in ``timeline`` and the vectors in ``versions``. All reads are key lookups, avoiding a full scan.
    """

    def __init__(self, saved: SavedModels, folder: str):
        self._saved, self._folder = saved, folder
        keys = {"cards": CARD, "versions": ID, "timeline": (CARD, ID)}
        self._tables = KeyedTables(
            saved.payments.sparkSession, f"{folder}/tables", keys
        )
        if not self._tables.exist():
            stored = as_oldest_version(saved.payments)
            cards = self._card_rows(
                saved.vectors(last_five_per_card(stored), *VERSION_COLUMNS)
            )
            timeline = stored.select(CARD, ID, TIME).dropna(subset=CARD)
            self._tables.upsert(
                cards=cards,
                versions=saved.vectors(stored, *VERSION_COLUMNS),
                timeline=timeline,
            )

    def start(
        self, feed: DataFrame, trigger: dict = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        messages = self._saved.features.narrow(feed, *MESSAGE_KEY)
        return start_foreach_batch(
            messages, lambda batch, _: self.apply(batch), self._folder, trigger
        )

    def apply(self, batch: DataFrame) -> None:
        """Upsert the cards affected by ``batch``. Idempotent, so a batch can safely be replayed."""
        incoming = materialize(
            self._saved.narrowed_to(batch).vectors(
                current_versions(batch), *VERSION_COLUMNS
            )
        )
        existing = self._tables.read(
            "versions", only=distinct_join_keys(incoming, ID)
        ).select(*MESSAGE_KEY, CARD, TIME)
        newer = materialize(newer_versions(incoming, existing))
        changes = newer.drop("replaced")
        card_changed = f"NOT {CARD} <=> replaced.{CARD}"
        backdated = f"{TIME} < replaced.{TIME}"
        cards_to_rebuild = materialize(
            newer.filter(f"{card_changed} OR {backdated}")
            .select(f"replaced.{CARD}")
            .dropna()
            .distinct()
        )

        incremental_cards = distinct_join_keys(
            changes.select(CARD).distinct().join(cards_to_rebuild, CARD, "left_anti"),
            CARD,
        )
        previous = self._tables.read("cards", only=incremental_cards).selectExpr(
            CARD, "inline(latest)"
        )
        if not cards_to_rebuild.isEmpty():
            previous = previous.unionByName(
                self._latest_unchanged(
                    distinct_join_keys(cards_to_rebuild, CARD), changes
                )
            )
        current = previous.join(changes, ID, "left_anti").unionByName(
            changes.drop(RECEIVED)
        )
        # When a payment's card changes, a tombstone (null time) stays in the old card's timeline.
        tombstones = newer.filter(card_changed).selectExpr(
            f"replaced.{CARD}", ID, "NULL"
        )
        timeline = changes.select(CARD, ID, TIME).union(tombstones).dropna(subset=CARD)
        self._tables.upsert(
            cards=self._card_rows(current, emptied=cards_to_rebuild),
            versions=changes,
            timeline=timeline,
        )

    def read(self) -> DataFrame:
        """Return the cards that have a full history of five payments."""
        cards = self._tables.read("cards").filter("next_fraud_probability IS NOT NULL")
        return cards.select(CARD, "latest_ids", "next_fraud_probability")

    def _latest_unchanged(self, cards: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the feature vectors of each card's latest five payments that are not in ``changes``."""
        timeline = self._tables.read("timeline", only=cards).dropna(subset=TIME)
        ids = distinct_join_keys(
            last_five_per_card(timeline.join(changes, ID, "left_anti")), ID
        )
        return self._tables.read("versions", only=ids).drop(RECEIVED)

    def _card_rows(
        self, vectors: DataFrame, emptied: DataFrame | None = None
    ) -> DataFrame:
        """Build one row per card in ``vectors``, plus an empty row for each ``emptied`` card with no payments left."""
        cards = latest_per_card(vectors)
        if emptied is not None:
            cards = cards.join(emptied, CARD, "full")
        cards_with_ids = materialize(
            cards.selectExpr(
                "*", f"latest.{ID} AS latest_ids", f"latest.{TIME} AS latest_times"
            )
        )
        has_full_history = array_size("latest").eqNullSafe(HISTORY_LENGTH)
        histories = cards_with_ids.filter(has_full_history).withColumn(
            HISTORY_COLUMN, col(f"latest.{FEATURES}")
        )
        scored = with_sequence_probability(histories, self._saved.sequence_model)
        all_cards = scored.unionByName(
            cards_with_ids.filter(~has_full_history), allowMissingColumns=True
        )
        return all_cards.withColumnRenamed(
            "fraud_probability", "next_fraud_probability"
        )


def stream_card_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each card's latest five payments from the live feed and score the fraud risk of its next payment.

    State is initialised from the stored payments. Late payments are ordered by event time, and a correction may move
    a payment to another card. Returns the cards that have a full history of five payments.
    """
    out_dir = out_dir or new_temp_path(spark, "card-risk-stream")
    monitor = CardRisk(SavedModels.load(spark, data_dir, NETWORKS_TABLE), out_dir)
    backfill(read_table(spark, data_dir, "payment_feed"), out_dir, monitor.start)
    return monitor.read()
