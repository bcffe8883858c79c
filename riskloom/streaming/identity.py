"""Streaming left join of live payments with identity records, without dropping late data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.operators.joins import attach_identity, distinct_join_keys
from riskloom.operators.ordering import top_n_per_group
from riskloom.runtime import run_concurrently, materialize, new_temp_path
from riskloom.schema import AMOUNT, ID, MESSAGE_KEY, RECEIVED
from riskloom.sources import deliveries
from riskloom.sources.batch_tables import BatchTable
from riskloom.sources.tables import read_table
from riskloom.streaming.inbox import (
    AVAILABLE_NOW_TRIGGER,
    LandingZone,
    start_foreach_batch,
)

MATCH_FLAG_COLUMN = "has_identity"


class IdentityJoin:
    """Incremental join that stores both sides as tables and appends only each batch's new results to ``enriched``.

    A stream-stream join would keep all rows for an ID in one state partition, and could emit an unmatched message
    only by dropping late identity records. Instead, each micro-batch runs a regular batch join: IDs that are skewed
    on either side are salted, and stored files are pruned by ID range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed_schema: StructType,
        identity_schema: StructType,
    ):
        self._spark, self._folder = spark, folder
        self._messages = BatchTable(spark, f"{folder}/messages", feed_schema, ID)
        self._facts = BatchTable(spark, f"{folder}/facts", identity_schema, ID)
        joined = attach_identity(
            self._messages.read().limit(0),
            self._facts.read().limit(0),
            MATCH_FLAG_COLUMN,
        )
        self._enriched = BatchTable(spark, f"{folder}/enriched", joined.schema)

    def start(
        self,
        feed: DataFrame,
        identity: DataFrame,
        trigger: dict = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the query. Both sources share a checkpoint, so each matching pair is joined in exactly one batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sides = (
                batch_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
                for side in ("message", "fact")
            )
            self.apply(batch_id, *sides)

        messages = feed.select(struct("*").alias("message"))
        identities = identity.select(struct("*").alias("fact"))
        return start_foreach_batch(
            messages.unionByName(identities, allowMissingColumns=True),
            process_batch,
            self._folder,
            trigger,
        )

    def apply(self, batch_id: int, feed: DataFrame, identity: DataFrame) -> None:
        """Idempotently join new messages to all identity records so far, and earlier messages to new records."""
        (new_messages, message_ids), (new_identities, identity_ids) = run_concurrently(
            self._spark,
            partial(self._add_messages, batch_id, feed),
            partial(self._add_facts, batch_id, identity),
        )
        join = partial(attach_identity, indicator=MATCH_FLAG_COLUMN, ids_repeat=True)
        new_joined, earlier_joined = run_concurrently(
            self._spark,
            lambda: join(
                new_messages, self._facts.candidates(message_ids, before=batch_id + 1)
            ),
            lambda: join(
                self._messages.candidates(identity_ids, before=batch_id), new_identities
            ),
        )
        self._enriched.append(
            batch_id, new_joined.unionByName(earlier_joined.filter(MATCH_FLAG_COLUMN))
        )

    def read(self) -> DataFrame:
        """Return the current left join result, excluding unmatched rows for messages that have since been matched."""
        enriched = self._enriched.read()
        matched = enriched.filter(MATCH_FLAG_COLUMN)
        unmatched = enriched.filter(f"NOT {MATCH_FLAG_COLUMN}")
        return matched.unionByName(
            unmatched.join(matched.select(ID).distinct(), ID, "left_anti")
        )

    def _add_messages(
        self, batch_id: int, feed: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate and append unseen messages; return them and the distinct IDs in ``feed``."""
        deduplicated = materialize(top_n_per_group(feed, MESSAGE_KEY, [RECEIVED], 1))
        ids = distinct_join_keys(deduplicated, ID)
        existing_keys = self._messages.candidates(ids, before=batch_id).select(
            *MESSAGE_KEY
        )
        return (
            self._messages.append(
                batch_id,
                deduplicated.join(existing_keys, list(MESSAGE_KEY), "left_anti"),
            ),
            ids,
        )

    def _add_facts(
        self, batch_id: int, identity: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Append all identity records, including duplicates; return them and their distinct IDs."""
        appended = self._facts.append(batch_id, identity)
        return appended, distinct_join_keys(appended, ID)


def stream_identity_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich live payments with identity records from a separate stream, regardless of which side arrives first.

    Returns one row per matching message and identity record, or a single row with ``has_identity`` false for an
    unmatched message. Redelivered messages are deduplicated, whereas duplicate identity records are kept.
    """
    out_dir = out_dir or new_temp_path(spark, "identity-stream")
    feed = read_table(spark, data_dir, "payment_feed")
    identity = read_table(spark, data_dir, "payment_identity")
    feed_landing = LandingZone(spark, f"{out_dir}/feed_inbox", feed.schema)
    identity_landing = LandingZone(spark, f"{out_dir}/identity_inbox", identity.schema)
    join = IdentityJoin(spark, out_dir, feed.schema, identity.schema)
    new_messages = feed_landing.undelivered(feed, MESSAGE_KEY)
    new_identities = identity_landing.undelivered(identity)
    for messages, identities in zip(
        deliveries.split_by_arrival(new_messages),
        deliveries.split_by_key(new_identities, ID),
    ):
        run_concurrently(
            spark,
            partial(feed_landing.deliver, messages),
            partial(identity_landing.deliver, identities),
        )
        join.start(feed_landing.stream(), identity_landing.stream()).awaitTermination()
    return join.read().select(
        *MESSAGE_KEY, AMOUNT, MATCH_FLAG_COLUMN, "device", "device_info", "id_score"
    )
