"""Landing directories used as streaming file sources."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.runtime import apply_defaults, scratch_checkpoints
from riskloom.schema import MESSAGE_KEY
from riskloom.sources import files
from riskloom.sources.deliveries import split_by_arrival

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep a stream running instead.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

MAX_BYTES_PER_TRIGGER = 4 << 30


@dataclass(frozen=True)
class LandingZone:
    """A Parquet landing directory with a declared schema. Progress is derived from the published deliveries."""

    spark: SparkSession
    folder: str
    schema: StructType

    def deliver(self, df: DataFrame) -> None:
        write_next_delivery(self.spark, self.folder, df.write.parquet)

    def undelivered(self, archive: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
        """Return the undelivered rows of ``archive``, however old. Without ``key``, duplicates count separately."""
        delivery_paths = files.list_published(self.spark, self.folder)
        if not delivery_paths:
            return archive
        delivered_df = self.spark.read.schema(self.schema).parquet(*delivery_paths)
        if not key:
            return archive.exceptAll(delivered_df)
        return archive.join(
            delivered_df.select(*key).distinct(), list(key), "left_anti"
        )

    def stream(self) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": MAX_BYTES_PER_TRIGGER,
        }
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.folder)
        )


def write_next_delivery(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> None:
    """Publish the next numbered delivery directory using ``write_fn``, replacing any partially written one."""
    files.publish_once(
        spark,
        f"{folder}/delivery-{len(files.list_published(spark, folder)):06}",
        write_fn,
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger: dict,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as a restart can replay a micro-batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_checkpoints():
            process_batch(batch_df, batch_id)

    apply_defaults(stream_df.sparkSession)
    writer = stream_df.writeStream.foreachBatch(process_with_cleanup).trigger(**trigger)
    return writer.start(checkpointLocation=f"{folder}/checkpoint")


def backfill(
    feed: DataFrame, out_dir: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay archived messages not delivered by an earlier run, restarting the query for each delivery."""
    landing_zone = LandingZone(feed.sparkSession, f"{out_dir}/inbox", feed.schema)
    for delivery in split_by_arrival(landing_zone.undelivered(feed, MESSAGE_KEY)):
        landing_zone.deliver(delivery)
        start_query(landing_zone.stream()).awaitTermination()
