"""Append-only Parquet tables for streaming output, with one partition per micro-batch."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from riskloom.operators.joins import BYTES_PER_KEY, fits_broadcast
from riskloom.sources import files
from riskloom.sources.key_ranges import KeyRange, find_files_for_keys, write_with_ranges


@dataclass(frozen=True)
class BatchTable:
    """A table whose batch partitions are visible once published and never rewritten, so retries are idempotent.

    If ``key`` names an integer column, each partition also records per-file key ranges, which ``candidates`` uses for
    file pruning.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str | None = None
    _known_ranges: dict[int, list[KeyRange]] = field(default_factory=dict, init=False)

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it is already published, and return its stored rows."""
        write_fn = (
            partial(write_with_ranges, df, key=self.key)
            if self.key
            else df.write.parquet
        )
        files.publish_once(self.spark, self._partition(batch_id), write_fn)
        return self._scan([self._partition(batch_id)])

    def read(self) -> DataFrame:
        return self._scan(files.list_published(self.spark, self.folder))

    def candidates(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return a superset of the rows matching ``keys_df`` from batches with IDs below ``before``.

        ``keys_df`` is the output of ``distinct_join_keys``. Only files whose key range contains one of the keys are
        read. If there are too many keys to broadcast, those files are returned unfiltered, since a shuffle join would
        send all rows of a hot key to one task.
        """
        paths = find_files_for_keys(
            [
                key_range
                for batch_id in range(before)
                for key_range in self._ranges(batch_id)
            ],
            keys_df,
        )
        if paths and fits_broadcast(keys_df.count() * BYTES_PER_KEY):
            return self._scan(paths).join(broadcast(keys_df), self.key, "left_semi")
        return self._scan(paths)

    def _ranges(self, batch_id: int) -> list[KeyRange]:
        if batch_id not in self._known_ranges:
            partition_dir = self._partition(batch_id)
            manifest = files.read_json(
                self.spark, f"{partition_dir}/{files.PUBLISHED_MARKER}"
            )
            self._known_ranges[batch_id] = [
                KeyRange(f"{partition_dir}/{file}", *bounds)
                for file, *bounds in manifest
            ]
        return self._known_ranges[batch_id]

    def _partition(self, batch_id: int) -> str:
        return f"{self.folder}/batch_no={batch_id}"

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
