"""Merge-on-read Parquet tables that support upserts by key."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from riskloom.operators.ordering import top_n_per_group
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.key_ranges import KeyRange, find_files_for_keys, write_with_ranges

MAX_CHANGE_SETS = 16


class KeyedTables:
    """Tables in one directory that are updated atomically. ``keys`` maps each table to its primary key column(s).

    Each table consists of base files, range-partitioned by the first key column, and recent change sets. An upsert
    writes only the changed rows to a new directory, then commits it to the ``tables.json`` manifest. Committed files
    are immutable, so a failed job leaves the last committed version readable. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Mapping[str, str | Sequence[str]]
    ):
        self.spark, self.folder = spark, folder
        self.keys = {
            name: [key] if isinstance(key, str) else list(key)
            for name, key in keys.items()
        }
        self._index = f"{folder}/tables.json"

    def exist(self) -> bool:
        return files.exists(self.spark, self._index)

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows. ``only``, a DataFrame of first key column values, filters rows and prunes files."""
        entry = files.read_json(self.spark, self._index)[name]
        base = (
            [file for file, _, _ in entry["base"]]
            if only is None
            else find_files_for_keys(entry["base"], only)
        )
        return self._current(name, entry, base, only)

    def upsert(self, **changes: DataFrame) -> None:
        """Atomically insert or replace rows across the named tables. The first call creates the tables."""
        manifest = files.read_json(self.spark, self._index) if self.exist() else {}
        writes = [
            partial(self._add, name, manifest.get(name), df)
            for name, df in changes.items()
        ]
        files.write_json(
            self.spark,
            self._index,
            manifest | dict(zip(changes, run_concurrently(self.spark, *writes))),
        )

    def _current(
        self, name: str, entry: dict, base: list[str], only: DataFrame | None = None
    ) -> DataFrame:
        key_cols = self.keys[name]
        schema = StructType.fromJson(entry["schema"]).add("change_no", "integer")

        def scan(rel_paths: list[str]) -> DataFrame:
            df = self.spark.read.schema(schema).parquet(
                *(f"{self.folder}/{rel_path}" for rel_path in rel_paths)
            )
            return df if only is None else df.join(only, key_cols[0], "left_semi")

        df = scan(base)
        if entry["changes"]:
            changes_df = scan(entry["changes"])
            latest_changes = top_n_per_group(
                changes_df, key_cols, [desc("change_no")], 1
            )
            df = df.join(
                changes_df.select(*key_cols), key_cols, "left_anti"
            ).unionByName(latest_changes)
        return df.drop("change_no")

    def _add(self, name: str, entry: dict | None, df: DataFrame) -> dict:
        """Write ``df`` and return the table's updated manifest entry."""
        if entry is None:
            return {
                "schema": df.schema.toNullable().jsonValue(),
                "base": self._write_base(name, df),
                "changes": [],
            }
        rel_path = f"{name}/{uuid.uuid4().hex}"
        conformed_df = df.to(StructType.fromJson(entry["schema"]))
        conformed_df.withColumn("change_no", lit(len(entry["changes"]))).write.parquet(
            f"{self.folder}/{rel_path}"
        )
        entry = entry | {"changes": [*entry["changes"], rel_path]}
        return (
            self._folded(name, entry)
            if len(entry["changes"]) > MAX_CHANGE_SETS
            else entry
        )

    def _folded(self, name: str, entry: dict) -> dict:
        """Compact the change sets into the base, rewriting only the affected files."""
        affected_files = find_files_for_keys(
            entry["base"], self._current(name, entry, []).select(self.keys[name][0])
        )
        new_ranges = self._write_base(name, self._current(name, entry, affected_files))
        replaced_files = set(affected_files)
        return entry | {
            "base": [r for r in entry["base"] if r[0] not in replaced_files]
            + new_ranges,
            "changes": [],
        }

    def _write_base(self, name: str, df: DataFrame) -> list[KeyRange]:
        rel_path = f"{name}/{uuid.uuid4().hex}"
        key_cols = self.keys[name]
        ranges = write_with_ranges(
            df.orderBy(*key_cols), f"{self.folder}/{rel_path}", key_cols[0]
        )
        return [
            key_range._replace(file=f"{rel_path}/{key_range.file}")
            for key_range in ranges
        ]
