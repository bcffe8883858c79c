"""Per-file min/max statistics on an integer key, used to prune Parquet files during lookups."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

ROWS_PER_FILE = 1_000_000


class KeyRange(NamedTuple):
    file: str
    low: int
    high: int


def write_with_ranges(rows: DataFrame, folder: str, key: str) -> list[KeyRange]:
    """Write a new Parquet directory and return each file's name and key range, omitting files with no non-null keys."""
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
    written_df = (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(folder)
        .filter(col(key).isNotNull())
    )
    return sorted(
        map(
            KeyRange._make,
            written_df.groupBy("_metadata.file_name")
            .agg(F.min(key), F.max(key))
            .collect(),
        )
    )


def find_files_for_keys(ranges: Sequence[KeyRange], keys: DataFrame) -> list[str]:
    """Return the files whose range contains any of ``keys``. A single file is cheaper to read, so it is never pruned."""
    if len(ranges) < 2:
        return [file for file, _, _ in ranges]
    file_names, min_keys, max_keys = zip(*ranges)
    min_keys, max_keys = np.array(min_keys), np.array(max_keys)

    def match_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(min_keys), bool)
        for batch in batches:
            values = np.sort(batch[0].drop_null().to_numpy())
            has_match |= values.searchsorted(max_keys, "right") > values.searchsorted(
                min_keys
            )
        yield pa.record_batch({"file_no": np.flatnonzero(has_match)})

    return [
        file_names[file_no]
        for (file_no,) in sorted(
            keys.mapInArrow(match_files, "file_no bigint").distinct().collect()
        )
    ]
