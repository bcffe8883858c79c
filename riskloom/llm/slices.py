"""Apply Python functions to text columns in Arrow batch slices small enough to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from riskloom.runtime import ship_package

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


class SliceSize(NamedTuple):
    n_bytes: int = 2 << 20
    n_rows: int = 512


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap Arrow batches at ``BATCH_BYTES``, unless the session sets its own limit.

    Each task holds several off-heap copies of a batch, and Spark's default limit is eight times as large.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: SliceSize = SliceSize()
) -> Iterator[pa.RecordBatch]:
    """Slice batches when ``column`` reaches the byte or row limit in ``size``. Oversized values are never split."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = np.concatenate(
            [
                [0],
                np.cumsum(
                    length_fn(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
                ),
            ]
        )
        start = 0
        while start < batch.num_rows:
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + size.n_bytes)),
                start + size.n_rows,
            )
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def map_column(
    df: DataFrame,
    input_cols: Sequence[str],
    kernel: Callable[..., Sequence],
    output_ddl: str,
    size: SliceSize = SliceSize(),
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``input_cols`` and replace them with the columns declared in ``output_ddl``.

    Slices are sized by the first input column. Other columns pass through, unless an output column has the same name.
    """
    prepare_workers(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    passthrough = [
        field
        for field in df.schema
        if field.name not in input_cols
        and field.name.lower() not in output_schema.names
    ]
    passthrough_cols = [field.name for field in passthrough]
    output_types = [to_arrow_type(field.dataType) for field in output_schema]
    result_cols = passthrough_cols + output_schema.names

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_cols[0], size):
            results = zip(
                kernel(*(batch[name] for name in input_cols)), output_types, strict=True
            )
            arrays = [
                values if isinstance(values, pa.Array) else pa.array(values, dtype)
                for values, dtype in results
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *arrays], result_cols
            )

    return df.mapInArrow(apply_kernel, StructType(passthrough + output_schema.fields))
