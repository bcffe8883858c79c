"""Helpers for processing Arrow batches, with vector columns represented as NumPy matrices."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.runtime import ship_package
from riskloom.schema import FEATURES


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length, possibly nested lists to an array with one axis per nesting level."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        shape.append(len(values[0]) if len(values) else 0)
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def compress(values: np.ndarray) -> bytes:
    """Serialise and losslessly compress an array, preserving its shape and dtype."""
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.tell().to_bytes(8) + pa.compress(
        buffer.getbuffer(), "zstd", asbytes=True
    )


def decompress(payload: bytes) -> np.ndarray:
    return np.load(
        io.BytesIO(
            pa.decompress(
                payload[8:], int.from_bytes(payload[:8]), "zstd", asbytes=True
            )
        )
    )


def chunk_by_size[Item](
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_vectors(
    df: DataFrame,
    func: Callable[..., Sequence[np.ndarray]],
    output_ddl: str,
    input_cols: Sequence[str] = (FEATURES,),
    keep_inputs: bool = False,
) -> DataFrame:
    """Replace ``input_cols`` with the columns that ``func`` computes from them, as declared in ``output_ddl``.

    Does not shuffle, and works on both batch and streaming DataFrames. All other columns also pass through the
    Python worker, so select only those that are needed.
    """
    ship_package(df.sparkSession)
    passthrough_fields = [
        field for field in df.schema if keep_inputs or field.name not in input_cols
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)
    passthrough_cols = [field.name for field in passthrough_fields]
    all_cols = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                results = func(*(to_numpy(batch[name]) for name in input_cols))
                yield pa.record_batch(
                    [
                        *(batch[name] for name in passthrough_cols),
                        *map(to_arrow, results),
                    ],
                    all_cols,
                )

    return df.mapInArrow(map_batches, schema)


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` in each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` does no map-side aggregation before its shuffle, so without this step a burst of
    redeliveries of one message would all go to a single task.
    """
    key_cols = list(key)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {name: batch[name] for name in key_cols}
                | {"_place": np.arange(batch.num_rows)}
            )
            first_indices = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_place", "min")])
            yield batch.take(first_indices["_place_min"].to_numpy())

    return df.mapInArrow(deduplicate, df.schema)
