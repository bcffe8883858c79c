"""Spark session utilities for shared storage, shipping the package to executors, and running concurrent actions."""

import gc
import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import files

# Applied by build_session and at stream startup, only for keys that the session has not already set.
SESSION_DEFAULTS = {
    # HotSpot does not JIT-compile methods above 8000 bytes, which whole-stage codegen exceeds for a hundred columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streams never drop late rows, so their state keeps growing and is stored on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only to sessions created by this package.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets Spark delete a checkpoint once it is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WORKER_RETAINED_BYTES = 24 << 20

_setup_lock = threading.RLock()
_contexts_with_package = weakref.WeakSet()
_scratch_dataframes: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch", default=None
)


def build_session(
    app_name: str = "riskloom", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> None:
    """Apply ``SESSION_DEFAULTS`` and, in local mode, one shuffle partition per core. Existing values are kept."""
    local_conf = (
        {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
        if _is_local(spark)
        else {}
    )
    for key, value in (SESSION_DEFAULTS | local_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory accessible to all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not _is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
        return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/riskloom/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving partitioning and order. Survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (tracked_dfs := _scratch_dataframes.get()) is not None:
        tracked_dfs.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def scratch_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that ``materialize`` wrote in this context, so streams do not accumulate them."""
    tracked_dfs = []
    token = _scratch_dataframes.set(tracked_dfs)
    try:
        yield
    finally:
        _scratch_dataframes.reset(token)
        for df in tracked_dfs:
            files.remove(
                df.sparkSession, df._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )


def create_local_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame through Arrow, so that evaluating it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work, which adaptive execution would coalesce by data size alone."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _setup_lock:
        # If the package is not a directory, it was imported from an archive passed to --py-files.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for source_file in sorted(
                set(package_dir.rglob("*.py")) - set(package_dir.rglob("*_sql.py"))
            ):
                zip_file.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        zip_path = f"{new_temp_path(spark, 'package')}.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _contexts_with_package.add(sc)


@cache
def settle_worker() -> None:
    """Exclude this Python worker's existing objects from garbage collection, for workloads with many short jobs.

    A worker runs garbage collection after every task, and traversing all pandas and Arrow objects delays the next one.
    Freeing one large buffer also makes the C allocator retain that much memory, so tasks need not page it in again.
    """
    bytes(WORKER_RETAINED_BYTES)
    gc.collect()
    gc.freeze()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
