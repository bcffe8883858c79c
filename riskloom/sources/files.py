"""I/O helpers for small files (settings, reports, model parameters) on any file system configured in Spark."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

log = logging.getLogger("riskloom")

PUBLISHED_MARKER = "_PUBLISHED"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority of its file system."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a single file in bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def _new_staging_path(hadoop_path) -> str:
    """Return a unique hidden sibling path, which Spark's readers ignore."""
    return f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def publish_once(spark: SparkSession, path: str, write: Callable[[str], Any]) -> None:
    """Idempotently publish the directory ``path`` using ``write``, storing its return value in a commit marker.

    Only the marker indicates completion, because directory renames are not atomic on object stores. An existing
    directory without a marker is moved to a hidden path and rewritten.
    """
    if exists(spark, f"{path}/{PUBLISHED_MARKER}"):
        return
    _, hadoop_path = _resolve_path(spark, path)
    staging_path = _new_staging_path(hadoop_path)
    summary = write(staging_path)
    if exists(spark, path):
        _rename(spark, path, _new_staging_path(hadoop_path))
    _rename(spark, staging_path, path)
    write_json(spark, f"{path}/{PUBLISHED_MARKER}", summary)


def list_published(spark: SparkSession, folder: str) -> list[str]:
    """List the subdirectories committed by ``publish_once``."""
    fs, hadoop_path = _resolve_path(spark, folder)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return [
        f"{folder}/{name}"
        for name in sorted(names)
        if exists(spark, f"{folder}/{name}/{PUBLISHED_MARKER}")
    ]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden staging file and rename it, so readers never see a partial file."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, staging_path = _resolve_path(spark, _new_staging_path(hadoop_path))
    stream = fs.create(staging_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.rename(staging_path, hadoop_path):
        return
    # HDFS and object stores require the OVERWRITE option to rename onto an existing file.
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
        staging_path, hadoop_path, options
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_parquet(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Write a table of model parameters as a single Parquet file."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, use_dictionary=False)
    write_bytes(spark, path, sink.getvalue().to_pybytes())


def write_report(spark: SparkSession, folder: str, report: dict) -> None:
    """Log a job's metrics and write them to ``report.json`` in its output directory."""
    log.info("%s: %s", folder, json.dumps(report))
    write_json(spark, f"{folder}/report.json", report)
