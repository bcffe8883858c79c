"""Streaming ingestion of CSV exports from a landing directory."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.runtime import run_concurrently, materialize, new_temp_path
from riskloom.schema import AMOUNT, LABEL
from riskloom.sources import csv_records, deliveries, files
from riskloom.sources.batch_tables import BatchTable
from riskloom.sources.tables import read_table
from riskloom.streaming.inbox import (
    MAX_BYTES_PER_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    write_next_delivery,
    start_foreach_batch,
)

LEDGER_SCHEMA = """file_name string, n_records bigint, n_accepted bigint, n_rejected bigint,
                   n_fraud bigint, total_amount double"""


def _build_ledger_entries(result: csv_records.IngestResult) -> DataFrame:
    accepted = result.accepted.selectExpr(
        "file_name", "true AS is_accepted", LABEL, AMOUNT
    )
    rejected = result.rejected.selectExpr("file_name", "false AS is_accepted")
    records = accepted.unionByName(rejected, allowMissingColumns=True)
    # Union in the file names so that an export with no records still gets a row with zero counts.
    return (
        records.unionByName(result.file_names, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            expr("count(is_accepted) AS n_records"),
            expr("count_if(is_accepted) AS n_accepted"),
            expr("count_if(NOT is_accepted) AS n_rejected"),
            expr(f"count_if({LABEL} = 1) AS n_fraud"),
            expr(f"coalesce(sum({AMOUNT}), 0) AS total_amount"),
        )
    )


def start_csv_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    trigger: dict = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a stream that appends each new file's rows to the ``accepted``, ``quarantine`` and ``ledger`` tables.

    Each micro-batch writes one partition per table, so a retry writes only the partitions that are still missing.
    """

    def append_batch(table_name: str, batch_id: int, df: DataFrame) -> None:
        BatchTable(spark, f"{out_dir}/{table_name}", df.schema).append(batch_id, df)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        result = csv_records.ingest_lines(lines)
        tables = {
            "accepted": result.accepted,
            "quarantine": result.rejected,
            "ledger": _build_ledger_entries(result),
        }
        run_concurrently(
            lines.sparkSession,
            *(partial(append_batch, name, batch_id, df) for name, df in tables.items()),
        )

    lines = csv_records.read_lines(
        spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER),
        landing_dir,
    )
    return start_foreach_batch(lines, process_batch, out_dir, trigger)


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the ingestion totals per export, summed across batches because a large export may span several."""
    entries = BatchTable(
        spark, f"{out_dir}/ledger", StructType.fromDDL(LEDGER_SCHEMA)
    ).read()
    return entries.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in entries.columns[1:])
    )


def _find_undelivered_lines(archive: DataFrame, landing_dir: str) -> DataFrame:
    """Return the archived lines that have not been delivered yet, plus the header of each export they belong to."""
    spark = archive.sparkSession
    published = files.list_published(spark, landing_dir)
    if not published:
        return archive
    delivered = spark.read.parquet(
        *(
            files.read_json(spark, f"{delivery}/{files.PUBLISHED_MARKER}")
            for delivery in published
        )
    )
    undelivered = materialize(archive.join(delivered, delivered.columns, "left_anti"))
    headers = archive.filter("line_no = 1").join(
        undelivered.select("file_name").distinct(), "file_name", "left_semi"
    )
    return undelivered.filter("line_no > 1").unionByName(headers)


def _write_landing_files(lines: DataFrame, out_dir: str, folder: str) -> str:
    """Write the lines as CSV files in ``folder`` and return the path of a manifest table listing those lines."""
    manifest_path = f"{out_dir}/covered/{uuid.uuid4().hex}"
    write_manifest = partial(
        lines.select("file_name", "line_no").write.parquet, manifest_path
    )
    run_concurrently(
        lines.sparkSession,
        write_manifest,
        partial(csv_records.land_exports, lines, folder),
    )
    return manifest_path


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV export exactly once as it arrives and return the ledger of per-file totals.

    Records are accepted or quarantined using the same rules as ``csv_ingest``. A header-only file still gets a
    ledger row with zero counts.
    """
    out_dir = out_dir or new_temp_path(spark, "csv-stream")
    landing_dir = f"{out_dir}/landing"
    for lines in deliveries.split_by_key(
        _find_undelivered_lines(
            read_table(spark, data_dir, "payment_csv"), landing_dir
        ),
        "file_name",
    ):
        write_next_delivery(
            spark, landing_dir, partial(_write_landing_files, lines, out_dir)
        )
        start_csv_ingest(spark, landing_dir, out_dir).awaitTermination()
    return read_ledger(spark, out_dir)
