"""Line-by-line validation of CSV exports against a declared schema.

Spark's CSV reader silently repairs stray quotes and skips blank-looking lines. These errors must be reported to
the sender, so lines are read as text and parsed independently with regular expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from riskloom.functions import fragments
from riskloom.functions.fragments import parse_bigint, parse_double, quoted
from riskloom.operators.joins import distinct_join_keys
from riskloom.runtime import materialize
from riskloom.schema import AMOUNT, CARD, ID, LABEL, TIME
from riskloom.sources.csv_tables import null_if_missing_sql

# Matches a quoted or unquoted field. Possessive quantifiers avoid a stack overflow on very long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

LINES_PER_PART = 1_000_000


class HeaderError(ValueError):
    """Raised when a file's header does not match the declared columns."""


@dataclass(frozen=True)
class Field:
    """A column specification. ``kind`` is ``bigint``, ``double``, ``string`` or ``flag`` (0 or 1)."""

    name: str
    kind: str
    required: bool = False

    def value_sql(self) -> str:
        """Return SQL that casts this field's string column to its declared type, or to null if it is invalid."""
        column = quoted(self.name)
        return {
            "bigint": parse_bigint(column),
            "double": parse_double(column),
            "flag": f"CASE {parse_bigint(column)} WHEN 0 THEN 0 WHEN 1 THEN 1 END",
            "string": column,
        }[self.kind]

    def fault_sql(self) -> str:
        """Return SQL for a (reason, column_name) struct if this field fails validation, or null if it passes."""

        def error_struct_sql(reason: str) -> str:
            return f"named_struct('reason', '{reason}', 'column_name', {fragments.text(self.name)})"

        return f"""CASE WHEN {quoted(self.name)} IS NULL THEN {error_struct_sql("absent") if self.required else "NULL"}
                        WHEN {self.value_sql()} IS NULL THEN {error_struct_sql("bad_value")} END"""


PAYMENT_EXPORT = (
    Field(ID, "bigint", required=True),
    Field(LABEL, "flag", required=True),
    Field(TIME, "bigint", required=True),
    Field(AMOUNT, "double", required=True),
    Field(CARD, "bigint"),
    Field("channel", "string"),
    Field("dist1", "double"),
    Field("count1", "double"),
    Field("v60", "double"),
    Field("memo", "string"),
)


def split_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` into the given unquoted string columns and add a ``well_formed`` flag.

    Missing values are null, as are all fields of a malformed line.
    """
    record_pattern = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
    fields_sql = f"""
        CASE WHEN NOT contains(line_text, '"') THEN split(line_text, ',', -1)
             WHEN line_text RLIKE r'{record_pattern}' THEN transform(
                 regexp_extract_all(concat(line_text, ','), r'({FIELD_PATTERN}),', 1),
                 raw -> IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw))
        END"""
    # Use explode so each line is split only once; downstream filters would otherwise inline the split per field.
    split_df = lines.selectExpr("*", f"explode(array({fields_sql})) AS fields")
    well_formed = f"array_size(fields) <=> {len(columns)}"
    return split_df.selectExpr(
        *map(quoted, lines.columns),
        f"{well_formed} AS well_formed",
        *(
            f"IF({well_formed}, {null_if_missing_sql(f'get(fields, {i})')}, NULL) AS {quoted(c)}"
            for i, c in enumerate(columns)
        ),
    )


def validate(lines: DataFrame, schema: Sequence[Field] = PAYMENT_EXPORT) -> DataFrame:
    """Add the typed columns, plus the ``reason`` and ``column_name`` of the first validation error (null if valid)."""
    malformed_sql = "IF(well_formed, NULL, named_struct('reason', 'malformed', 'column_name', string(NULL)))"
    first_error_sql = (
        f"coalesce({malformed_sql}, {', '.join(field.fault_sql() for field in schema)})"
    )
    return split_fields(lines, [field.name for field in schema]).selectExpr(
        *map(quoted, lines.columns),
        f"inline(array({first_error_sql}))",
        *(f"{field.value_sql()} AS {quoted(field.name)}" for field in schema),
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines from a DataFrame of numbered lines."""
    return lines.filter("line_no > 1 AND line_text != ''")


def land_exports(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append a DataFrame of (file_name, line_no, line_text) to a landing directory as text files.

    Each export is written to a ``file_name=<name>/`` partition. Large exports are split into parts that are
    written in parallel, each starting with the header.
    """
    lines_with_part = lines.select(
        "file_name",
        "line_no",
        "line_text",
        expr(f"line_no DIV {lines_per_part} AS part"),
    )
    file_summaries = lines_with_part.groupBy("file_name").agg(
        expr("max(IF(line_no = 1, line_text, '')) AS line_text"),
        F.max("part").alias("last_part"),
    )
    headers = file_summaries.selectExpr(
        "file_name",
        "1 AS line_no",
        "line_text",
        "explode(sequence(0, last_part)) AS part",
    )
    sorted_lines = (
        lines_with_part.filter("line_no > 1")
        .unionByName(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
    )
    sorted_lines.drop("line_no").write.mode("append").partitionBy(
        "file_name", "part"
    ).text(folder)


def read_lines(reader, folder: str) -> DataFrame:
    """Read all lines under ``folder`` with source file metadata, using ``spark.read`` or ``spark.readStream``."""
    lines = reader.option("recursiveFileLookup", True).text(folder)
    return lines.select(
        _export_name(col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _export_name(uri: Column) -> Column:
    """Extract the export name from a ``file_name=<name>/part=<n>/`` path, falling back to the file's base name."""

    def unescape(escaped: Column) -> Column:
        return url_decode(replace(escaped, lit("+"), lit("%2B")))

    partition_dir = substring_index(substring_index(uri, "/", -3), "/", 1)
    partition_value = unescape(
        unescape(substr(partition_dir, lit(len("file_name=") + 1)))
    )
    return when(partition_dir.startswith("file_name="), partition_value).otherwise(
        unescape(substring_index(uri, "/", -1))
    )


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting a set of files: accepted typed rows, rejected lines and source file names."""

    accepted: DataFrame
    rejected: DataFrame
    file_names: DataFrame


def ingest_lines(
    lines: DataFrame, schema: Sequence[Field] = PAYMENT_EXPORT
) -> IngestResult:
    """Validate the file headers in the output of ``read_lines``, and split the records into accepted and rejected."""
    columns = [field.name for field in schema]
    validated_df = materialize(
        validate(lines.withColumn("line_key", monotonically_increasing_id()), schema)
    )
    first_lines = (
        validated_df.filter("split_start = 0")
        .groupBy("path")
        .agg(F.min("line_key").alias("line_key"))
    )
    header_keys = distinct_join_keys(first_lines, "line_key")
    headers = validated_df.join(header_keys, "line_key", "left_semi").select(
        "file_name", "line_text"
    )

    header_matches = " AND ".join(
        f"{quoted(name)} <=> {fragments.text(name)}" for name in columns
    )
    bad_header = (
        split_fields(headers, columns)
        .filter(f"NOT ({header_matches})")
        .orderBy("file_name")
        .first()
    )
    if bad_header:
        raise HeaderError(
            f"{bad_header.file_name} begins with {bad_header.line_text!r}, not with {','.join(columns)!r}"
        )

    invalid_df = validated_df.filter("reason IS NOT NULL AND line_text != ''").join(
        header_keys, "line_key", "left_anti"
    )
    return IngestResult(
        accepted=validated_df.filter("reason IS NULL").select(
            "file_name", *map(quoted, columns)
        ),
        rejected=invalid_df.select("file_name", "reason", "column_name", "line_text"),
        file_names=headers.select("file_name").distinct(),
    )
