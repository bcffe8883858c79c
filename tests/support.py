"""Helpers for comparing results and for building small inputs."""

import io
import json
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def read_arrow_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_close, a, b))
    return a == b


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        exact_first = sorted(value, key=lambda item: isinstance(item, (float, list)))
        return " ".join(map(_sort_key, exact_first))
    return f"{round(value, 5) + 0.0}" if isinstance(value, float) else repr(value)


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with 1e-9 tolerance."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    assert _column_types(tables[0]) == _column_types(tables[1]), [
        table.schema for table in tables
    ]
    actual_rows, expected_rows = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in tables
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [pair for pair in zip(actual_rows, expected_rows) if not _close(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first {mismatches[0]}"


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    negative_scores = scores[labels == 0]
    return float(
        np.mean(
            [
                (score > negative_scores).mean() + (score == negative_scores).mean() / 2
                for score in scores[labels == 1]
            ]
        )
    )
