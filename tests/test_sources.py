import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from riskloom.plans import ingest, ingest_sql, updates
from riskloom.runtime import create_local_df
from riskloom.sources import csv_records, key_ranges, keyed_tables
from riskloom.sources.batch_tables import BatchTable
from riskloom.sources.csv_raw import read_csv
from riskloom.sources.csv_tables import read_export, write_csv
from riskloom.sources.deliveries import split_by_key
from riskloom.sources.keyed_tables import KeyedTables
from riskloom.sources.tables import read_table
from tests.awkward import HEADER, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, run_sql


def test_csv_export_round_trips_text_and_overwrites_previous_export(spark, tmp_path):
    rows = [(text, 0.1 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS) if text]
    df = create_local_df(spark, rows, "a string, x double, b string")
    write_csv(df.limit(1), f"{tmp_path}/export")
    write_csv(df, f"{tmp_path}/export")
    assert_same_rows(read_export(spark, f"{tmp_path}/export", df.schema), df)


@pytest.mark.parametrize("note", ["one line", "two\nlines"])
def test_read_csv_infers_schema_from_all_rows(spark, tmp_path, note):
    (tmp_path / "raw.csv").write_text(
        f'key,gappy,junk,blank,day,note\n1,NA,1,,2024-01-01,"{note}"\n2,7,1d,,,"""x"""\n'
    )
    df = read_csv(spark, str(tmp_path / "raw.csv"))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
        "string",
    ]
    assert sorted(df.collect()) == [
        (1, None, "1", None, "2024-01-01", note),
        (2, 7.0, "1d", None, None, '"x"'),
    ]


def test_read_csv_parses_multiline_records_across_input_splits(spark, tmp_path):
    memos = [
        '"\n' * (key % 4) + f"memo,\r\n\n{key}" * (key % 3) + "." for key in range(300)
    ]
    with open(tmp_path / "raw.csv", "w", newline="") as file:
        csv.writer(file).writerows([("key", "line_text"), *enumerate(memos)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    try:
        assert sorted(read_csv(spark, str(tmp_path / "raw.csv")).collect()) == list(
            enumerate(memos)
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_table_does_not_modify_session_config(spark, small_data):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, small_data, "payments")
    assert session.conf.getAll == conf_before


def test_ingest_is_idempotent(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic export with one valid and one malformed record.
    (tmp_path / "in" / "day 1.csv").write_text(
        f"{HEADER}\r\n1,0,5,2.5,,web,,,,\r\n2,0,5,oops,,web,,,,\r\n"
    )
    for _ in range(2):
        accepted_df = ingest.ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert [row[:5] for row in accepted_df.collect()] == [
            ("day 1.csv", 1, 0, 5, 2.5)
        ]
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert quarantined_rows == [
        ("day 1.csv", "bad_value", "transaction_amt", "2,0,5,oops,,web,,,,")
    ]


def test_ingest_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        HEADER.replace("dist1,count1", "count1,dist1") + "\n"
    )
    with pytest.raises(csv_records.HeaderError, match="swapped.csv"):
        ingest.ingest_folder(spark, str(tmp_path), f"{tmp_path}/out")


def test_large_export_is_split_into_parts_and_ingested(spark, awkward_data, tmp_path):
    csv_records.land_exports(
        read_table(spark, awkward_data, "payment_csv"),
        f"{tmp_path}/in",
        lines_per_part=25,
    )
    assert len(list(tmp_path.glob("in/*/part=2/*.txt"))) > 1
    accepted_df = ingest.ingest_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_same_rows(accepted_df, run_sql(ingest_sql.CSV_INGEST, awkward_data))
    expected_quarantine = run_sql(ingest_sql.CSV_QUARANTINE, awkward_data).drop_columns(
        ["line_id", "line_no"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), expected_quarantine
    )


def test_upsert_is_atomic_across_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "MAX_CHANGE_SETS", 2)
    tables = KeyedTables(spark, str(tmp_path), {"a": "id", "b": "id"})
    for step in range(5):
        changes_df = spark.range(step, step + 2).selectExpr("id", f"{step} AS step")
        tables.upsert(a=changes_df, b=changes_df)
    expected = [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)]
    with pytest.raises((PySparkException, Py4JJavaError)):
        tables.upsert(
            a=changes_df.selectExpr("id", "9 AS step"),
            b=changes_df.selectExpr("id", "int(1 / (id - 5)) AS step"),
        )
    assert (
        sorted(tables.read("a").collect())
        == sorted(tables.read("b").collect())
        == expected
    )
    assert sorted(tables.read("a", only=spark.range(3, 5)).collect()) == expected[3:5]


def test_small_batch_reads_and_rewrites_only_files_with_matching_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_ranges, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(keyed_tables, "MAX_CHANGE_SETS", 0)
    df = spark.range(1000).selectExpr("id", "0 AS step")
    keys_df = spark.range(5, 1000, 900)
    tables = KeyedTables(spark, str(tmp_path), {"a": "id"})
    batch_table = BatchTable(spark, f"{tmp_path}/b", df.schema, "id")
    tables.upsert(a=df.repartition(3))
    batch_table.append(0, df)
    for matched_df in (
        tables.read("a", only=keys_df),
        batch_table.candidates(keys_df, before=1),
    ):
        assert len(matched_df.inputFiles()) == 2 and sorted(matched_df.collect()) == [
            (5, 0),
            (905, 0),
        ]
    files_before = set(tables.read("a").inputFiles())
    tables.upsert(a=keys_df.selectExpr("id", "1 AS step"))
    assert (
        len(files_before) >= 10
        and len(files_before - set(tables.read("a").inputFiles())) == 2
    )
    assert dict(tables.read("a").groupBy("step").count().collect()) == {0: 998, 1: 2}


def test_uncommitted_batch_is_ignored_on_read_and_rewritten_on_retry(spark, tmp_path):
    df = spark.range(10)
    table = BatchTable(spark, str(tmp_path), df.schema)
    df.limit(4).write.parquet(f"{tmp_path}/batch_no=0")
    assert table.read().isEmpty()
    table.append(0, df)
    table.append(0, df.limit(1))
    assert_same_rows(table.read(), df)


def test_card_means_refresh_is_idempotent(spark, awkward_data, tmp_path):
    first_result = updates.card_means_refresh(
        spark, awkward_data, str(tmp_path)
    ).toArrow()
    manifest_before = (tmp_path / "tables.json").read_text()
    assert_same_rows(
        updates.card_means_refresh(spark, awkward_data, str(tmp_path)), first_result
    )
    assert (tmp_path / "tables.json").read_text() == manifest_before
