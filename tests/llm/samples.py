"""Small test corpora. All texts, labels and URLs here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import create_local_df
from tests.support import read_arrow_table

# Texts chosen to exercise null handling, whitespace, Unicode and tokenization.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "1234 ... !!",
        "a",
        "A",
        "É",
        "é",
        "İstanbul ǅ ß",
        "é",
        "́",
    ),
    *(
        "one word only\x85\x1c",
        "two words",
        "Three small words",
        "nul\x00byte",
        "𝐳🙂 漢字 ▁ ▁▁x",
    ),
    *(
        "it's  they'll   've\n\n  x ",
        "<|endoftext|> <s> <0x41>",
        "a" * 5000,
        " " * 300 + "x",
        "=" * 333,
    ),
    *("line\nline\n \n \nline\r\nline", "w " * 8, "w " * 9, "#*$%&|<> " * 25),
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """id key row kept size score group label hash slot shard copies fingerprint n_words n_rows target
                      ids text_hash quality content host classes odd.name""".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_local_df(spark, list(enumerate(texts)), "doc_id long, text string")


def _with_conflicting_columns(rows: list[dict], schema: pa.Schema) -> pa.Table:
    table = pa.Table.from_pylist(rows, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return table


def make_edge_case_dataset(source: str, target: Path) -> str:
    """Write a dataset with nulls in every column, very long texts, duplicate rows and conflicting column names."""
    docs, labels, pages = (
        read_arrow_table(source, name) for name in ("documents", "labels", "pages")
    )
    doc_rows = docs.to_pylist()
    long_text = prose(0, 60_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text.upper(), long_text + " the end"]
    edge_case_docs = [
        {"doc_id": -n, "text": text, "source": "Odd" if n % 2 else None}
        for n, text in enumerate(texts, 1)
    ]
    null_id_docs = [
        {"text": text, "source": "src1"}
        for text in (prose(1, 50), prose(2, 50), doc_rows[5]["text"])
    ]
    all_docs = [
        *doc_rows,
        *edge_case_docs,
        *null_id_docs,
        {"doc_id": 2**63 - 1, "source": "émpty"},
        doc_rows[3],
        doc_rows[3],
        edge_case_docs[0],
    ]
    pq.write_table(
        _with_conflicting_columns(all_docs, docs.schema),
        target / "documents.parquet",
        row_group_size=50,
    )

    label_rows = labels.to_pylist()
    edge_case_labels = [
        {"doc_id": -1, "quality": 0},
        {"doc_id": -5},
        {"quality": 1},
        {"doc_id": 10**9, "quality": 1},
    ]
    pq.write_table(
        pa.Table.from_pylist(
            label_rows + edge_case_labels + label_rows[:1], labels.schema
        ),
        target / "labels.parquet",
    )

    page_rows = pages.to_pylist()
    edge_case_pages = [
        {"page_id": -1},
        page_rows[0] | {"page_id": -2, "html": ""},
        page_rows[1] | {"page_id": None, "url": None},
        page_rows[2],
    ]
    pq.write_table(
        _with_conflicting_columns(page_rows + edge_case_pages, pages.schema),
        target / "pages.parquet",
    )
    return str(target)


def make_empty_dataset(source: str, target: Path) -> str:
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            read_arrow_table(source, name).slice(0, 0), target / f"{name}.parquet"
        )
    return str(target)
