"""Test datasets with the edge cases found in real exports. All the modifications below are synthetic."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.models.saved import FEATURES_TABLE, NETWORKS_TABLE, TREES_TABLE
from tests.support import read_arrow_table

HEADER = "transaction_id,is_fraud,transaction_dt,transaction_amt,card1,channel,dist1,count1,v60,memo"
SKEWED_CARD = 7

# Strings chosen to exercise null handling, quoting, escaping and Unicode.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "unknown",
        " web ",
        "#x",
        "it's",
        "${spark.app.name}",
        "a\\",
        '"',
        '""',
        'a"b,c',
        '\\"',
    ),
    *(
        "line\nbreak",
        "line\r\nbreak",
        "\r",
        "a\rb",
        "\n",
        "\t",
        "a\x00b",
        "\ufeffx",
        "é",
        "e\u0301",
        "～",
        "𝐳",
    ),
    'long, "quoted" ' * 2000,
]

# Deliberately malformed and borderline CSV records.
EDGE_CASE_LINES = [
    *("", " ", ",,,,,,,,,", HEADER, "1,0,1,1,1,a,1,1,1", "1,0,1,1,1,a,1,1,1,m,extra"),
    *(
        '1,0,1,1,1,a,1,1,1,"open',
        '1,0,1,1,1,a"b,1,1,1,m',
        '1,0,1,1,1,"a"b,1,1,1,m',
        '1,0,1,1,1, "a",1,1,1,m',
    ),
    *(
        '"1","1","2","3.5","4","NA","","null",None,"say ""hi"", \\"',
        '1,0,1,1,1,"""",1,1,1,""""""',
    ),
    *(
        f"1,{label},1,1,1,a,1,1,1,m"
        for label in ("+1", " 01 ", "-0", "2", "1.0", "true")
    ),
    *(
        f"{key},0,1,1,1,a,1,1,1,m"
        for key in (
            "9223372036854775807",
            "9223372036854775808",
            "-9223372036854775808",
        )
    ),
    *(f"1,0,1,{x},1,a,1,1,1,m" for x in ("1e3", ".5", "4.", "+3", " 7 ")),
    *(
        f"1,0,1,{x},1,a,1,1,1,m"
        for x in ("1d", "0x1F", "1e999", "inf", ".", "٣", "\t1")
    ),
    *(
        f"1,0,1,1,1,a,1,1,1,{memo}"
        for memo in ("5\u2028", "\u0085", " NA", '"' + 'a""b,' * 20000 + '"')
    ),
]

Rows = list[dict]


def copy_with_transforms(
    source: str, target: Path, **changes: Callable[[Rows], Rows]
) -> str:
    """Copy a data directory, applying the given transform to the rows of each named table."""
    for name in (
        "payments",
        "payment_identity",
        "payment_feed",
        "payment_csv",
        FEATURES_TABLE,
        TREES_TABLE,
        NETWORKS_TABLE,
    ):
        table = read_arrow_table(source, name)
        if name in changes:
            table = pa.Table.from_pylist(changes[name](table.to_pylist()), table.schema)
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def make_edge_case_dataset(source: str, target: Path) -> str:
    rng = random.Random(5)
    history = read_arrow_table(source, "payments").to_pylist()

    def perturb_row(row: dict) -> dict:
        overrides = [
            {"card1": SKEWED_CARD, "transaction_dt": 5_000_000},
            {"card1": SKEWED_CARD},
            {
                "card1": None,
                "gateway_score": rng.choice([float("nan"), None, 0.5, 0.0, -0.0]),
            },
            {"transaction_dt": -rng.randrange(1_000_000)},
            {
                "transaction_amt": rng.choice(
                    [-1.0, -250.5, 0.0, 20.0, 500.0, 1000.0, 250_000.25]
                )
            },
            {
                name: rng.choice(EDGE_CASE_TEXTS)
                for name in ("channel", "payer_domain", "memo")
            },
        ]
        return row | rng.choice(overrides) if rng.random() < 0.8 else row

    def transform_payments(rows: Rows) -> Rows:
        fraud_row = next(row for row in rows if row["is_fraud"])
        duplicate_charges = [fraud_row | {"transaction_id": key} for key in range(12)]
        return rng.sample(
            [*map(perturb_row, rows), *duplicate_charges],
            len(rows) + len(duplicate_charges),
        )

    def transform_identity(rows: Rows) -> Rows:
        null_row = dict.fromkeys(rows[0]) | {"transaction_id": 3}
        skewed_rows = [rows[0] | {"transaction_id": 4, "id_score": float("nan")}] * 150
        return [
            *rows,
            null_row,
            null_row,
            *skewed_rows,
            *(row | {"transaction_id": 5} for row in rows[:20]),
        ]

    def transform_feed(rows: Rows) -> Rows:
        received_times = [row["received_dt"] for row in rows]
        rows_to_correct = [*rng.choices(history[-200:], k=80), *rng.choices(rows, k=80)]
        corrections = [
            perturb_row(row)
            | {"received_dt": rng.randint(min(received_times), max(received_times))}
            for row in rows_to_correct
        ]
        return [*rows, *corrections, *[corrections[0]] * 40]

    def transform_csv(rows: Rows) -> Rows:
        exports = {
            "odd +name%41=é.csv": [HEADER, *EDGE_CASE_LINES],
            "_0012": [HEADER],
            "a/b.csv": [HEADER, EDGE_CASE_LINES[-2]],
        }
        lines = [
            (name, line_no, text)
            for name, texts in exports.items()
            for line_no, text in enumerate(texts, 1)
        ]
        return rows + [
            dict(zip(rows[0], (-line_id, *line)))
            for line_id, line in enumerate(lines, 1)
        ]

    return copy_with_transforms(
        source,
        target,
        payments=transform_payments,
        payment_identity=transform_identity,
        payment_feed=transform_feed,
        payment_csv=transform_csv,
    )
