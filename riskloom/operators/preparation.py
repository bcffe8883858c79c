"""Preprocess joined raw payments into a numeric feature table with no missing values.

Fitting (``Preparation.fit``) is separate from applying the result (``transform``), so that new payments
are preprocessed exactly like the training data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskloom.functions import fragments
from riskloom.functions.fragments import quoted
from riskloom.functions.payments import DERIVED_FEATURES, derived_features
from riskloom.operators.cards import CARD_KEY, CardMeans, FilledCard
from riskloom.operators.columns import (
    category_codes,
    select_dense_columns,
    exact_medians,
)
from riskloom.operators.joins import lookup_join
from riskloom.runtime import run_concurrently, materialize
from riskloom.schema import (
    AMOUNT,
    CARD,
    ID,
    LABEL,
    TIME,
    UNKNOWN,
    numeric_columns,
    require_columns,
    text_columns,
)
from riskloom.sources import files
from riskloom.sources.tables import write_table

REQUIRED_COLUMNS = (ID, LABEL, TIME, AMOUNT, CARD)
# Columns with up to this many categories are encoded with an inline array lookup; larger ones use a join.
MAX_INLINE_CATEGORIES = 32
BYTES_PER_CATEGORY_CODE = 64


def category_index_sql(name: str, categories: list[str]) -> str:
    """Build SQL for a string column's 0-based index in ``categories``.

    Nulls are treated as 'unknown', and unseen values map to ``len(categories)``.
    """
    categories_sql = fragments.typed_array(map(fragments.text, categories), "STRING")
    position_sql = f"array_position({categories_sql}, coalesce(string({quoted(name)}), '{UNKNOWN}'))"
    return f"int(pmod({position_sql} - 1, {len(categories) + 1}))"


@dataclass(frozen=True)
class TextCodes:
    """A label encoder backed by a (column_name, category, code) lookup table and per-column size statistics."""

    table: DataFrame
    extents: dict[str, dict]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> "TextCodes":
        table = materialize(category_codes(df, columns))
        inline_categories_sql = f"collect_list(IF(code < {MAX_INLINE_CATEGORIES}, struct(code, category), NULL))"
        stats_sql = f"""struct(count(*) AS n_codes, sum(octet_length(category) + {BYTES_PER_CATEGORY_CODE}) AS n_bytes,
                            sort_array({inline_categories_sql}).category AS first_categories)"""
        column_stats = table.groupBy("column_name").agg(expr(stats_sql)).collect()
        return cls(
            table, {name: stats.asDict() for name, stats in sorted(column_stats)}
        )

    def encode(self, df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Replace each fitted string column with its category codes. Unseen values get the next unused code.

        ``source_df`` holds the same values before any join. It is sampled for hot keys if a lookup table is too
        large to broadcast.
        """
        inline_stats = {
            name: s
            for name, s in self.extents.items()
            if s["n_codes"] == len(s["first_categories"])
        }
        df = df.withColumns(
            {
                name: expr(category_index_sql(name, s["first_categories"]))
                for name, s in inline_stats.items()
            }
        )
        for name, stats in self.extents.items():
            if name in inline_stats:
                continue
            codes = self.table.filter(col("column_name") == name).selectExpr(
                "category AS _text", "code AS _code"
            )
            key_expr = f"coalesce(string({quoted(name)}), '{UNKNOWN}') AS _text"
            encoded = lookup_join(
                df.selectExpr("*", key_expr),
                codes,
                "_text",
                stats["n_bytes"],
                source_df.selectExpr(key_expr),
            )
            df = encoded.withColumn(
                name, expr(f"coalesce(_code, {stats['n_codes']})")
            ).drop("_text", "_code")
        return df


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state: selected feature columns in table order, medians, category codes and card means."""

    kept: list[str]
    medians: dict[str, float | None]
    codes: TextCodes
    cards: CardMeans

    @property
    def features(self) -> list[str]:
        return [*self.kept, *DERIVED_FEATURES]

    @classmethod
    def fit(
        cls, joined: DataFrame, feature_cols: list[str] | None = None
    ) -> "Preparation":
        """Fit on payments joined with their identity columns. ``joined`` is scanned several times.

        Pass ``feature_cols`` to reuse an existing result of ``select_dense_columns``.
        """
        require_columns(joined, REQUIRED_COLUMNS, "preparation")
        feature_cols = (
            select_dense_columns(joined, joined.select(ID).limit(0))
            if feature_cols is None
            else feature_cols
        )
        numeric_cols = numeric_columns(joined)
        text_cols = [name for name in text_columns(joined) if name in feature_cols]

        def fit_numeric_stats() -> tuple[dict, CardMeans]:
            # Derived features need an imputed card and amount even if those columns are dropped.
            median_stats = exact_medians(
                joined,
                [
                    name
                    for name in numeric_cols
                    if name in (*feature_cols, CARD, AMOUNT)
                ],
            )
            medians = {name: median for name, (_, median) in median_stats.items()}
            imputed_card = (
                FilledCard.of(joined, medians[CARD]) if CARD in medians else None
            )
            return medians, CardMeans.fit(
                _impute_medians(joined.select(CARD, AMOUNT), medians), imputed_card
            )

        (medians, cards), codes = run_concurrently(
            joined.sparkSession,
            fit_numeric_stats,
            lambda: TextCodes.fit(joined, text_cols),
        )
        return cls(
            [name for name in feature_cols if name in (*numeric_cols, *text_cols)],
            medians,
            codes,
            cards,
        )

    def transform(self, joined: DataFrame, with_card_key: bool = False) -> DataFrame:
        """Return the ID, label, time, selected columns and derived features. Rows are transformed independently.

        The label column is optional. ``with_card_key`` adds the exact, imputed card key used to group sequences.
        """
        if LABEL not in joined.columns:
            joined = joined.withColumn(LABEL, lit(None))
        input_cols = list(dict.fromkeys([*REQUIRED_COLUMNS, *self.kept]))
        require_columns(joined, input_cols, "the saved preparation")
        imputed = _impute_medians(
            joined.selectExpr(*map(quoted, input_cols)), self.medians
        )
        # Pack numeric columns that no lookup needs into one array, so the joins copy them in a single step.
        packed_cols = [
            name
            for name in input_cols
            if name in self.medians and name not in REQUIRED_COLUMNS
        ]
        other_cols = (quoted(name) for name in input_cols if name not in packed_cols)
        packed = imputed.selectExpr(
            *other_cols, f"{fragments.wide_array(map(quoted, packed_cols))} AS _carried"
        )
        enriched = self.cards.attach(packed).withColumns(
            derived_features(self.cards.own_or_overall())
        )
        key_exprs = (
            f"bigint({ID}) AS {ID}",
            f"int({LABEL}) AS {LABEL}",
            f"bigint({TIME}) AS {TIME}",
        )
        unpack_exprs = {
            name: f"_carried[{i}] AS {quoted(name)}"
            for i, name in enumerate(packed_cols)
        }
        if packed_cols:
            unpack_exprs[packed_cols[0]] = (
                f"{fragments.without_codegen('_carried[0]')} AS {quoted(packed_cols[0])}"
            )
        if CARD in self.medians:
            unpack_exprs[CARD] = f"double({CARD_KEY}) AS {CARD}"
        output_exprs = (
            unpack_exprs.get(name, quoted(name))
            for name in self.features + [CARD_KEY] * with_card_key
        )
        return self.codes.encode(enriched, joined).selectExpr(*key_exprs, *output_exprs)

    def save(self, path: str) -> None:
        spark = self.codes.table.sparkSession
        run_concurrently(
            spark,
            lambda: write_table(self.codes.table, f"{path}/codes"),
            lambda: self.cards.save(path),
        )
        state = {
            "kept": self.kept,
            "medians": self.medians,
            "text_columns": self.codes.extents,
        }
        files.write_json(spark, f"{path}/preparation.json", state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        state = files.read_json(spark, f"{path}/preparation.json")
        codes = TextCodes(spark.read.parquet(f"{path}/codes"), state["text_columns"])
        return cls(state["kept"], state["medians"], codes, CardMeans.load(spark, path))


def _impute_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill missing values with medians. Skips the card column, which could lose precision as a double."""
    impute_cols = medians.keys() - {CARD}
    return df.selectExpr(
        *(
            (
                f"{fragments.number(c, medians[c])} AS {quoted(c)}"
                if c in impute_cols
                else quoted(c)
            )
            for c in df.columns
        )
    )
