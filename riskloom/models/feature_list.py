"""The saved feature list, which transforms raw payments into the feature vectors that saved models expect."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.functions import fragments
from riskloom.functions.fragments import quoted
from riskloom.functions.payments import DERIVED_FEATURES, derived_features
from riskloom.operators.cards import CardMeans
from riskloom.operators.preparation import category_index_sql
from riskloom.operators.scaling import Scaler
from riskloom.runtime import create_local_df
from riskloom.schema import (
    AMOUNT,
    CARD,
    FEATURES,
    TIME,
    UNKNOWN,
    require_columns,
    text_columns,
)

MAX_INLINE_LIST_LENGTH = 256


@dataclass(frozen=True)
class Feature:
    """A model input. Categorical features have ``categories``; numeric ones impute missing values with ``fill_value``."""

    name: str
    categories: list[str]
    fill_value: float

    def raw_sql(self, stored_as_text: bool) -> str:
        """Return SQL for the value before imputation or encoding, which is null if missing."""
        if self.categories:
            return quoted(self.name)
        return (
            fragments.parse_double(quoted(self.name))
            if stored_as_text
            else fragments.number(self.name)
        )

    def with_code(self, payments: DataFrame) -> DataFrame:
        """Add the category index with a broadcast join if the model's category list is too long to search per row."""
        if len(self.categories) <= MAX_INLINE_LIST_LENGTH:
            return payments
        schema = f"{quoted(f'{self.name}:code')} int, _category string"
        lookup_df = broadcast(
            create_local_df(
                payments.sparkSession, list(enumerate(self.categories)), schema
            )
        )
        join_condition = expr(
            f"coalesce(string({quoted(self.name)}), '{UNKNOWN}') = _category"
        )
        return payments.join(lookup_df, join_condition, "left").drop("_category")

    def entry_sql(self, stored_as_text: bool) -> str:
        """Return SQL for this feature's element of the feature vector. Apply ``with_code`` first."""
        if len(self.categories) > MAX_INLINE_LIST_LENGTH:
            return f"double(coalesce({quoted(f'{self.name}:code')}, {len(self.categories)}))"
        if self.categories:
            return f"double({category_index_sql(self.name, self.categories)})"
        return f"coalesce({self.raw_sql(stored_as_text)}, {fragments.double(self.fill_value)})"


@dataclass(frozen=True)
class FeatureList:
    features: list[Feature]
    autoencoder_scaler: Scaler
    sequence_scaler: Scaler

    @classmethod
    def from_table(cls, table: pa.Table) -> "FeatureList":
        rows = table.sort_by("feature_no").to_pylist()

        def build_scaler(prefix: str) -> Scaler:
            return Scaler(
                *(
                    np.array([row[f"{prefix}_{stat}"] for row in rows])
                    for stat in ("mean", "scale")
                )
            )

        features = [
            Feature(row["feature"], row["categories"], row["fill_value"])
            for row in rows
        ]
        return cls(features, build_scaler("ae"), build_scaler("seq"))

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def input_columns(self) -> list[str]:
        """The payment columns required to build the feature vector."""
        return list(
            dict.fromkeys(
                [
                    TIME,
                    AMOUNT,
                    CARD,
                    *(name for name in self.names if name not in DERIVED_FEATURES),
                ]
            )
        )

    def narrow(self, payments: DataFrame, *keep_cols: str) -> DataFrame:
        """Select only ``keep_cols`` and ``input_columns``, raising if any input column is missing."""
        require_columns(payments, self.input_columns, "the saved feature list")
        return payments.selectExpr(
            *map(quoted, dict.fromkeys([*keep_cols, *self.input_columns]))
        )

    def with_vectors(
        self, payments: DataFrame, card_means: CardMeans, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep_cols``, the individual feature columns and the ``features`` vector. Supports streaming input."""
        string_cols = set(text_columns(payments))
        vector_sql = fragments.typed_array(
            feature.entry_sql(feature.name in string_cols) for feature in self.features
        )
        features_df = card_means.attach(self.narrow(payments, *keep_cols)).withColumns(
            derived_features(card_means.own_or_overall())
        )
        for feature in self.features:
            features_df = feature.with_code(features_df)
        return features_df.selectExpr("*", f"{vector_sql} AS {FEATURES}")

    def audit(self, payments: DataFrame, card_means: CardMeans) -> DataFrame:
        """Return the missing value count, unseen category count and mean standardised value for each feature."""
        string_cols = set(text_columns(payments))

        def build_stats_sql(feature: Feature, mean: float, scale: float) -> str:
            raw = feature.raw_sql(feature.name in string_cols)
            encoded = feature.entry_sql(feature.name in string_cols)
            unseen_count = (
                f"count_if({raw} IS NOT NULL AND {encoded} = {len(feature.categories)})"
            )
            return f"""struct(
                {fragments.text(feature.name)} AS feature,
                count(*) AS n_payments,
                count(*) - count({raw}) AS n_missing,
                {unseen_count if feature.categories else "0L"} AS n_unlisted,
                avg(({encoded} - {fragments.double(mean)}) / {fragments.double(scale)}) AS mean_standardized)"""

        stats_exprs = map(
            build_stats_sql,
            self.features,
            self.sequence_scaler.mean,
            self.sequence_scaler.scale,
        )
        stats_df = self.with_vectors(payments, card_means).selectExpr(
            f"array({', '.join(stats_exprs)}) AS described"
        )
        return stats_df.selectExpr("inline(described)")
