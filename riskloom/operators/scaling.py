"""Feature vector assembly and standardisation by mean and population standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, posexplode

from riskloom.functions import fragments
from riskloom.schema import FEATURES

STABLE_BITS = 24


def assemble_features(columns: Sequence[str], fill_value: float = 0.0) -> Column:
    """Combine numeric columns into a ``features`` array of doubles, replacing null and NaN with ``fill_value``."""
    return expr(
        fragments.wide_array(fragments.number(name, fill_value) for name in columns)
    ).alias(FEATURES)


def feature_moments(vectors_df: DataFrame, populations: Mapping[str, str]) -> DataFrame:
    """Compute (population, column_no, mean_value, scale_value) for each non-empty population in a single scan.

    ``populations`` maps each population name to its SQL predicate. Constant features get a scale of 1.
    """
    membership_sql = ", ".join(
        f"IF({condition}, {fragments.text(name)}, NULL)"
        for name, condition in populations.items()
    )
    tagged_df = vectors_df.select(
        array_to_vector(FEATURES).alias("vector"),
        expr(f"array({membership_sql}) AS populations"),
    )
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        col("vector")
    )
    summary_df = (
        tagged_df.selectExpr("vector", "explode(populations) AS population")
        .filter("population IS NOT NULL")
        .groupBy("population")
        .agg(summary.alias("summary"))
    )
    stat_arrays = (
        vector_to_array(col(f"summary.{name}")).alias(name)
        for name in ("mean", "variance", "min", "max")
    )
    feature_stats = posexplode(arrays_zip(*stat_arrays)).alias("column_no", "x")
    return summary_df.select("population", "summary.count", feature_stats).selectExpr(
        "population",
        "column_no",
        "IF(x.min = x.max, x.min, x.mean) AS mean_value",
        "IF(x.min = x.max OR x.variance = 0, 1, sqrt(x.variance * (count - 1) / count)) AS scale_value",
    )


@dataclass(frozen=True)
class Scaler:
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, vectors_df: DataFrame) -> "Scaler | None":
        """Fit a scaler on all rows, or return None if the input is empty."""
        moments = sorted(
            feature_moments(vectors_df, {"all": "true"}).collect(),
            key=lambda row: row.column_no,
        )
        if not moments:
            return None
        return cls(
            np.array([row.mean_value for row in moments]),
            np.array([row.scale_value for row in moments]),
        )

    def stabilized(self) -> "Scaler":
        """Round off the low-order bits, which vary with summation order and which training would amplify."""
        step = np.exp2(np.floor(np.log2(self.scale)) - STABLE_BITS)
        return Scaler(
            np.rint(self.mean / step) * step, np.rint(self.scale / step) * step
        )

    def column(self) -> Column:
        """Return an expression that standardises the ``features`` column."""
        scaled_exprs = (
            f"({FEATURES}[{i}] - {fragments.double(mean)}) / {fragments.double(scale)}"
            for i, (mean, scale) in enumerate(zip(self.mean, self.scale))
        )
        return expr(fragments.typed_array(scaled_exprs))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) / self.scale
