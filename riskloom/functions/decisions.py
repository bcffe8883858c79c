"""Column expressions for converting scores to decisions and computing ratio metrics."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, least, lit, try_divide, when

# Probability thresholds above which a payment is flagged as fraud and as high risk, respectively.
FRAUD_CUTOFF = 0.5
HIGH_RISK_CUTOFF = 0.8
# Added to denominators to avoid division by zero.
THRESHOLD_EPSILON = 1e-10


def nullable_double(value: float | None) -> Column:
    return lit(value).cast("double")


def exceeds_threshold(
    score: Column, threshold: float | None = FRAUD_CUTOFF, inclusive: bool = False
) -> Column:
    """Return ``score > threshold``, or ``>=`` if ``inclusive``. Always false when ``threshold`` is None."""
    if threshold is None:
        return lit(False)
    return score >= threshold if inclusive else score > threshold


def prediction(
    score: Column, threshold: float | None = FRAUD_CUTOFF, inclusive: bool = False
) -> Column:
    """Return ``exceeds_threshold`` as a 0/1 column named ``prediction``."""
    return (
        exceeds_threshold(score, threshold, inclusive).cast("int").alias("prediction")
    )


def fraud_decision(probability: Column, threshold: float = FRAUD_CUTOFF) -> Column:
    return when(probability > threshold, "FRAUD").otherwise("LEGIT")


def risk_level(probability: Column) -> Column:
    """Bucket the probability into HIGH, MEDIUM or LOW. The bands are fixed, regardless of the decision threshold."""
    return (
        when(probability > HIGH_RISK_CUTOFF, "HIGH")
        .when(probability > FRAUD_CUTOFF, "MEDIUM")
        .otherwise("LOW")
    )


def normalized_error(error: Column, max_error: float) -> Column:
    """Normalize a reconstruction error by the maximum error seen during calibration, capped at 1."""
    return least(error / (max_error + THRESHOLD_EPSILON), lit(1.0))


def weighted_blend(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the named columns, added in the given order."""
    return reduce(add, (col(name) * weight for name, weight in weights.items()))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero or either input is null."""
    return try_divide(numerator * 100.0, denominator)
