"""Time and amount features for payments. Time is an offset in seconds, with no calendar date or time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, log1p, pmod, when

from riskloom.schema import AMOUNT, TIME

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

DERIVED_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "is_high_value",
    "transaction_amt_log",
    "amt_vs_mean",
)


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of day (0-23), including for negative offsets."""
    return (pmod(seconds, DAY) / HOUR).cast("int")


def day_of_week(seconds: Column) -> Column:
    """Return the day of week (0-6), where day 0 starts at offset 0."""
    return (pmod(seconds, WEEK) / DAY).cast("int")


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round the time down to a multiple of ``period_seconds``."""
    return seconds - pmod(seconds, period_seconds)


def is_high_value(amount: Column, limit: float = 500) -> Column:
    """Return 1 if the amount is strictly greater than ``limit``, else 0."""
    return (amount > limit).cast("int")


def log_amount(amount: Column) -> Column:
    """Return ln(1 + amount), or null for refunds of a dollar or more, where it is undefined."""
    return log1p(amount)


def clip(amount: Column, lower: float, upper: float) -> Column:
    """Clamp the amount to the bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(amount < lower, lower).when(amount > upper, upper).otherwise(amount)


def derived_features(card_mean: Column) -> dict[str, Column]:
    """Return the ``DERIVED_FEATURES`` expressions keyed by name, given the mean amount for the payment's card."""
    seconds, amount = col(TIME), col(AMOUNT)
    features = (
        hour_of_day(seconds),
        day_of_week(seconds),
        is_high_value(amount),
        log_amount(amount),
        amount - card_mean,
    )
    return dict(zip(DERIVED_FEATURES, features))
