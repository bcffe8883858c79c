"""Names of the columns with special meaning, and schema helpers. All other columns are handled by data type."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

ID = "transaction_id"
LABEL = "is_fraud"
TIME = "transaction_dt"
AMOUNT = "transaction_amt"
CARD = "card1"
RECEIVED = "received_dt"
FEATURES = "features"

TIME_ORDER = (TIME, ID)
MESSAGE_KEY = (ID, RECEIVED)
NON_FEATURE_COLUMNS = (ID, LABEL, TIME)

UNKNOWN = "unknown"
CLASS_NAMES = ("Legit", "Fraud")


class MissingInputError(ValueError):
    """Raised when a required table, column or upstream output is missing."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], operation: str
) -> None:
    """Raise a single error listing every column that ``operation`` requires but is missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in dict.fromkeys(required_columns) if name not in existing_columns
    ]
    if missing_columns:
        raise MissingInputError(
            f"{operation} needs columns that the input lacks: {', '.join(missing_columns)}"
        )


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [f.name for f in df.schema if isinstance(f.dataType, StringType)]
