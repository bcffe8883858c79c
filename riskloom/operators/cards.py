"""Aggregate the mean amount per card and attach it with a broadcast or salted join, depending on table size."""

from dataclasses import asdict, dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, when
from pyspark.sql.types import IntegralType

from riskloom.functions import fragments
from riskloom.functions.decisions import nullable_double
from riskloom.operators.joins import (
    hot_keys_from_counts,
    find_hot_keys,
    fits_broadcast,
    salted_join,
)
from riskloom.operators.selection import order_statistics
from riskloom.runtime import materialize, get_parallelism
from riskloom.schema import AMOUNT, CARD, require_columns
from riskloom.sources import files
from riskloom.sources.tables import write_table

BYTES_PER_CARD = 48
CARD_KEY = "card_key"


def card_measures() -> dict[str, Column]:
    """Return the per-payment expressions that are summed into each card's totals.

    Amounts are summed as decimals, so totals do not depend on row order and correcting an amount leaves no
    rounding error. Only amounts that could overflow the decimal sum are summed as doubles.
    """
    fits_decimal = f"abs({AMOUNT}) < 1e15"
    return {
        "n_payments": lit(1),
        "total_amount": expr(
            f"CAST(IF({fits_decimal}, {AMOUNT}, 0) AS DECIMAL(38, 10))"
        ),
        "total_outsized": expr(f"IF({fits_decimal}, 0D, {AMOUNT})"),
    }


def mean_amount() -> Column:
    """Compute the mean amount from the summed ``card_measures`` columns."""
    return expr("try_divide(double(total_amount) + total_outsized, n_payments)")


@dataclass(frozen=True)
class FilledCard:
    """Builds a join key from ``card1``, imputing missing values with the median.

    Integer cards are cast to decimals, which exactly represent every 64-bit value and any median halfway between
    two. As doubles, distinct cards above 2^53 could collide.
    """

    key_type: str
    median: str | None

    @classmethod
    def of(cls, payments: DataFrame, median: float | None) -> "FilledCard":
        """Build from the cards' double-precision ``median``, recomputing it exactly if it may have been rounded."""
        if not isinstance(payments.schema[CARD].dataType, IntegralType):
            return cls("double", None if median is None else repr(median))
        if median is not None and abs(median) >= 2**51:
            _, (middle_values,) = order_statistics(
                payments,
                [CARD],
                lambda counts: [[(counts[0] - 1) // 2, counts[0] // 2]],
            )
            median = Decimal(sum(middle_values)) / 2
        return cls("decimal(21, 1)", None if median is None else str(median))

    def key(self) -> Column:
        card = when(
            expr(fragments.number(CARD)).isNotNull(), col(CARD).try_cast(self.key_type)
        )
        return coalesce(card, lit(self.median).cast(self.key_type))


@dataclass(frozen=True)
class CardMeans:
    """A lookup DataFrame of (card_key, card_mean, n_payments), its row count, and the global mean amount."""

    table: DataFrame
    n_cards: int
    overall: float | None
    filled: FilledCard | None = None

    @classmethod
    def fit(cls, payments: DataFrame, imputer: FilledCard | None = None) -> "CardMeans":
        require_columns(payments, [CARD, AMOUNT], "a card's mean amount")
        sum_exprs = [
            F.sum(measure).alias(name) for name, measure in card_measures().items()
        ]
        totals_df = materialize(payments.groupBy(_card_key(imputer)).agg(*sum_exprs))
        overall_df = totals_df.agg(
            count(CARD_KEY).alias("n_cards"),
            *(F.sum(name).alias(name) for name in card_measures()),
        )
        n_cards, overall_mean = overall_df.select("n_cards", mean_amount()).first()
        means_df = totals_df.dropna(subset=CARD_KEY).select(
            CARD_KEY, mean_amount().alias("card_mean"), "n_payments"
        )
        return cls(means_df, n_cards, overall_mean, imputer)

    def narrowed_to(self, batch_df: DataFrame) -> "CardMeans":
        """Filter the table to the cards in ``batch_df`` if that makes it broadcastable; otherwise return it unchanged.

        A large table is then scanned rather than shuffled, and a hot card in the batch cannot skew a single task.
        """
        if fits_broadcast(self.n_cards * BYTES_PER_CARD):
            return self
        keys_df = materialize(batch_df.select(_card_key(self.filled)).distinct())
        n_cards = keys_df.count()
        if not fits_broadcast(n_cards * BYTES_PER_CARD):
            return self
        return replace(
            self,
            table=materialize(self.table.join(broadcast(keys_df), CARD_KEY, "semi")),
            n_cards=n_cards,
        )

    def attach(self, payments: DataFrame) -> DataFrame:
        """Add ``card_key`` and ``card_mean``, which is null for a missing or unknown card. Supports streaming input."""
        keyed_df = payments.select("*", _card_key(self.filled))
        means_df = self.table.drop("n_payments")
        n_bytes = self.n_cards * BYTES_PER_CARD
        if fits_broadcast(n_bytes):
            return keyed_df.join(broadcast(means_df), CARD_KEY, "left")
        if not payments.isStreaming:
            return salted_join(
                keyed_df, means_df, CARD_KEY, find_hot_keys(keyed_df, CARD_KEY), n_bytes
            )
        # A stream cannot be sampled in advance, so salt the historical hot keys and the null key.
        hot_keys = hot_keys_from_counts(self.table.select(CARD_KEY, "n_payments")) | {
            None: get_parallelism(payments.sparkSession)
        }
        return salted_join(keyed_df, means_df, CARD_KEY, hot_keys, n_bytes)

    def own_or_overall(self) -> Column:
        """Return the card's mean, falling back to the global mean. Use on the output of ``attach``."""
        return coalesce("card_mean", nullable_double(self.overall))

    def save(self, folder: str) -> None:
        write_table(self.table, f"{folder}/card_means")
        metadata = {
            "n_cards": self.n_cards,
            "overall": self.overall,
            "filled": self.filled and asdict(self.filled),
        }
        files.write_json(self.table.sparkSession, f"{folder}/card_means.json", metadata)

    @staticmethod
    def are_saved(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/card_means.json")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CardMeans":
        metadata = files.read_json(spark, f"{folder}/card_means.json")
        imputer = metadata["filled"] and FilledCard(**metadata["filled"])
        return cls(
            spark.read.parquet(f"{folder}/card_means"),
            metadata["n_cards"],
            metadata["overall"],
            imputer,
        )


def _card_key(imputer: FilledCard | None) -> Column:
    return (imputer.key() if imputer else col(CARD)).alias(CARD_KEY)
