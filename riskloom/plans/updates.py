"""Jobs that incrementally update stored tables with the feed's new payments, late labels and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.operators.cards import card_measures, mean_amount
from riskloom.operators.versions import CorrectableTotals, PaymentTable
from riskloom.runtime import new_temp_path
from riskloom.schema import AMOUNT, CARD, ID, LABEL, RECEIVED, TIME
from riskloom.sources.deliveries import split_by_arrival
from riskloom.sources.tables import read_parallelized, read_table


def payments_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed, batch by batch, into a stored copy of payments, keeping the latest version of each.

    A payment's latest message replaces its entire stored row, so batches may arrive out of order or be replayed.
    Returns the main columns of the merged table, with ``change_kind`` set to 'kept', 'updated' or 'inserted'.
    """
    table = PaymentTable(spark, out_dir or new_temp_path(spark, "merged-payments"))
    table.start_from(read_parallelized(spark, data_dir, "payments"))
    for batch_df in split_by_arrival(read_table(spark, data_dir, "payment_feed")):
        table.merge(batch_df)
    return table.read().select(ID, LABEL, TIME, AMOUNT, CARD, RECEIVED, "change_kind")


def card_means_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the saved payment count and mean amount of each card.

    Only cards affected by the feed are rewritten, and a correction retracts the previous amount from the previous
    card. Returns each card that still has payments, with its count before and after the refresh and its new mean.
    """
    payments_df = read_table(spark, data_dir, "payments")
    totals = CorrectableTotals(
        spark,
        out_dir or new_temp_path(spark, "card-totals"),
        CARD,
        col(CARD),
        card_measures(),
    )
    totals.start_from(payments_df)
    totals.apply(read_table(spark, data_dir, "payment_feed"))
    joined_df = (
        totals.read()
        .filter("n_payments > 0")
        .join(payments_df.groupBy(CARD).count(), CARD, "left")
    )
    n_before = coalesce("count", lit(0))
    return joined_df.select(
        CARD,
        n_before.alias("n_before"),
        "n_payments",
        mean_amount().alias("mean_amount"),
    )
