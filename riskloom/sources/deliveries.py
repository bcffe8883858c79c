"""Split an archived table into deliveries for an incremental job. Each row appears unchanged in exactly one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from riskloom.schema import RECEIVED

NUM_DELIVERIES = 2


def split_by_arrival(
    feed: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split the feed into equal-width ``received_dt`` ranges, earliest first."""
    min_time, max_time = feed.selectExpr(
        f"coalesce(min({RECEIVED}), 0)", f"coalesce(max({RECEIVED}), 0)"
    ).first()
    interval = (max_time - min_time) // num_deliveries + 1
    starts = range(min_time, min_time + num_deliveries * interval, interval)
    return [
        feed.filter(col(RECEIVED).between(start, start + interval - 1))
        for start in starts
    ]


def split_by_key(
    df: DataFrame, key: str, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Hash-partition a table that has no arrival time, so rows with the same ``key`` share a delivery."""
    return [
        df.filter(pmod(xxhash64(key), num_deliveries) == bucket)
        for bucket in range(num_deliveries)
    ]
