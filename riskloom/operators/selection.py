"""Exact order statistics without sorting or shuffling the input rows.

Each pass builds a histogram per series, and the next pass refines only the bins that contain a target rank.
A pass narrows the search range by a factor of a few thousand and reads only the unresolved series. The built-in
``percentile`` would instead collect all distinct values in a single task.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import fragments

BINS_PER_DOUBLING = 64
BINS_PER_SPAN = 4096

Number = int | float


class Bin(NamedTuple):
    low: Number
    high: Number
    n: int


def _sql_literal(value: Number) -> str:
    return f"{value}L" if isinstance(value, int) else fragments.double(value)


def _compute_histograms(
    df: DataFrame, series: Sequence[str], bin_sql: str
) -> list[list[Bin]]:
    """Return each series' non-empty bins in ascending order. ``bin_sql`` must be non-decreasing in ``value``."""
    unpivoted_df = df.selectExpr(
        f"posexplode({fragments.typed_array(series)}) AS (series, value)"
    )
    bins_df = (
        unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("series", expr(f"{bin_sql} AS bin_no"))
        .agg(*map(expr, ("min(value) AS low", "max(value) AS high", "count(*) AS n")))
    )
    histograms = [[] for _ in series]
    for row in bins_df.toArrow().sort_by("low").to_pylist():
        histograms[row["series"]].append(Bin(row["low"], row["high"], row["n"]))
    return histograms


def _locate_rank(histogram: list[Bin], rank: int) -> tuple[Bin, int]:
    """Return the bin that contains ``rank`` and the rank relative to that bin."""
    for candidate in histogram:
        if rank < candidate.n:
            return candidate, rank
        rank -= candidate.n
    raise ValueError(
        "a rank lies beyond the values; the input must not change between passes"
    )


def order_statistics(
    df: DataFrame,
    series: Sequence[str],
    get_ranks: Callable[[list[int]], list[list[int]]],
) -> tuple[list[int], list[list[Number]]]:
    """Return each series' size and its values at the 0-based ranks that ``get_ranks`` derives from the sizes.

    Each series is a SQL expression; they must be all doubles or all bigints. Null and NaN values are ignored.
    """
    log_bin_sql = f"floor({BINS_PER_DOUBLING} * (1075 + log2(abs(double(value)))))"
    initial_histograms = _compute_histograms(
        df, series, f"IF(value = 0, 0, IF(value < 0, -1, 1) * {log_bin_sql})"
    )
    sizes = [sum(bin_.n for bin_ in histogram) for histogram in initial_histograms]
    target_ranks = get_ranks(sizes)
    values = [[None] * len(ranks) for ranks in target_ranks]

    searches = [
        (i, initial_histograms[i], dict(enumerate(ranks)))
        for i, ranks in enumerate(target_ranks)
    ]
    while True:
        unresolved = defaultdict(dict)
        for i, histogram, pending_ranks in searches:
            for result_idx, rank in pending_ranks.items():
                bin_, rank_in_bin = _locate_rank(histogram, rank)
                if bin_.low == bin_.high or rank_in_bin in (0, bin_.n - 1):
                    values[i][result_idx] = bin_.high if rank_in_bin else bin_.low
                else:
                    unresolved[i, bin_][result_idx] = rank_in_bin
        if not unresolved:
            return sizes, values
        bounds = [
            (series[i], _sql_literal(bin_.low), _sql_literal(bin_.high))
            for i, bin_ in unresolved
        ]
        filtered_series = [
            f"IF({value} >= {low} AND {value} <= {high}, {value}, NULL)"
            for value, low, high in bounds
        ]
        low, high = (
            f"{fragments.typed_array(bound[side] for bound in bounds)}[series]"
            for side in (1, 2)
        )
        refined_histograms = _compute_histograms(
            df,
            filtered_series,
            f"floor((value - {low}) / ({high} - {low}) * {BINS_PER_SPAN})",
        )
        searches = [
            (i, histogram, pending_ranks)
            for ((i, _), pending_ranks), histogram in zip(
                unresolved.items(), refined_histograms
            )
        ]


def quantiles(
    df: DataFrame, series: Sequence[str], q: float
) -> list[tuple[int, float | None]]:
    """Return each series' size n and its linearly interpolated value at rank ``q * (n - 1)``, or None if empty."""

    def get_adjacent_ranks(n: int) -> list[int]:
        return [math.floor(q * (n - 1)), math.ceil(q * (n - 1))] if n else []

    def interpolate(n: int, lower: float, upper: float) -> float:
        return lower + (upper - lower) * (q * (n - 1) % 1)

    sizes, values = order_statistics(
        df,
        [f"double({s})" for s in series],
        lambda counts: list(map(get_adjacent_ranks, counts)),
    )
    return [(n, interpolate(n, *pair) if n else None) for n, pair in zip(sizes, values)]
