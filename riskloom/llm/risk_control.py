"""Select cutoffs with a guaranteed bound on the false rejection rate, using Learn then Test (Angelopoulos et al., 2021).

For each stratum, rule and cutoff on a fixed grid, an exact binomial test checks the null hypothesis that the cutoff
rejects more than the allowed fraction of good items. Passing is equivalent to the Clopper-Pearson upper bound being
within that fraction. Within a grid, a stricter cutoff never has a smaller p-value, so the tests form a fixed sequence
and share one significance level; a Bonferroni correction applies across strata and rules. The guarantee holds for any
choice among the passing cutoffs.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count_if,
    desc,
    exp,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
    sequence,
    struct,
    when,
)

GRID_STEPS = 200


def grid_step(value: Column) -> Column:
    """Round ``value`` up to the grid over [0, 1] and return the step index, clamped to the grid's range."""
    return least(greatest(ceil(value * GRID_STEPS), lit(0)), lit(GRID_STEPS))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Return the exact probability of at most ``k`` successes in ``n`` trials, using log space to avoid underflow."""

    def add_term(acc: Column, i: Column) -> Column:
        log_term = acc["term"] + log((n - i + 1) / i) + math.log(p / (1 - p))
        log_total = greatest(acc["total"], log_term) + log1p(
            exp(-F.abs(acc["total"] - log_term))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = n * math.log1p(-p)
    log_sum = aggregate(
        sequence(lit(1), k),
        struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        add_term,
    )
    return exp(when(k > 0, log_sum["total"]).otherwise(log_p_zero))


def select_cutoffs(
    observations: DataFrame, max_rate: float, level: float, good_worth: float
) -> DataFrame:
    """Select at most one cutoff per stratum and rule from ``observations`` (stratum, rule, value from 0 to 1, good).

    An item is rejected if the ``grid_step`` of its value exceeds ``last_step``. A cutoff is eligible if the null
    hypothesis that it rejects more than ``max_rate`` of the good items has a p-value of at most ``level``. The selected
    cutoff maximises the gain, ``bad_rejected - good_worth * good_rejected``, with ties broken by the loosest cutoff. It
    lies midway between the adjacent observed values. Rules that have no eligible cutoff with positive gain are omitted.

    Returns stratum, rule, last_step, n_good, good_rejected, bad_rejected and p_value. Only histograms are shuffled.
    """
    histogram = observations.groupBy(
        "stratum", "rule", grid_step(col("value")).alias("step")
    ).agg(count_if("good").alias("good"), count_if(~col("good")).alias("bad"))
    rule_window = Window.partitionBy("stratum", "rule")
    step_desc_window = rule_window.orderBy(desc("step"))
    candidates = histogram.select(
        "stratum",
        "rule",
        floor((col("step") + lead("step").over(step_desc_window)) / 2).alias(
            "last_step"
        ),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(step_desc_window).alias("good_rejected"),
        F.sum("bad").over(step_desc_window).alias("bad_rejected"),
    )
    good_rejected = col("good_rejected")
    n_good = col("n_good")
    gain = col("bad_rejected") - good_worth * good_rejected
    tested = candidates.withColumn(
        "p_value",
        when(
            good_rejected < max_rate * n_good,
            binomial_cdf(good_rejected, n_good, max_rate),
        ),
    )
    eligible = tested.filter((col("p_value") <= level) & (gain > 0))
    rank = row_number().over(rule_window.orderBy(gain.desc(), desc("last_step")))
    return eligible.withColumn("place", rank).filter("place = 1").drop("place")
