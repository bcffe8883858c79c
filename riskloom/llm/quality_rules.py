"""Quality rules with cutoffs calibrated to bound the false rejection rate, using only DataFrame functions.

Two base rules are fixed: a document needs at least ``MIN_WORDS`` words, with at most ``MAX_REPEAT_PERCENT`` percent of
them in repeated windows. The ``RULES`` are calibrated on labelled documents that pass both. Neither the rules nor the
cutoff grid is learned from the labels, so all labels can be used as the holdout set.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from riskloom.llm.corpus import HASHED_ROW_BYTES, text_or_empty, join_group_stats
from riskloom.llm.risk_control import GRID_STEPS, grid_step, select_cutoffs
from riskloom.llm.text_measures import compute_text_metrics
from riskloom.operators.joins import fits_broadcast
from riskloom.runtime import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Each rule is a ratio of two ``compute_text_metrics`` counts (numerator, denominator). Higher means lower quality.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_windows": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echo_words", "n_words"),
}


@dataclass(frozen=True)
class RiskLimits:
    """With probability ``confidence``, no rule rejects more than ``false_rejection`` of any stratum's good documents.

    The guarantee holds simultaneously for all strata and rules, provided the labelled documents are a random sample.
    The combined false rejection rate of a stratum's active rules is at most the sum of their limits. Strata with fewer
    than ``min_good`` good labels, or none, are pooled, and the guarantee applies to the pool as a whole. Within these
    limits, ``good_worth`` is the cost of a false rejection: a cutoff rejects a good document only if doing so also
    rejects more than that many bad ones.
    """

    false_rejection: float = 0.02
    confidence: float = 0.95
    min_good: int = 400
    good_worth: float = 4.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _rule_ratios() -> Column:
    ratios = {
        rule: coalesce(try_divide(*count_cols), lit(0.0))
        for rule, count_cols in RULES.items()
    }
    return array(
        *(
            struct(lit(rule).alias("rule"), ratio.alias("value"))
            for rule, ratio in ratios.items()
        )
    )


def _stratum_key(by: str) -> Column:
    """Wrap the ``by`` column in a struct to make it a null-safe join key."""
    return struct(col(by).alias("name")).alias("group")


def _build_holdout(docs: DataFrame, labels: DataFrame, by: str) -> DataFrame:
    """Return the group, label and rule ratios of labelled documents that pass the base rules. Text is not shuffled."""
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    )
    texts = docs.select("doc_id", "text", _stratum_key(by))
    if fits_broadcast(doc_labels.count() * HASHED_ROW_BYTES):
        metrics = texts.join(broadcast(doc_labels), "doc_id").select(
            "*", compute_text_metrics(text_or_empty())
        )
    else:
        metrics = texts.select(
            "doc_id", "group", compute_text_metrics(text_or_empty())
        ).join(doc_labels, "doc_id")
    passed = metrics.filter(~_fails_base_rules()).select(
        "doc_id", "group", "good", _rule_ratios().alias("shares")
    )
    return materialize(passed.distinct())


@dataclass(frozen=True)
class QualityRules:
    """Calibrated quality rules.

    ``cutoffs`` has one row per stratum and active rule, with its supporting counts and p-value; the pooled stratum is
    null. ``groups`` maps each value of the ``by`` column to the cutoffs of its stratum.
    """

    by: str
    cutoffs: DataFrame
    groups: DataFrame

    @classmethod
    def calibrate(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        by: str = "lang",
        limits: RiskLimits = RiskLimits(),
    ) -> "QualityRules":
        """Select cutoffs for each value of ``by``, including null, from ``labels`` (doc_id, quality: 1 good, 0 bad).

        Null labels are ignored, duplicate rows count once, and a document with conflicting labels is treated as good.
        Where there are too few labels for any cutoff to pass the significance test, only the base rules apply.
        """
        holdout = _build_holdout(docs, labels, by)
        group_sizes = docs.groupBy(_stratum_key(by)).agg(count("*").alias("n_rows"))
        good_counts = holdout.groupBy("group").agg(count_if("good").alias("n_good"))
        stratum = when(col("n_good") >= limits.min_good, col("group")).alias("stratum")
        strata = materialize(
            group_sizes.join(good_counts, "group", "left").select(
                "group", "n_rows", stratum
            )
        )

        n_tests = max(1, strata.select("stratum").distinct().count()) * len(RULES)
        observations = join_group_stats(holdout, strata, "group").select(
            "stratum", "good", inline("shares")
        )
        alpha = (1 - limits.confidence) / n_tests
        selected = select_cutoffs(
            observations, limits.false_rejection, alpha, limits.good_worth
        )
        cutoffs = materialize(
            selected.withColumn("cutoff", col("last_step") / GRID_STEPS)
        )

        last_steps = map_from_entries(collect_list(struct("rule", "last_step"))).alias(
            "last_steps"
        )
        active_rules = cutoffs.groupBy(col("stratum").alias("judged")).agg(last_steps)
        groups = strata.join(
            active_rules, col("stratum").eqNullSafe(col("judged")), "left"
        )
        return cls(
            by, cutoffs, materialize(groups.select("group", "n_rows", "last_steps"))
        )

    def _judged(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        metrics = (
            docs.select(passthrough_col, _stratum_key(self.by), "text")
            .select("*", compute_text_metrics(text_or_empty()))
            .drop("text")
        )
        violations = F.filter(
            _rule_ratios(),
            lambda ratio: grid_step(ratio["value"]) > col("last_steps")[ratio["rule"]],
        )
        evaluated = join_group_stats(metrics, self.groups, "group").withColumns(
            {"base_failed": _fails_base_rules(), "failed_rules": violations["rule"]}
        )
        return evaluated.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, the ``compute_text_metrics`` counts, base_failed, failed_rules (names) and kept for each row.

        Null or empty text has no words and therefore fails the base rules. Only the base rules apply to values of
        ``by`` that were not seen during calibration.
        """
        return self._judged(docs, col("doc_id")).drop(*self.groups.columns)

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass ``judge``, with all their columns. Duplicate rows are all kept or all dropped."""
        return (
            self._judged(docs, struct("*").alias("row")).filter("kept").select("row.*")
        )
