"""Exact ranking and classification metrics. Rows with a null or NaN score are excluded."""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from riskloom.operators.batches import chunk_by_size
from riskloom.operators.columns import reindex_by_column_name, unpivot_numeric
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.selection import quantiles
from riskloom.runtime import ship_package, get_parallelism
from riskloom.schema import CLASS_NAMES, LABEL

ALARM_QUANTILE = 0.95
MAX_SCORE_BINS = 1000
# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2500
# Approximate number of scores that a task ranks at a time.
SCORES_PER_RANGE = 2_000_000
SAMPLES_PER_RANGE = 64
SCORE_COUNT_DTYPE = np.dtype([("score", np.float64), ("n_rows", np.int32)])


def _labelled_scores(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    scores = df.select(*by, LABEL, col(score_col).cast("double").alias("threshold"))
    return scores.filter(
        f"threshold IS NOT NULL AND NOT isnan(threshold) AND {LABEL} IS NOT NULL"
    )


def class_counts() -> list[Column]:
    """Return the aggregate expressions ``n_fraud`` and ``n_legit``."""
    return [
        expr(f"count_if({LABEL} = 1) AS n_fraud"),
        expr(f"count_if({LABEL} = 0) AS n_legit"),
    ]


def threshold_counts(
    df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct score (``threshold``) with class counts at it, at or above it, and in total."""
    counts = (
        _labelled_scores(df, score_col, by)
        .groupBy(*by, "threshold")
        .agg(*class_counts(), lit(1).alias("point"))
    )
    return with_running_totals(
        counts, [desc("threshold")], ["n_fraud", "n_legit", "point"], by
    )


def roc_points(df: DataFrame, score_col: str) -> DataFrame:
    """Return the full ROC curve: the origin and one point per distinct score, numbered by descending score."""
    counts = threshold_counts(df, score_col)
    points = counts.selectExpr(
        "running_point AS point_no",
        "threshold",
        "running_n_fraud AS true_positives",
        "running_n_legit AS false_positives",
        "try_divide(running_n_fraud, total_n_fraud) AS tpr",
        "try_divide(running_n_legit, total_n_legit) AS fpr",
    )
    totals = _labelled_scores(df, score_col).agg(*class_counts())
    origin = totals.selectExpr(
        "0L",
        "double(NULL)",
        "0L",
        "0L",
        "try_divide(0, n_fraud)",
        "try_divide(0, n_legit)",
    )
    return points.union(origin)


def precision_recall_points(df: DataFrame, score_col: str) -> DataFrame:
    """Return precision and recall at each distinct fraud score. Other thresholds only lower precision."""
    fraud_thresholds = threshold_counts(df, score_col).filter("n_fraud > 0")
    return fraud_thresholds.selectExpr(
        "threshold",
        "running_n_fraud + running_n_legit AS n_flagged",
        "running_n_fraud / n_flagged AS fraud_precision",
        "running_n_fraud / total_n_fraud AS fraud_recall",
    )


def _summarize(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    # tpr - fpr, scaled by both class sizes. Decimal arithmetic avoids overflow and keeps ties exact.
    scaled_youden = """CAST(running_n_fraud AS DECIMAL(18)) * CAST(total_n_legit AS DECIMAL(18))
              - CAST(running_n_legit AS DECIMAL(18)) * CAST(total_n_fraud AS DECIMAL(18))"""
    best_expr = f"""max(IF(n_fraud > 0 AND {scaled_youden} > 0, struct(
        {scaled_youden} AS gain,
        threshold,
        try_divide(running_n_fraud, total_n_fraud) AS tpr,
        try_divide(running_n_legit, total_n_legit) AS fpr,
        running_n_fraud + running_n_legit - n_fraud - n_legit AS n_above,
        n_fraud + n_legit AS n_on_threshold), NULL)) AS best"""
    agg_exprs = (
        "coalesce(sum(n_fraud + n_legit), 0) AS n_scored",
        "coalesce(sum(n_fraud), 0) AS n_fraud",
        "try_divide(sum(n_legit * (running_n_fraud - n_fraud / 2)), double(sum(n_fraud)) * sum(n_legit)) AS roc_auc",
        """try_divide(sum(n_fraud * (running_n_fraud / (running_n_fraud + running_n_legit))), sum(n_fraud))
           AS average_precision""",
        best_expr,
    )
    return counts.groupBy(*by).agg(*map(expr, agg_exprs))


def ranking_summary(df: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return (by..., n_scored, n_fraud, roc_auc, average_precision, best). Undefined metrics are null.

    Tied pairs count half towards the AUC, and average precision is not interpolated. ``best`` describes the
    threshold with the largest positive tpr - fpr (Youden's index); ties go to the highest threshold.
    """
    return _summarize(threshold_counts(df, score_col, by), by)


def rank_metrics_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one ``ranking_summary`` row per ``column_name``. Duplicate values are aggregated before the shuffle."""
    summary = ranking_summary(
        unpivot_numeric(df, columns, [LABEL]), "value", ["column_no"]
    )
    return reindex_by_column_name(summary, columns).fillna(
        {"n_scored": 0, "n_fraud": 0}
    )


def roc_auc(df: DataFrame, score_col: str, by: str) -> DataFrame:
    """Return (by, roc_auc) per value of an integer column, using a rank sum. ``df`` is scanned twice and sorted once.

    Each fraud row is emitted twice, sorting just before and just after the legitimate rows with the same score.
    Counting the legitimate rows before each entry then counts a tied pair once and a concordant pair twice.
    """
    entries = _labelled_scores(df, score_col, [by]).selectExpr(
        # Sorting is fastest when the first sort key already distinguishes most rows.
        f"{by} * 4096D + least(greatest(threshold, -1024), 1024) AS rough_order",
        by,
        "threshold + 0 AS score",
        f"explode(IF({LABEL} = 1, array(-1, 1), array(0))) AS side",
    )
    # Salt with the input partition ID so that a very frequent score can span several range partitions.
    sort_cols = entries.columns
    salted = entries.withColumn("origin", spark_partition_id())
    sorted_df = salted.repartitionByRange(
        get_parallelism(df.sparkSession), *sort_cols, "origin"
    ).sortWithinPartitions(*sort_cols)
    indexed = sorted_df.selectExpr(
        by,
        "side",
        "spark_partition_id() AS range_no",
        f"monotonically_increasing_id() % {1 << 33} AS place",
    )
    range_stats = indexed.groupBy(by, "range_no").agg(
        expr("count_if(side != 0) AS n_entries"),
        expr("count_if(side = 0) AS n_legit"),
        expr("sum(abs(side) * place) - count_if(side != 0) * min(place) AS rank_sum"),
    )
    legit_offset = F.sum("n_legit").over(
        Window.partitionBy(by).orderBy("range_no")
    ) - col("n_legit")
    legit_before = (
        "rank_sum - n_entries * (n_entries - 1) DIV 2 + n_entries * double(n_earlier)"
    )
    auc = expr(
        f"try_divide(sum({legit_before}), double(sum(n_entries)) * sum(n_legit)) AS roc_auc"
    )
    return range_stats.withColumn("n_earlier", legit_offset).groupBy(by).agg(auc)


def _pack_score_counts(scores: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """Serialize the distinct scores and their counts into one buffer per range delimited by ``edges``."""
    unique_scores, counts = np.unique(scores, return_counts=True)
    score_counts = np.empty(len(unique_scores), SCORE_COUNT_DTYPE)
    score_counts["score"], score_counts["n_rows"] = unique_scores, counts
    return [
        part.tobytes()
        for part in np.split(score_counts, np.searchsorted(unique_scores, edges))
    ]


def _compute_range_stats(key: tuple, tallies: pa.Table) -> pa.Table:
    """Return a range's class counts and ``wins`` (Mann-Whitney U): pairs where fraud scores higher, plus half of ties."""
    legit, fraud = (
        np.frombuffer(b"".join(tallies[name].to_pylist()), SCORE_COUNT_DTYPE)
        for name in ("legit", "fraud")
    )
    order = np.argsort(legit["score"])
    sorted_scores = legit["score"][order]
    cum_counts = np.r_[0, legit["n_rows"][order].cumsum(dtype=np.int64)]
    legit_below = (
        sum(
            cum_counts[np.searchsorted(sorted_scores, fraud["score"], side)]
            for side in ("left", "right")
        )
        / 2
    )
    stats = (
        *(part.as_py() for part in key),
        int(fraud["n_rows"].sum()),
        int(cum_counts[-1]),
        legit_below @ fraud["n_rows"],
    )
    return pa.table(
        [[value] for value in stats],
        ["column_no", "range_no", "n_fraud", "n_legit", "wins"],
    )


def column_aucs(df: DataFrame, score_cols: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact AUC of each score column. The columns must have no missing values.

    Each column is split into ranges that are ranked independently; a fraud row also outranks all legitimate rows in
    lower ranges. Scores are shuffled as packed arrays. Range boundaries are sampled and affect only partitioning.
    """
    n_fraud, n_legit = df.agg(*class_counts()).first()
    if not (n_fraud and n_legit):
        return dict.fromkeys(score_cols)
    ship_package(df.sparkSession)
    scores = df.selectExpr(*(f"double({name}) AS {name}" for name in score_cols), LABEL)
    n_rows = n_fraud + n_legit
    edges = [np.empty(0)] * len(score_cols)
    if n_rows > SCORES_PER_RANGE:
        sample = (
            scores.drop(LABEL)
            .sample(SAMPLES_PER_RANGE / SCORES_PER_RANGE, seed=1)
            .toArrow()
        )
        edges = [
            np.sort(column.to_numpy())[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
            for column in sample.columns
        ]

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            batches, lambda batch: batch.num_rows * len(edges), SCORES_PER_RANGE
        ):
            *columns, labels = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            for column_idx, (column, column_edges) in enumerate(zip(columns, edges)):
                legit, fraud = (
                    _pack_score_counts(column[labels == label], column_edges)
                    for label in (0, 1)
                )
                arrays = [column_idx] * len(legit), range(len(legit)), legit, fraud
                yield pa.record_batch(
                    list(arrays), ["column_no", "range_no", "legit", "fraud"]
                )

    range_stats = (
        scores.mapInArrow(
            pack_by_range,
            "column_no bigint, range_no bigint, legit binary, fraud binary",
        )
        .repartition(
            math.ceil(n_rows * len(score_cols) / SCORES_PER_RANGE),
            "column_no",
            "range_no",
        )
        .groupBy("column_no", "range_no")
        .applyInArrow(
            _compute_range_stats,
            "column_no bigint, range_no bigint, n_fraud bigint, n_legit bigint, wins double",
        )
    )
    legit_offset = F.sum("n_legit").over(
        Window.partitionBy("column_no").orderBy("range_no")
    ) - col("n_legit")
    adjusted_stats = range_stats.withColumn(
        "wins", col("wins") + col("n_fraud") * legit_offset.cast("double")
    )
    u_statistics = dict(adjusted_stats.groupBy("column_no").sum("wins").collect())
    return {
        name: u_statistics[column_idx] / (n_fraud * n_legit)
        for column_idx, name in enumerate(score_cols)
    }


def best_threshold(df: DataFrame, score_col: str) -> float | None:
    """Return the threshold that maximizes Youden's index (``best`` in ``ranking_summary``)."""
    return ranking_summary(df, score_col).select("best.threshold").first().threshold


def estimated_ranking_summary(df: DataFrame, score_col: str) -> DataFrame:
    """Estimate (n_scored, n_fraud, roc_auc, threshold) from binned scores, in two scans and without shuffling rows.

    Bin edges are quantiles of the fraud scores, and each edge value gets its own bin. A bin with several distinct
    scores therefore holds under 0.2% of the fraud rows, which bounds the error at 0.002 for tpr - fpr and at
    0.001 for the AUC.
    """
    scores = _labelled_scores(df, score_col).withColumn(
        "threshold", col("threshold") + 0.0
    )
    probabilities = [i / MAX_SCORE_BINS for i in range(MAX_SCORE_BINS + 1)]
    sketch = expr(
        f"percentile_approx(threshold, array({', '.join(map(str, probabilities))}), {SKETCH_ACCURACY})"
    )
    edges = sorted(set(scores.filter(f"{LABEL} = 1").agg(sketch).first()[0] or [0.0]))
    return _summarize_bins(scores, edges)


def _summarize_bins(scores: DataFrame, edges: list[float]) -> DataFrame:
    """Compute ranking metrics over bins. With at most two bins per edge, an unpartitioned window is safe."""
    splits = sorted(
        {
            -math.inf,
            math.inf,
            *edges,
            *(math.nextafter(edge, math.inf) for edge in edges),
        }
    )
    binned = Bucketizer(splits=splits, inputCol="threshold", outputCol="bin").transform(
        scores
    )
    counts = binned.groupBy("bin").agg(
        F.min("threshold").alias("threshold"), *class_counts()
    )
    global_window = Window.partitionBy()
    totals = {
        f"total_{m}": F.sum(m).over(global_window) for m in ("n_fraud", "n_legit")
    }
    running_totals = {
        f"running_{m}": F.sum(m).over(global_window.orderBy(desc("bin")))
        for m in ("n_fraud", "n_legit")
    }
    summary = _summarize(counts.withColumns(totals | running_totals))
    # If no threshold has a positive tpr - fpr, fall back to one that flags nothing.
    threshold = when(
        col("roc_auc").isNotNull(), coalesce("best.threshold", lit(sys.float_info.max))
    )
    return summary.select(
        "n_scored", "n_fraud", "roc_auc", threshold.alias("threshold")
    )


def alarm_threshold(
    df: DataFrame, score_col: str, q: float = ALARM_QUANTILE
) -> float | None:
    """Return the exact ``q`` quantile of the legitimate rows' scores, or None if there are no such rows."""
    ((_, threshold),) = quantiles(df.filter(f"{LABEL} = 0"), [score_col], q)
    return threshold


def estimated_alarm_threshold(
    df: DataFrame, score_col: str, q: float = ALARM_QUANTILE
) -> float | None:
    """Approximate ``alarm_threshold`` with a mergeable sketch. The rank error is within 0.1%."""
    return (
        df.filter(f"{LABEL} = 0")
        .agg(percentile_approx(score_col, q, SKETCH_ACCURACY))
        .first()[0]
    )


def class_report(df: DataFrame, prediction: Column) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages. 0 / 0 is 0."""
    counts = df.select(LABEL, prediction.cast("int").alias("decided")).selectExpr(
        *(f"count_if({LABEL} = {c}) AS support_{c}" for c in (0, 1)),
        *(
            f"count_if({LABEL} IS NOT NULL AND decided = {c}) AS decided_{c}"
            for c in (0, 1)
        ),
        *(f"count_if({LABEL} = {c} AND decided = {c}) AS right_{c}" for c in (0, 1)),
    )

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0)"

    def build_metric_exprs(c: int) -> list[str]:
        correct = f"right_{c}"
        predicted = f"decided_{c}"
        support = f"support_{c}"
        return [
            safe_divide(correct, predicted),
            safe_divide(correct, support),
            safe_divide(f"2 * {correct}", f"{predicted} + {support}"),
        ]

    total = "support_0 + support_1"
    metric_pairs = list(zip(build_metric_exprs(0), build_metric_exprs(1)))
    report_rows = {
        CLASS_NAMES[0]: [*build_metric_exprs(0), "support_0"],
        CLASS_NAMES[1]: [*build_metric_exprs(1), "support_1"],
        "accuracy": [*[safe_divide("right_0 + right_1", total)] * 3, total],
        "macro avg": [
            *(f"({legit} + {fraud}) / 2" for legit, fraud in metric_pairs),
            total,
        ],
        "weighted avg": [
            *(
                safe_divide(f"{legit} * support_0 + {fraud} * support_1", total)
                for legit, fraud in metric_pairs
            ),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report_rows.items()
    )
    return counts.selectExpr(
        f"stack({len(report_rows)}, {stack_args}) AS (report_row, precision_score, recall_score, f1_score, support)"
    )


def collect_classification_report(predictions: DataFrame) -> list[dict]:
    """Collect the ``class_report`` of the ``prediction`` column as dicts, for use in a job report."""
    return [
        row.asDict() for row in class_report(predictions, col("prediction")).collect()
    ]
