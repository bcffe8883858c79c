"""Jobs that evaluate how well the gateway score, individual features and the saved models detect fraud."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnan,
    lit,
    struct,
    when,
)

from riskloom.functions.decisions import (
    FRAUD_CUTOFF,
    THRESHOLD_EPSILON,
    exceeds_threshold,
    nullable_double,
    share,
)
from riskloom.functions.payments import WEEK, period_start
from riskloom.models import scoring
from riskloom.models.ensemble import SCORE_COLUMNS, BlendSettings
from riskloom.models.forest import Forest
from riskloom.models.saved import TREES_TABLE, SavedModels
from riskloom.operators import metrics
from riskloom.operators.joins import distinct_join_keys
from riskloom.operators.profiling import fraud_counts
from riskloom.operators.versions import current_versions
from riskloom.plans.scores import (
    Deployment,
    calibrate_ensemble,
    build_ensemble_log_entries,
    score_payments,
)
from riskloom.runtime import (
    run_concurrently,
    create_local_df,
    materialize,
    new_temp_path,
)
from riskloom.schema import (
    AMOUNT,
    ID,
    LABEL,
    NON_FEATURE_COLUMNS,
    TIME,
    numeric_columns,
)
from riskloom.sources.run_log import RunLog
from riskloom.sources.tables import read_parallelized, read_table

GATEWAY_SCORE = "gateway_score"
TREES_PER_STAGE = 100
PROBABILITY_BANDS = 10
CUTOFFS = tuple(step / 20 for step in range(1, 20))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway score's full ROC curve, with one point per distinct score.

    Each point counts the payments at or above its threshold; point 0 flags nothing and has no threshold. Unscored
    payments are excluded, and a rate is null if its class is absent.
    """
    return metrics.roc_points(read_table(spark, data_dir, "payments"), GATEWAY_SCORE)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway score's precision and number of flagged payments at each recall level."""
    return metrics.precision_recall_points(
        read_table(spark, data_dir, "payments"), GATEWAY_SCORE
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gateway score's exact ROC AUC and average precision.

    Returns one row, computed over scored payments. Scores are not binned, ties count as 0.5 in the AUC, and
    precision is not interpolated.
    """
    return metrics.ranking_summary(
        read_table(spark, data_dir, "payments"), GATEWAY_SCORE
    ).drop("best")


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gateway score threshold that maximises Youden's J (recall minus false positive rate).

    Ties go to the higher score, and the result is empty if no threshold separates the classes. ``n_on_threshold``
    counts the payments whose prediction depends on whether the comparison is ``>`` or ``>=``.
    """
    summary_df = metrics.ranking_summary(
        read_table(spark, data_dir, "payments"), GATEWAY_SCORE
    )
    return summary_df.filter("best IS NOT NULL").select("best.*").drop("gain")


def approx_roc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gateway score's AUC and best threshold without sorting the scores.

    Returns one row. The counts are exact; the AUC and threshold are estimated from bins at the fraud score
    quantiles, and are null if either class is absent.
    """
    return metrics.estimated_ranking_summary(
        read_table(spark, data_dir, "payments"), GATEWAY_SCORE
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and averaged precision, recall and F1 for flagging gateway scores above 0.5.

    Always returns the rows 'Legit', 'Fraud', 'accuracy', 'macro avg' and 'weighted avg'. Unscored payments are
    excluded, and a ratio with a zero denominator is reported as 0.
    """
    score = col(GATEWAY_SCORE)
    scored_df = read_table(spark, data_dir, "payments").filter(
        score.isNotNull() & ~isnan(score)
    )
    return metrics.class_report(scored_df, exceeds_threshold(score))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of every numeric feature, including sparse ones.

    Each feature is evaluated on its non-missing values. An AUC below 0.5 is as informative as one above: it means
    that frauds tend to have lower values.
    """
    payments_df = read_table(spark, data_dir, "payments")
    metrics_df = metrics.rank_metrics_by_column(
        payments_df, numeric_columns(payments_df, NON_FEATURE_COLUMNS)
    )
    return metrics_df.selectExpr(
        "column_name AS feature", "n_scored AS n_present", "n_fraud", "roc_auc"
    )


def auc_by_stage(
    vectors_df: DataFrame, forest: Forest, interval: int = TREES_PER_STAGE
) -> DataFrame:
    """Return (boosting_round, n_trees, roc_auc) for each round divisible by ``interval`` and for the last round."""
    tree_numbers = forest.tree_numbers
    stages = [
        tree_no
        for tree_no in tree_numbers
        if tree_no % interval == 0 or tree_no == tree_numbers[-1]
    ]
    margins_df = materialize(scoring.with_staged_margins(vectors_df, forest, stages))
    aucs = metrics.column_aucs(margins_df, [f"margin_{tree_no}" for tree_no in stages])
    rows = [
        (tree_no, tree_numbers.index(tree_no) + 1, auc)
        for tree_no, auc in zip(stages, aucs.values())
    ]
    return create_local_df(
        vectors_df.sparkSession, rows, "boosting_round int, n_trees int, roc_auc double"
    )


def staged_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved tree model's AUC across boosting rounds.

    Returns a row for the first tree, every hundredth after it, and the last. A plateau indicates that fewer trees
    would be sufficient.
    """
    models = SavedModels.load(spark, data_dir, TREES_TABLE)
    return auc_by_stage(models.payment_vectors(LABEL), models.forest)


def _classification_metrics(is_flagged: Column) -> list[Column]:
    """Return the aggregates ``n_flagged``, ``fraud_precision``, ``fraud_recall`` and ``fraud_f1``."""
    is_fraud = col(LABEL) == 1
    n_flagged = count_if(is_flagged)
    n_fraud = count_if(is_fraud)
    n_true_positives = count_if(is_flagged & is_fraud)
    return [
        n_flagged.alias("n_flagged"),
        share(n_true_positives, n_flagged).alias("fraud_precision"),
        share(n_true_positives, n_fraud).alias("fraud_recall"),
        share(2 * n_true_positives, n_flagged + n_fraud).alias("fraud_f1"),
    ]


def weekly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the saved tree model's weekly performance to detect when it needs retraining.

    Returns each week's volume, mean probability, AUC, and precision and recall at 0.5. Payments are assigned to
    weeks by event time, even if they arrived late. AUC is null for weeks with only one class.
    """
    models = SavedModels.load(spark, data_dir, TREES_TABLE)
    week_no = (period_start(col(TIME), WEEK) / WEEK).cast("bigint")
    vectors_df = (
        models.payment_vectors(TIME, LABEL).withColumn("week_no", week_no).drop(TIME)
    )
    scored_df = materialize(scoring.with_tree_scores(vectors_df, models.forest))
    weekly_df = scored_df.groupBy("week_no").agg(
        *fraud_counts(),
        avg("fraud_probability").alias("mean_probability"),
        *_classification_metrics(exceeds_threshold(col("fraud_probability"))),
    )
    auc_df = metrics.roc_auc(scored_df, "fraud_probability", "week_no")
    metric_columns = (
        "n_payments",
        "n_fraud",
        "n_flagged",
        "mean_probability",
        "roc_auc",
        "fraud_precision",
        "fraud_recall",
    )
    return weekly_df.join(auc_df, "week_no").select("week_no", *metric_columns)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tree model's predicted probability with the observed fraud rate in ten bins.

    Oversampling and the fraud class weight inflate the probabilities, so this table is needed to interpret them in
    model explanations.
    """
    models = SavedModels.load(spark, data_dir, TREES_TABLE)
    scored_df = scoring.with_tree_scores(models.payment_vectors(LABEL), models.forest)
    band_no = expr(
        f"least(int(fraud_probability * {PROBABILITY_BANDS}), {PROBABILITY_BANDS - 1}) AS band_no"
    )
    return scored_df.groupBy(band_no).agg(
        *fraud_counts(),
        avg("fraud_probability").alias("mean_probability"),
        avg(LABEL).alias("fraud_share"),
    )


def tree_cutoff_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tree model's decision cutoffs from 0.05 to 0.95 by payment count and amount.

    The default cutoff of 0.5 ignores misclassification costs. Returns one row per cutoff with its true positives
    (caught fraud), false negatives (missed fraud) and false positives (flagged legitimate payments).
    """
    models = SavedModels.load(spark, data_dir, TREES_TABLE)
    scored_df = scoring.with_tree_scores(
        models.payment_vectors(LABEL, AMOUNT), models.forest
    )
    n_exceeded = sum(
        exceeds_threshold(col("fraud_probability"), cutoff).cast("int")
        for cutoff in CUTOFFS
    ).alias("n_exceeded")
    bins_df = scored_df.groupBy(LABEL, n_exceeded).agg(
        count("*").alias("n"), F.sum(AMOUNT).alias("amount")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def summarize_cutoff(index: int, cutoff: float) -> Column:
        is_flagged = col("n_exceeded") > index
        is_fraud = col(LABEL) == 1
        return struct(
            lit(cutoff).alias("cutoff"),
            sum_if("n", is_flagged & is_fraud).alias("n_caught"),
            sum_if("n", ~is_flagged & is_fraud).alias("n_missed"),
            sum_if("n", is_flagged & ~is_fraud).alias("n_false_alarms"),
            sum_if("amount", is_flagged & is_fraud).alias("caught_amount"),
            sum_if("amount", ~is_flagged & is_fraud).alias("missed_amount"),
            sum_if("amount", is_flagged & ~is_fraud).alias("false_alarm_amount"),
        )

    summaries = array(
        *(summarize_cutoff(index, cutoff) for index, cutoff in enumerate(CUTOFFS))
    )
    return bins_df.agg(summaries.alias("cutoffs")).select(inline("cutoffs"))


def _compare_models(
    blended_df: DataFrame, settings: BlendSettings, aucs: dict[str, float | None]
) -> DataFrame:
    """Return one row of metrics per model and one for the ensemble, each evaluated at its own threshold."""
    ae_threshold = settings.alarm_threshold and settings.alarm_threshold / (
        settings.largest_error + THRESHOLD_EPSILON
    )
    thresholds = {"autoencoder": ae_threshold, "ensemble": settings.threshold}

    def summarize_model(model_name: str, score_column: str) -> Column:
        threshold = thresholds.get(model_name, FRAUD_CUTOFF)
        return struct(
            lit(model_name).alias("model_name"),
            avg(score_column).alias("mean_score"),
            nullable_double(aucs[score_column]).alias("roc_auc"),
            nullable_double(threshold).alias("threshold"),
            *_classification_metrics(exceeds_threshold(col(score_column), threshold)),
        )

    summaries = array(*(summarize_model(*item) for item in SCORE_COLUMNS.items()))
    return blended_df.agg(summaries.alias("models")).select(inline("models"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three saved models and their ensemble by mean score, AUC and classification metrics.

    Returns four rows. Each model is evaluated at its operating threshold: 0.5 for the tree and sequence models, the
    alarm threshold for the autoencoder, and the calibrated threshold for the ensemble.
    """
    ensemble, raw_scores_df = score_payments(spark, data_dir, LABEL)
    settings, aucs = calibrate_ensemble(ensemble, raw_scores_df)
    return _compare_models(settings.blend(raw_scores_df), settings, aucs)


def feed_decision_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the deployed models on new, labelled feed payments that were not used for calibration."""
    deployment = Deployment.open(
        spark, data_dir, f"{out_dir or new_temp_path(spark, 'feed-quality')}/settings"
    )
    models = deployment.saved
    feed_df = current_versions(read_parallelized(spark, data_dir, "payment_feed"))
    existing_ids_df = models.payments.select(ID).join(
        distinct_join_keys(feed_df, ID), ID, "left_semi"
    )
    unseen_df = feed_df.filter(f"{LABEL} IS NOT NULL").join(
        existing_ids_df, ID, "left_anti"
    )
    blended_df = materialize(deployment.decide(models.vectors(unseen_df, LABEL)))
    return _compare_models(
        blended_df,
        deployment.settings,
        metrics.column_aucs(blended_df, list(SCORE_COLUMNS.values())),
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and frauds for each combination of the three models' flags.

    Rows where ``tree_flag`` is false and another flag is true show the fraud that the two neural networks catch
    and the tree model misses. ``fraud_amount`` is the total amount of the fraudulent payments.
    """
    _, scores_df = score_payments(spark, data_dir, LABEL, AMOUNT)
    return scores_df.groupBy(
        exceeds_threshold(col("tree_score")).alias("tree_flag"),
        exceeds_threshold(
            col("recon_error"), metrics.alarm_threshold(scores_df, "recon_error")
        ).alias("ae_flag"),
        exceeds_threshold(col("seq_score")).alias("seq_flag"),
    ).agg(*fraud_counts(), expr(f"sum(IF({LABEL} = 1, {AMOUNT}, 0)) AS fraud_amount"))


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search positive ensemble weights that sum to 1, in steps of 0.1, by exact AUC.

    Scores the payments once and returns all 36 combinations, including the default weights. ``is_best`` marks
    exactly one; ties go to the higher tree weight, then the higher autoencoder weight.
    """
    ensemble, raw_scores_df = score_payments(spark, data_dir, LABEL)
    weight_grid = {
        f"blend_{t}_{a}": (t, a, 10 - t - a)
        for t in range(1, 9)
        for a in range(1, 10 - t)
    }
    formula = "({} * tree_score + {} * ae_score + {} * seq_score) / 10"
    scores_df = ensemble.scale_errors(raw_scores_df).blend(raw_scores_df)
    blends_df = scores_df.selectExpr(
        LABEL,
        *(
            f"{formula.format(*tenths)} AS {name}"
            for name, tenths in weight_grid.items()
        ),
    )
    aucs = metrics.column_aucs(blends_df, list(weight_grid))
    best_blend = max(weight_grid, key=lambda name: (aucs[name] or 0, weight_grid[name]))
    rows = [
        (*tenths, aucs[name], name == best_blend)
        for name, tenths in weight_grid.items()
    ]
    return create_local_df(
        spark,
        rows,
        "tree_tenths int, ae_tenths int, seq_tenths int, roc_auc double, is_best boolean",
    )


def run_metrics_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each saved model and the ensemble, append a run for each to the run log, and return the log.

    The log is append-only and in long format (one row per run and entry), so runs with different metrics share one
    table. A metric is null if it is undefined because a class is absent.
    """
    ensemble, raw_scores_df = score_payments(spark, data_dir, LABEL)
    (settings, aucs), (avg_precision,) = run_concurrently(
        spark,
        lambda: calibrate_ensemble(ensemble, raw_scores_df),
        lambda: metrics.ranking_summary(raw_scores_df, "tree_score")
        .select("average_precision")
        .first(),
    )
    tree_params = {
        "n_estimators": len(ensemble.forest.tree_numbers),
        "max_depth": ensemble.forest.max_depth,
    }

    run_log = RunLog(spark, f"{out_dir or new_temp_path(spark, 'evaluation')}/run_log")
    run_log.append(
        "trees_v1",
        {"auc_roc": aucs["tree_score"], "avg_precision": avg_precision},
        tree_params,
    )
    run_log.append(
        "autoencoder_v1",
        {"auc_roc": aucs["ae_score"], "threshold": settings.alarm_threshold},
    )
    run_log.append("sequence_v1", {"auc_roc": aucs["seq_score"]})
    run_log.append("ensemble_v1", build_ensemble_log_entries(settings, aucs["score"]))
    return run_log.read().select(
        "experiment", "run_name", "entry_kind", "entry_name", "entry_value"
    )
