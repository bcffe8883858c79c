"""DuckDB SQL equivalents of the evaluation jobs."""

from riskloom.plans.shared_sql import (
    CURRENT_FEED,
    PAYMENT_CELLS,
    STORED_PAYMENTS,
    TREE_SCORES,
    blended_score_ctes,
    model_vector_ctes,
    ranking_ctes,
)

_GATEWAY_RANKING = ranking_ctes(
    "SELECT 0 AS series, gateway_score AS score, is_fraud FROM payments"
)

ROC_CURVE = f"""
WITH {_GATEWAY_RANKING}
SELECT row_number() OVER (ORDER BY score DESC) AS point_no, score AS threshold, tp AS true_positives,
       fp AS false_positives, tp / nullif(all_pos, 0) AS tpr, fp / nullif(all_neg, 0) AS fpr
FROM curve
UNION ALL
SELECT 0, NULL, 0, 0, 0 / nullif(sum(pos), 0), 0 / nullif(sum(neg), 0) FROM curve"""

PRECISION_RECALL_CURVE = f"""
WITH {_GATEWAY_RANKING}
SELECT score AS threshold, tp + fp AS n_flagged, tp / (tp + fp) AS fraud_precision, tp / all_pos AS fraud_recall
FROM curve WHERE pos > 0"""

RANKING_METRICS = f"""
WITH {_GATEWAY_RANKING}
SELECT count(*) AS n_scored, count(*) FILTER (is_fraud = 1) AS n_fraud, (SELECT roc_auc FROM ranking) AS roc_auc,
       (SELECT average_precision FROM ranking) AS average_precision
FROM payments WHERE NOT isnan(gateway_score)"""

YOUDEN_THRESHOLD = f"""
WITH {_GATEWAY_RANKING}
SELECT score AS threshold, tp / all_pos AS tpr, fp / all_neg AS fpr, tp + fp - pos - neg AS n_above,
       pos + neg AS n_on_threshold
FROM curve JOIN ranking ON score = best_threshold"""

CLASSIFICATION_REPORT = """
WITH decided AS (SELECT is_fraud, (gateway_score > 0.5)::INTEGER AS guess FROM payments WHERE NOT isnan(gateway_score)),
classes AS (
    SELECT report_row,
           (SELECT coalesce(avg((is_fraud = label)::INTEGER), 0) FROM decided WHERE guess = label) AS p,
           (SELECT coalesce(avg((guess = label)::INTEGER), 0) FROM decided WHERE is_fraud = label) AS r,
           (SELECT count(*) FROM decided WHERE is_fraud = label) AS n
    FROM (VALUES (0, 'Legit'), (1, 'Fraud')) named(label, report_row)),
scored AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, n / greatest(sum(n) OVER (), 1) AS w FROM classes)
SELECT report_row, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM scored
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scored
UNION ALL SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(n)::BIGINT FROM scored
UNION ALL SELECT 'accuracy', coalesce(avg((guess = is_fraud)::INTEGER), 0) AS hit, hit, hit, count(*) FROM decided"""

FEATURE_AUC = f"""
WITH {PAYMENT_CELLS},
numbers AS (
    SELECT column_name AS series, x AS score, label AS is_fraud FROM payment_cells
    WHERE NOT is_text AND column_name NOT IN ('transaction_id', 'is_fraud', 'transaction_dt')),
{ranking_ctes("FROM numbers")}
SELECT series AS feature, count(score) AS n_present, count(score) FILTER (is_fraud = 1) AS n_fraud, roc_auc
FROM numbers LEFT JOIN ranking USING (series) GROUP BY ALL"""

STAGED_AUC = f"""
WITH {model_vector_ctes()}, {TREE_SCORES},
stages AS (
    SELECT tree_no AS series, row_number() OVER (ORDER BY tree_no)::INTEGER AS n_trees
    FROM tree_nodes WHERE node_depth = 0 QUALIFY tree_no % 100 = 0 OR tree_no = max(tree_no) OVER ()),
staged AS (SELECT series, row_key, sum(leaf_value) AS score FROM reached JOIN stages ON tree_no <= series GROUP BY ALL),
{ranking_ctes("SELECT series, score, is_fraud FROM staged JOIN inputs USING (row_key)")}
SELECT series AS boosting_round, n_trees, roc_auc FROM stages LEFT JOIN ranking USING (series)"""

_PRECISION_AND_RECALL = """
    coalesce(avg(is_fraud) FILTER (score > threshold), 0) AS fraud_precision,
    coalesce(avg((score > threshold)::INTEGER) FILTER (is_fraud = 1), 0) AS fraud_recall"""

WEEKLY_MODEL_QUALITY = f"""
WITH {model_vector_ctes()}, {TREE_SCORES},
weekly AS MATERIALIZED (
    SELECT floor(transaction_dt / 604800)::BIGINT AS series, tree_score AS score, is_fraud, 0.5 AS threshold
    FROM inputs JOIN tree_scores USING (row_key)),
{ranking_ctes("FROM weekly")}
SELECT series AS week_no, count(*) AS n_payments, count(*) FILTER (is_fraud = 1) AS n_fraud,
       count(*) FILTER (score > threshold) AS n_flagged, avg(score) AS mean_probability, roc_auc,
       {_PRECISION_AND_RECALL}
FROM weekly JOIN ranking USING (series) GROUP BY ALL"""

PROBABILITY_CALIBRATION = f"""
WITH {model_vector_ctes()}, {TREE_SCORES}
SELECT least(floor(10 * tree_score), 9)::INTEGER AS band_no, count(*) AS n_payments,
       count(*) FILTER (is_fraud = 1) AS n_fraud, avg(tree_score) AS mean_probability,
       n_fraud / n_payments AS fraud_share
FROM inputs JOIN tree_scores USING (row_key) GROUP BY 1"""

TREE_CUTOFF_TRADEOFFS = f"""
WITH {model_vector_ctes()}, {TREE_SCORES},
judged AS (
    SELECT is_fraud, transaction_amt, tree_score, unnest(range(1, 20)) / 20 AS cutoff
    FROM inputs JOIN tree_scores USING (row_key))
SELECT cutoff,
       count(*) FILTER (is_fraud = 1 AND tree_score > cutoff) AS n_caught,
       count(*) FILTER (is_fraud = 1 AND tree_score <= cutoff) AS n_missed,
       count(*) FILTER (is_fraud = 0 AND tree_score > cutoff) AS n_false_alarms,
       coalesce(sum(transaction_amt) FILTER (is_fraud = 1 AND tree_score > cutoff), 0) AS caught_amount,
       coalesce(sum(transaction_amt) FILTER (is_fraud = 1 AND tree_score <= cutoff), 0) AS missed_amount,
       coalesce(sum(transaction_amt) FILTER (is_fraud = 0 AND tree_score > cutoff), 0) AS false_alarm_amount
FROM judged GROUP BY cutoff"""


def _model_comparison_ctes(source: str, judged_on_stored: bool) -> str:
    """Build the CTEs and final SELECT that compare the models on ``source``.

    Thresholds are fitted on the stored payments in ``source``. Metrics are computed on those same rows if
    ``judged_on_stored`` is true, and on the feed rows otherwise.
    """
    return f"""
{blended_score_ctes(source)},
models AS (
    SELECT *, model_name || is_stored AS series
    FROM (SELECT unnest(['trees', 'autoencoder', 'sequence', 'ensemble']) AS model_name,
                 unnest([tree_score, ae_score, seq_score, blended.score]) AS score,
                 is_fraud, received_dt IS NULL AS is_stored
          FROM blended)),
{ranking_ctes("FROM models")},
limits(model_name, threshold) AS (
    SELECT unnest(['trees', 'sequence']), 0.5
    UNION ALL SELECT 'ensemble', (SELECT best_threshold FROM ranking WHERE series = 'ensemble' || true)
    UNION ALL SELECT 'autoencoder', quantile_cont(ae_score, 0.95)
              FROM blended WHERE is_fraud = 0 AND received_dt IS NULL)
SELECT model_name, avg(score) AS mean_score, roc_auc, threshold,
       count(*) FILTER (score > threshold) AS n_flagged, {_PRECISION_AND_RECALL},
       coalesce(2 * fraud_precision * fraud_recall / nullif(fraud_precision + fraud_recall, 0), 0) AS fraud_f1
FROM limits LEFT JOIN (FROM models JOIN ranking USING (series) WHERE is_stored = {judged_on_stored}) USING (model_name)
GROUP BY model_name, roc_auc, threshold"""


MODEL_COMPARISON = (
    f"WITH {_model_comparison_ctes(STORED_PAYMENTS, judged_on_stored=True)}"
)

_NEWLY_LABELLED = "FROM current_feed ANTI JOIN payments USING (transaction_id) WHERE is_fraud IS NOT NULL"

FEED_DECISION_QUALITY = f"""
WITH {CURRENT_FEED}, {_model_comparison_ctes(f"{STORED_PAYMENTS} UNION ALL BY NAME {_NEWLY_LABELLED}", judged_on_stored=False)}"""

_ANOMALY_THRESHOLD = (
    "(SELECT quantile_cont(recon_error, 0.95) FROM blended WHERE is_fraud = 0)"
)

MODEL_AGREEMENT = f"""
WITH {blended_score_ctes()}
SELECT tree_score > 0.5 AS tree_flag, coalesce(recon_error > {_ANOMALY_THRESHOLD}, false) AS ae_flag, seq_score > 0.5 AS seq_flag,
       count(*) AS n_payments, count(*) FILTER (is_fraud = 1) AS n_fraud,
       coalesce(sum(transaction_amt) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM blended GROUP BY 1, 2, 3"""

BLEND_WEIGHT_SEARCH = f"""
WITH {blended_score_ctes()},
triples AS (
    SELECT 10 * t + a AS series, t::INTEGER AS tree_tenths, a::INTEGER AS ae_tenths, (10 - t - a)::INTEGER AS seq_tenths
    FROM (SELECT t, unnest(range(1, 10 - t)) AS a FROM range(1, 9) tenths(t))),
blends AS (
    SELECT series, (tree_tenths * tree_score + ae_tenths * ae_score + seq_tenths * seq_score) / 10 AS score, is_fraud
    FROM blended, triples),
{ranking_ctes("FROM blends")}
SELECT tree_tenths, ae_tenths, seq_tenths, roc_auc,
       row_number() OVER (ORDER BY roc_auc DESC, series DESC) = 1 AS is_best
FROM triples LEFT JOIN ranking USING (series)"""

RUN_METRICS_LOG = f"""
WITH {blended_score_ctes()},
runs AS (
    SELECT unnest(['trees_v1', 'autoencoder_v1', 'sequence_v1', 'ensemble_v1']) AS series,
           unnest([tree_score, recon_error, seq_score, blended.score]) AS score, is_fraud
    FROM blended),
{ranking_ctes("FROM runs")},
metrics(run_name, entry_name, entry_value) AS (
    SELECT series, CASE series WHEN 'ensemble_v1' THEN 'ensemble_auc' ELSE 'auc_roc' END, roc_auc FROM ranking
    UNION ALL SELECT series, 'avg_precision', average_precision FROM ranking WHERE series = 'trees_v1'
    UNION ALL SELECT series, 'optimal_threshold', best_threshold FROM ranking WHERE series = 'ensemble_v1'
    UNION ALL SELECT 'autoencoder_v1', 'threshold', {_ANOMALY_THRESHOLD}
    UNION ALL SELECT 'ensemble_v1', unnest(['tree_weight', 'ae_weight', 'seq_weight']), unnest([0.7, 0.2, 0.1]))
SELECT 'fraud_detection' AS experiment, run_name, 'metric' AS entry_kind, entry_name, entry_value FROM metrics
UNION ALL SELECT 'fraud_detection', 'trees_v1', 'param', 'n_estimators', count(DISTINCT tree_no) FROM tree_nodes
UNION ALL SELECT 'fraud_detection', 'trees_v1', 'param', 'max_depth', max(node_depth) FROM tree_nodes"""
