"""DuckDB SQL equivalents of the explanation jobs."""

from riskloom.plans.shared_sql import (
    ATTRIBUTIONS,
    CURRENT_FEED,
    RECONSTRUCTION_ERRORS,
    RISK_LEVEL,
    STORED_PAYMENTS,
    TREE_SCORES,
    NETWORK_UNITS,
    model_vector_ctes,
)


def explanation_ctes(source: str = STORED_PAYMENTS) -> str:
    """Build the CTEs ending in ``explained``: five rows per ``source`` row, each with the tree score and one reason."""
    return f"""
{model_vector_ctes(source)}, {TREE_SCORES}, {ATTRIBUTIONS},
explained AS (
    SELECT *, round_even(tree_score, 4) AS fraud_probability, {RISK_LEVEL} AS risk_level
    FROM inputs JOIN tree_scores USING (row_key) JOIN reasons USING (row_key))"""


EXPLAIN_PAYMENTS = f"""
WITH RECURSIVE {explanation_ctes()}
SELECT transaction_id, reason_rank, fraud_probability, tree_score > 0.5 AS flagged, risk_level, feature,
       contribution_pct, direction
FROM explained"""

TREE_ATTRIBUTIONS = f"""
WITH RECURSIVE {explanation_ctes()}
SELECT transaction_id,
       (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM tree_nodes leaf JOIN tree_nodes root ON root.tree_no = leaf.tree_no AND root.node_depth = 0) AS base_value,
       margin, listed AS attributions
FROM inputs JOIN tree_scores USING (row_key)
JOIN (SELECT row_key, list(attribution ORDER BY feature_no) AS listed FROM attributions GROUP BY 1) USING (row_key)"""

GLOBAL_IMPORTANCE = f"""
WITH RECURSIVE {explanation_ctes()}
SELECT row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature_no)::INTEGER AS importance_rank, feature,
       avg(abs(attribution)) AS mean_abs_attribution
FROM attributions GROUP BY feature, feature_no QUALIFY importance_rank <= 15"""

FEED_ATTRIBUTION_SHIFT = f"""
WITH RECURSIVE {CURRENT_FEED}, {explanation_ctes(f"{STORED_PAYMENTS} UNION ALL BY NAME FROM current_feed")}
SELECT feature, avg(attribution) FILTER (received_dt IS NULL) AS stored_mean,
       avg(attribution) FILTER (received_dt IS NOT NULL) AS feed_mean, feed_mean - stored_mean AS shift
FROM inputs JOIN attributions USING (row_key) GROUP BY feature"""

FLAGGED_REASON_TEXT = f"""
WITH RECURSIVE {explanation_ctes()}
SELECT transaction_id, reason_rank, printf('%.2f%%', 100 * tree_score) AS probability_text,
       printf('%s %s risk (%.1f%%)', rpad(feature, 30, ' '),
              CASE WHEN attribution > 0 THEN '↑ increases' ELSE '↓ decreases' END, contribution_pct) AS reason_text
FROM explained WHERE tree_score > 0.5"""

_CLASS_EXAMPLES = f"""
    SELECT *, row_number() OVER (PARTITION BY is_fraud ORDER BY transaction_dt, transaction_id)::INTEGER AS example_no
    FROM ({STORED_PAYMENTS}) QUALIFY example_no <= 1 + is_fraud"""

EXPLAIN_CLASS_EXAMPLES = f"""
WITH RECURSIVE {explanation_ctes(_CLASS_EXAMPLES)}
SELECT is_fraud, example_no, transaction_id, fraud_probability,
       CASE WHEN tree_score > 0.5 THEN 'FRAUD' ELSE 'LEGIT' END AS verdict,
       list(feature ORDER BY reason_rank) AS top_features
FROM explained GROUP BY ALL"""

RISK_LEVEL_REASONS = f"""
WITH RECURSIVE {explanation_ctes()}
SELECT risk_level, feature AS top_feature, direction, count(*) AS n_payments,
       count(*) FILTER (is_fraud = 1) AS n_fraud, avg(tree_score) AS mean_probability
FROM explained WHERE reason_rank = 1 GROUP BY ALL"""

EXPLAIN_ANOMALIES = f"""
WITH {model_vector_ctes()}, {NETWORK_UNITS}, {RECONSTRUCTION_ERRORS},
alarms AS (
    SELECT row_key, transaction_id, recon_error, reconstruction FROM inputs JOIN errors USING (row_key)
    QUALIFY recon_error > quantile_cont(recon_error, 0.95) FILTER (is_fraud = 0) OVER ()),
misses AS (
    SELECT *, reconstruction[feature_no + 1] AS output, (ae_x - output) ** 2 AS error
    FROM alarms JOIN entries USING (row_key) JOIN model_features USING (feature, feature_no))
SELECT transaction_id, row_number() OVER (PARTITION BY row_key ORDER BY error DESC, feature_no)::INTEGER AS reason_rank,
       recon_error, feature, x AS actual_value, ae_mean + ae_scale * output AS expected_value,
       100 * error / sum(error) OVER (PARTITION BY row_key) AS error_share_pct
FROM misses QUALIFY reason_rank <= 5"""
