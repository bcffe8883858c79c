"""DuckDB reference queries for the scoring jobs."""

from riskloom.plans.shared_sql import (
    CARD_HISTORIES,
    CURRENT_FEED,
    RECONSTRUCTION_ERRORS,
    RISK_LEVEL,
    SEQUENCE_SCORES,
    STORED_PAYMENTS,
    TREE_SCORES,
    NETWORK_UNITS,
    decision_ctes,
    model_vector_ctes,
)

TREE_DECISIONS = f"""
WITH {model_vector_ctes()}, {TREE_SCORES}
SELECT transaction_id, margin, tree_score AS fraud_probability, (tree_score > 0.5)::INTEGER AS prediction,
       {RISK_LEVEL} AS risk_level
FROM inputs JOIN tree_scores USING (row_key)"""

AUTOENCODER_DECISIONS = f"""
WITH {model_vector_ctes()}, {NETWORK_UNITS}, {RECONSTRUCTION_ERRORS}
SELECT transaction_id, is_fraud, recon_error,
       quantile_cont(recon_error, 0.95) FILTER (is_fraud = 0) OVER () AS threshold,
       coalesce(recon_error > threshold, false)::INTEGER AS prediction
FROM inputs JOIN errors USING (row_key)"""

SEQUENCE_DECISIONS = f"""
WITH {model_vector_ctes()}, {NETWORK_UNITS}, {CARD_HISTORIES}, {SEQUENCE_SCORES}
SELECT transaction_id, card1, seq_score AS fraud_probability, (seq_score > 0.5)::INTEGER AS prediction
FROM inputs JOIN histories USING (row_key) JOIN sequence_scores USING (row_key) WHERE has_history"""

ENSEMBLE_SCORE = f"""
WITH {decision_ctes()}
SELECT transaction_id, is_fraud, tree_score, ae_score, seq_score, score, threshold, prediction FROM decided"""

ENSEMBLE_WITH_HISTORY = f"""
WITH {decision_ctes(histories=CARD_HISTORIES)}
SELECT transaction_id, has_history, tree_score, ae_score, seq_score, score, threshold,
       coalesce(score >= threshold, false)::INTEGER AS prediction
FROM decided JOIN histories USING (row_key)"""

SCORE_FEED_WITH_SAVED_CONFIG = f"""
WITH {CURRENT_FEED}, {decision_ctes(f"{STORED_PAYMENTS} UNION ALL BY NAME FROM current_feed")}
SELECT transaction_id, tree_score, ae_score, seq_score, score, prediction FROM decided WHERE received_dt IS NOT NULL"""
