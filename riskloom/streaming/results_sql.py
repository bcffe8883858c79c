"""DuckDB SQL batch queries that compute the final results of the streaming jobs."""

from riskloom.plans.explanations_sql import explanation_ctes
from riskloom.plans.ingest_sql import CSV_RECORDS
from riskloom.plans.shared_sql import (
    CURRENT_FEED,
    DEDUPLICATED_MESSAGES,
    SEQUENCE_SCORES,
    STORED_PAYMENTS,
    NETWORK_UNITS,
    decision_ctes,
    model_vector_ctes,
)
from riskloom.plans.updates_sql import MERGED_PAYMENTS

CSV_LEDGER = f"""
WITH {CSV_RECORDS}
SELECT file_name, n_records, count(is_fraud) AS n_accepted, n_records - n_accepted AS n_rejected,
       count(*) FILTER (is_fraud = 1) AS n_fraud, coalesce(sum(transaction_amt), 0) AS total_amount
FROM (SELECT file_name, count(*) FILTER (line_no > 1 AND line_text != '') AS n_records FROM payment_csv GROUP BY 1)
LEFT JOIN accepted USING (file_name) GROUP BY file_name, n_records"""

ENRICHED_MESSAGES = f"""
WITH {DEDUPLICATED_MESSAGES}
SELECT m.transaction_id, received_dt, transaction_amt, i.transaction_id IS NOT NULL AS has_identity,
       device, device_info, id_score
FROM messages m LEFT JOIN payment_identity i ON m.transaction_id = i.transaction_id"""

MESSAGE_DECISIONS = f"""
WITH {DEDUPLICATED_MESSAGES}, {decision_ctes(f"{STORED_PAYMENTS} UNION ALL BY NAME FROM messages")}
SELECT transaction_id, received_dt, score, prediction FROM decided WHERE received_dt IS NOT NULL"""

FRAUD_ALERTS = f"""
WITH RECURSIVE {DEDUPLICATED_MESSAGES}, {explanation_ctes("FROM messages")}
SELECT transaction_id, received_dt, reason_rank, fraud_probability, risk_level, feature, contribution_pct, direction
FROM explained WHERE tree_score > 0.5"""

HOURLY_FRAUD_RATE = f"""
WITH {CURRENT_FEED}
SELECT 3600 * floor(transaction_dt / 3600)::BIGINT AS hour_start, count(*) AS n_payments,
       count(is_fraud) AS n_labelled, count(*) FILTER (is_fraud = 1) AS n_fraud,
       100 * n_fraud / nullif(n_labelled, 0) AS fraud_rate_pct
FROM current_feed GROUP BY 1"""

_LAST_FIVE_PER_CARD = """
    FROM merged WHERE card1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card1 ORDER BY transaction_dt DESC, transaction_id DESC) <= 5"""

CARD_RISK = f"""
WITH {MERGED_PAYMENTS}, {model_vector_ctes(_LAST_FIVE_PER_CARD)}, {NETWORK_UNITS},
histories AS MATERIALIZED (
    SELECT card1 AS row_key, list(transaction_id ORDER BY transaction_dt, transaction_id) AS latest_ids,
           list(seq_input ORDER BY transaction_dt, transaction_id) AS history
    FROM inputs JOIN vectors USING (row_key) GROUP BY card1 HAVING count(*) = 5),
{SEQUENCE_SCORES}
SELECT row_key AS card1, latest_ids, seq_score AS next_fraud_probability
FROM histories JOIN sequence_scores USING (row_key)"""
