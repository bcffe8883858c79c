"""DuckDB reference queries for the dataset jobs."""

from riskloom.plans.shared_sql import (
    CURRENT_FEED,
    HISTORY_WINDOW,
    PAYMENT_CELLS,
    model_vector_ctes,
)

MODEL_INPUT_VECTORS = f"""
WITH {model_vector_ctes()}
SELECT transaction_id, is_fraud, features FROM inputs JOIN vectors USING (row_key)"""

FEED_INPUT_AUDIT = f"""
WITH {CURRENT_FEED}, {model_vector_ctes("FROM current_feed")}
SELECT feature, count(x) AS n_payments, count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (is_unlisted) AS n_unlisted, avg(seq_x) AS mean_standardized
FROM model_features LEFT JOIN entries USING (feature) GROUP BY feature"""

_SCALERS = f"""
{PAYMENT_CELLS},
numbers AS (
    SELECT id, label, column_name AS feature, column_no, coalesce(x, 0) AS x FROM payment_cells
    WHERE NOT is_text AND column_name NOT IN ('transaction_id', 'is_fraud', 'transaction_dt')),
scalers AS (
    SELECT population, feature, favg(x) AS mean_value,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale_value
    FROM (SELECT *, unnest(['legit', 'all']) AS population FROM numbers)
    WHERE population = 'all' OR label = 0 GROUP BY population, feature)"""

SCALER_STATS = f"WITH {_SCALERS} SELECT * FROM scalers"

STANDARDIZE_FEATURES = f"""
WITH {_SCALERS}
SELECT id AS transaction_id, label AS is_fraud,
       list((x - mean_value) / scale_value ORDER BY column_no) FILTER (mean_value IS NOT NULL) AS standardized
FROM numbers LEFT JOIN (FROM scalers WHERE population = 'legit') USING (feature) GROUP BY id, label"""

ORDERED_SPLIT = """
SELECT transaction_id, row_position,
       CASE WHEN row_position < 9 * past // 10 THEN 'train' WHEN row_position < past THEN 'validation'
            ELSE 'test' END AS data_split
FROM (SELECT transaction_id, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS row_position,
             8 * count(*) OVER () // 10 AS past
      FROM payments)"""

FRAUD_NEIGHBOURS = f"""
WITH {model_vector_ctes("SELECT *, NULL AS received_dt FROM payments WHERE is_fraud = 1")},
frauds AS (SELECT transaction_id, features FROM inputs JOIN vectors USING (row_key))
SELECT transaction_id,
       row_number() OVER (PARTITION BY transaction_id ORDER BY distance, neighbour_id)::INTEGER AS neighbour_rank,
       neighbour_id, distance
FROM (SELECT a.transaction_id, b.transaction_id AS neighbour_id, list_distance(a.features, b.features) AS distance
      FROM frauds a JOIN frauds b ON a.transaction_id != b.transaction_id)
QUALIFY neighbour_rank <= 5"""

_HISTORY_LISTS = """
    list(transaction_id) OVER earlier AS history_ids, list(transaction_amt) OVER earlier AS history_amounts"""

CARD_SEQUENCES = f"""
SELECT transaction_id, card1, is_fraud, {_HISTORY_LISTS} FROM payments WHERE card1 IS NOT NULL
WINDOW earlier AS (PARTITION BY card1 {HISTORY_WINDOW}) QUALIFY count(*) OVER earlier = 5"""

GLOBAL_SEQUENCES = f"""
SELECT transaction_id, is_fraud, {_HISTORY_LISTS} FROM payments
WINDOW earlier AS ({HISTORY_WINDOW}) QUALIFY count(*) OVER earlier = 5"""

TRAILING_FEATURE_MEANS = f"""
WITH {model_vector_ctes()}
SELECT transaction_id, max(n)::INTEGER AS n_in_frame, list(mean ORDER BY feature_no) AS feature_means
FROM (SELECT transaction_id, feature_no, count(*) OVER frame AS n, avg(seq_x) OVER frame AS mean
      FROM inputs JOIN entries USING (row_key)
      WINDOW frame AS (PARTITION BY feature_no ORDER BY transaction_dt, transaction_id ROWS 5 PRECEDING))
GROUP BY transaction_id"""
