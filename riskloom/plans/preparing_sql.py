"""DuckDB SQL equivalents of the preparation jobs."""

from riskloom.plans.shared_sql import (
    CURRENT_FEED,
    DERIVED_FEATURES,
    NUMERIC_VALUE,
    PAYMENT_CELLS,
    unpivot_sql,
    column_types_sql,
)

_HISTORY = "SELECT *, true AS is_history FROM payments"
_FEED = "SELECT * EXCLUDE (received_dt), false AS is_history FROM current_feed"


def _column_presence_ctes(source: str) -> str:
    return f"""
joined AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, *
    FROM (SELECT * RENAME (region_code AS region_code_x) FROM ({source}))
    LEFT JOIN (SELECT * RENAME (region_code AS region_code_y) FROM payment_identity) USING (transaction_id)),
joined_kinds AS (
    SELECT * REPLACE (replace(column_name, 'region_code', 'region_code_x') AS column_name) FROM ({column_types_sql("payments")})
    UNION ALL
    SELECT replace(column_name, 'region_code', 'region_code_y'), column_no + 100000, is_text
    FROM ({column_types_sql("payment_identity")}) WHERE column_name != 'transaction_id'),
joined_cells AS MATERIALIZED (
    SELECT *, {NUMERIC_VALUE} AS x FROM ({unpivot_sql("joined", "row_key, is_history")}) JOIN joined_kinds USING (column_name)),
presence AS MATERIALIZED (
    SELECT column_name, CASE WHEN is_text THEN 'text' ELSE 'numeric' END AS column_kind, count(*) AS n_rows,
           CASE WHEN is_text THEN count(raw) ELSE count(x) END AS n_present, 2 * n_present >= n_rows AS kept,
           median(x) AS fill
    FROM joined_cells WHERE is_history GROUP BY column_name, is_text)"""


def _preparation_ctes(source: str) -> str:
    return f"""
{_column_presence_ctes(source)},
codes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code
    FROM (SELECT DISTINCT column_name, coalesce(raw, 'unknown') AS category
          FROM joined_cells WHERE is_history AND is_text)),
kept_lists AS (
    SELECT row_key,
           list(CASE WHEN is_text THEN coalesce(code, n_codes) ELSE coalesce(x, fill) END ORDER BY column_no)
               AS kept_values
    FROM (SELECT *, coalesce(raw, 'unknown') AS category FROM joined_cells)
    JOIN presence USING (column_name)
    LEFT JOIN codes USING (column_name, category)
    LEFT JOIN (SELECT column_name, count(*) AS n_codes FROM codes GROUP BY column_name) USING (column_name)
    WHERE kept AND column_name NOT IN ('transaction_id', 'is_fraud', 'transaction_dt')
    GROUP BY row_key),
prepared AS (
    SELECT is_history, transaction_id, is_fraud, transaction_dt, kept_values, {DERIVED_FEATURES},
           transaction_amt - coalesce(avg(transaction_amt) FILTER (is_history) OVER (PARTITION BY filled_card),
                                      avg(transaction_amt) FILTER (is_history) OVER ()) AS amt_vs_mean
    FROM (SELECT *, coalesce(card1, (SELECT fill FROM presence WHERE column_name = 'card1')) AS filled_card FROM joined)
    JOIN kept_lists USING (row_key))"""


PREPARE_PAYMENTS = (
    f"WITH {_preparation_ctes(_HISTORY)} SELECT * EXCLUDE (is_history) FROM prepared"
)

PREPARE_FEED_WITH_SAVED_STATE = f"""
WITH {CURRENT_FEED}, {_preparation_ctes(f"{_HISTORY} UNION ALL BY NAME {_FEED}")}
SELECT * EXCLUDE (is_history) FROM prepared WHERE NOT is_history"""

SPARSE_COLUMN_REPORT = (
    f"WITH {_column_presence_ctes(_HISTORY)} SELECT * EXCLUDE (fill) FROM presence"
)

JOIN_IDENTITY = """
SELECT p.transaction_id, is_fraud, transaction_amt, p.region_code AS region_code_x,
       i.transaction_id IS NOT NULL AS has_identity, device, device_info, i.region_code AS region_code_y,
       id_score, user_agent
FROM payments p LEFT JOIN payment_identity i ON p.transaction_id = i.transaction_id"""

IDENTITY_JOIN_AUDIT = """
SELECT CASE WHEN is_fraud IS NULL THEN 'orphan' WHEN n IS NULL THEN 'none' WHEN n = 1 THEN 'single'
            WHEN variants = 1 THEN 'repeated' ELSE 'conflicting' END AS match_kind,
       count(*) AS n_ids, coalesce(sum(n), 0)::BIGINT AS n_identity_rows, count(*) FILTER (is_fraud = 1) AS n_fraud,
       sum(CASE WHEN is_fraud IS NULL THEN 0 ELSE coalesce(n, 1) END)::BIGINT AS n_joined_rows
FROM payments
FULL JOIN (SELECT transaction_id, count(*) AS n, count(DISTINCT i) AS variants FROM payment_identity i GROUP BY 1)
    USING (transaction_id)
GROUP BY 1"""

COLUMN_MEDIANS = f"""
WITH {PAYMENT_CELLS}
SELECT column_name, count(*) - count(x) AS n_missing, median(x) AS median_value
FROM payment_cells WHERE NOT is_text AND column_name NOT IN ('transaction_id', 'is_fraud') GROUP BY column_name"""

CATEGORY_DICTIONARY = f"""
WITH {PAYMENT_CELLS}
SELECT column_name, coalesce(raw, 'unknown') AS category,
       (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INTEGER AS code, count(*) AS n_rows
FROM payment_cells WHERE is_text GROUP BY column_name, category"""

AMOUNT_VS_CARD_MEAN = """
SELECT transaction_id, card1,
       CASE WHEN card1 IS NOT NULL THEN avg(transaction_amt) OVER (PARTITION BY card1) END AS card_mean,
       transaction_amt - card_mean AS amt_vs_mean
FROM payments"""
