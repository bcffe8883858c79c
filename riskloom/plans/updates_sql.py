"""DuckDB reference queries for the update jobs, using full recomputation instead of incremental updates."""

from riskloom.plans.shared_sql import CURRENT_FEED

MERGED_PAYMENTS = f"""
{CURRENT_FEED},
merged AS (
    SELECT *, 'kept' AS change_kind FROM payments ANTI JOIN current_feed USING (transaction_id)
    UNION ALL BY NAME
    SELECT *, CASE WHEN transaction_id IN (SELECT transaction_id FROM payments) THEN 'updated' ELSE 'inserted' END
                  AS change_kind
    FROM current_feed)"""

PAYMENTS_UPSERT = f"""
WITH {MERGED_PAYMENTS}
SELECT transaction_id, is_fraud, transaction_dt, transaction_amt, card1, received_dt, change_kind FROM merged"""

CARD_MEANS_REFRESH = f"""
WITH {MERGED_PAYMENTS}
SELECT card1, (SELECT count(*) FROM payments WHERE payments.card1 = merged.card1) AS n_before,
       count(*) AS n_payments, avg(transaction_amt) AS mean_amount
FROM merged WHERE card1 IS NOT NULL GROUP BY card1"""
