"""DuckDB SQL equivalents of the profiling jobs."""

from riskloom.plans.shared_sql import HOUR

_FRAUD_RATE = "count(*) FILTER (is_fraud = 1) AS n_fraud, 100 * n_fraud / count(*) AS fraud_rate_pct"
_CLASS_MEANS = """
    avg(transaction_amt) FILTER (is_fraud = 1) AS avg_fraud_amount,
    avg(transaction_amt) FILTER (is_fraud = 0) AS avg_legit_amount"""

PROFILE_REPORT = f"""
WITH joined AS (SELECT payments.* FROM payments LEFT JOIN payment_identity USING (transaction_id)),
peak AS (SELECT {HOUR} AS peak_hour, {_FRAUD_RATE} FROM joined GROUP BY 1 ORDER BY fraud_rate_pct DESC, 1 LIMIT 1)
SELECT count(*) AS n_rows, count(*) FILTER (is_fraud = 1) AS n_fraud, count(*) FILTER (is_fraud = 0) AS n_legit,
       100 * n_fraud / nullif(n_rows, 0) AS fraud_rate_pct, {_CLASS_MEANS},
       (SELECT peak_hour FROM peak) AS peak_hour, (SELECT peak.fraud_rate_pct FROM peak) AS peak_rate_pct
FROM joined"""

CLASS_SUMMARY = """
SELECT is_fraud, CASE is_fraud WHEN 1 THEN 'Fraud' ELSE 'Legit' END AS class_name, count(*) AS n_payments,
       100 * count(*) / (SELECT count(*) FROM payments) AS share_pct, avg(transaction_amt) AS mean_amount
FROM payments GROUP BY is_fraud"""

AMOUNT_HISTOGRAM = """
WITH clipped AS (SELECT is_fraud, least(greatest(transaction_amt, 0), 1000) AS x FROM payments),
ranges AS (
    SELECT is_fraud, CASE WHEN min(x) = max(x) THEN 0.5 ELSE 0 END AS pad, min(x) - pad AS lo, max(x) + pad AS hi
    FROM clipped GROUP BY is_fraud),
bins AS (
    SELECT is_fraud, bin_no::INTEGER AS bin_no, lo + bin_no * ((hi - lo) / 50) AS bin_lo,
           CASE WHEN bin_no = 49 THEN hi ELSE lo + (bin_no + 1) * ((hi - lo) / 50) END AS bin_hi
    FROM (SELECT *, unnest(range(50)) AS bin_no FROM ranges))
SELECT bins.*, count(x) AS n_payments
FROM bins LEFT JOIN clipped ON clipped.is_fraud = bins.is_fraud AND x >= bin_lo AND (x < bin_hi OR bin_no = 49)
GROUP BY ALL"""

FRAUD_RATE_BY_HOUR = f"""
SELECT *, row_number() OVER (ORDER BY fraud_rate_pct DESC, transaction_hour) = 1 AS is_peak
FROM (SELECT {HOUR} AS transaction_hour, count(*) AS n_payments, {_FRAUD_RATE} FROM payments GROUP BY 1)"""

FRAUD_RATE_BY_CATEGORY = f"""
SELECT column_name, coalesce(raw, 'unknown') AS category, count(*) AS n_payments, {_FRAUD_RATE}, {_CLASS_MEANS}
FROM payments UNPIVOT INCLUDE NULLS (
    raw FOR column_name IN (card_network, card_type, channel, merchant, payer_domain, payee_domain))
GROUP BY 1, 2"""
