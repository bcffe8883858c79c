"""DuckDB SQL equivalents of the CSV jobs."""

from riskloom.plans.shared_sql import PAYMENT_CELLS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

CSV_RECORDS = f"""
header(column_no, column_name, kind, required) AS (
    VALUES (0, 'transaction_id', 'whole', true), (1, 'is_fraud', 'flag', true), (2, 'transaction_dt', 'whole', true),
           (3, 'transaction_amt', 'numeric', true), (4, 'card1', 'whole', false), (5, 'channel', 'text', false),
           (6, 'dist1', 'numeric', false), (7, 'count1', 'numeric', false), (8, 'v60', 'numeric', false),
           (9, 'memo', 'text', false)),
records AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{9}}') AS well_formed
    FROM payment_csv WHERE line_no > 1 AND line_text != ''),
unquoted AS (
    SELECT line_id, column_no,
           CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS plain
    FROM (SELECT line_id, unnest(regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)) AS raw,
                 unnest(range(10)) AS column_no
          FROM records WHERE well_formed)),
fields AS MATERIALIZED (
    SELECT line_id, header.*,
           CASE WHEN plain NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN plain END AS given,
           CASE WHEN regexp_full_match(plain, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(plain AS DOUBLE)) THEN try_cast(plain AS DOUBLE) END AS x,
           CASE WHEN regexp_full_match(plain, ' *[+-]?[0-9]+ *') THEN try_cast(plain AS BIGINT) END AS whole
    FROM unquoted JOIN header USING (column_no)),
rejected AS (
    SELECT line_id, 'malformed' AS reason, NULL AS column_name FROM records WHERE NOT well_formed
    UNION ALL
    SELECT line_id, arg_min(CASE WHEN given IS NULL THEN 'absent' ELSE 'bad_value' END, column_no),
           arg_min(column_name, column_no)
    FROM fields
    WHERE CASE WHEN given IS NULL THEN required WHEN kind = 'whole' THEN whole IS NULL
               WHEN kind = 'flag' THEN coalesce(whole, 2) NOT IN (0, 1) ELSE kind = 'numeric' AND x IS NULL END
    GROUP BY line_id),
parsed AS (
    SELECT line_id, list(given ORDER BY column_no) AS given, list(x ORDER BY column_no) AS x,
           list(whole ORDER BY column_no) AS whole
    FROM fields GROUP BY line_id),
accepted AS (
    SELECT file_name, whole[1] AS transaction_id, whole[2]::INTEGER AS is_fraud, whole[3] AS transaction_dt,
           x[4] AS transaction_amt, whole[5] AS card1, given[6] AS channel, x[7] AS dist1, x[8] AS count1,
           x[9] AS v60, given[10] AS memo
    FROM records JOIN parsed USING (line_id) ANTI JOIN rejected USING (line_id))"""

CSV_INGEST = f"WITH {CSV_RECORDS} SELECT * FROM accepted"

CSV_QUARANTINE = f"""
WITH {CSV_RECORDS}
SELECT line_id, file_name, line_no, reason, column_name, line_text FROM records JOIN rejected USING (line_id)"""

CSV_INFER_SCHEMA = f"""
WITH {CSV_RECORDS}
SELECT header.column_name, column_no, count(line_id) - count(given) AS n_absent, count(x) AS n_numeric,
       count(given) - count(x) AS n_text,
       CASE WHEN n_text > 0 THEN 'string' WHEN count(whole) = count(*) THEN 'bigint' ELSE 'double' END AS inferred_type
FROM header LEFT JOIN fields USING (column_no) GROUP BY 1, 2"""

CSV_COERCE_NUMERIC = f"""
WITH {CSV_RECORDS}
SELECT line_id, coalesce(x[4], 0) AS transaction_amt, coalesce(x[5], 0) AS card1, coalesce(x[6], 0) AS channel,
       coalesce(x[7], 0) AS dist1, coalesce(x[8], 0) AS count1, coalesce(x[9], 0) AS v60, coalesce(x[10], 0) AS memo,
       (7 - list_count(x[4:10]))::INTEGER AS n_coerced
FROM parsed"""

CSV_EXPORT_ROUNDTRIP = f"""
WITH {PAYMENT_CELLS}
SELECT transaction_id, transaction_amt, card1, nullif(channel, '') AS channel, nullif(payer_domain, '') AS payer_domain,
       CASE WHEN NOT isnan(gateway_score) THEN gateway_score END AS gateway_score, nullif(memo, '') AS memo, n_null
FROM payments JOIN (
    SELECT id, (count(*) FILTER (CASE WHEN is_text THEN coalesce(raw, '') = '' ELSE x IS NULL END))::INTEGER AS n_null
    FROM payment_cells GROUP BY id) ON id = transaction_id"""
