WITH newest AS (
    SELECT 'transactions' AS table_name, _loaded_at, max(transaction_ts) AS time
    FROM typed_transactions GROUP BY _loaded_at
)
SELECT table_name, _loaded_at, count(*) AS row_count,
    100 * sum(len(fields) - list_count(fields)) / sum(len(fields)) AS null_pct,
    100 * count(business_key) FILTER (copy_no > 1) / count(*) AS duplicate_pct,
    date_diff('microsecond', max(time), _loaded_at) / 3600e6 AS freshness_lag_hours
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, business_key ORDER BY _loaded_at, _seq) AS copy_no
    FROM raw_rows
) LEFT JOIN newest USING (table_name, _loaded_at)
GROUP BY table_name, _loaded_at
