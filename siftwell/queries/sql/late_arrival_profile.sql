WITH lags AS (
    SELECT event_day, _loaded_at, date_diff('microsecond', transaction_ts, _loaded_at) / 3600e6 AS hours
    FROM typed_transactions WHERE transaction_id IS NOT NULL AND event_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY _loaded_at, _seq) = 1
)
SELECT event_day, count(*) AS transactions, count(*) FILTER (_loaded_at::DATE > event_day + 1) AS late_transactions,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS median_lag_hours,
    list(hours ORDER BY hours)[(19 * count(*) + 19) // 20] AS p95_lag_hours, max(hours) AS max_lag_hours
FROM lags GROUP BY event_day
