SELECT payment_method, lag(transaction_ts) OVER (PARTITION BY payment_method ORDER BY transaction_ts) AS gap_start,
    transaction_ts AS gap_end, date_diff('microsecond', gap_start, gap_end) / 3600e6 AS gap_hours
FROM typed_transactions
WHERE transaction_ts IS NOT NULL AND payment_method IN ('credit_card', 'e_wallet', 'bank_transfer', 'cod')
QUALIFY gap_hours > 4
