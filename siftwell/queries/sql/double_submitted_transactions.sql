SELECT transaction_id, lag(transaction_id) OVER in_order AS previous_id, customer_id, product_id,
    date_diff('microsecond', lag(transaction_ts) OVER in_order, transaction_ts) / 1e6 AS gap_seconds
FROM curated_transactions
WINDOW in_order AS (
    PARTITION BY customer_id, product_id, quantity, total_amount ORDER BY transaction_ts, transaction_id)
QUALIFY gap_seconds <= 60
