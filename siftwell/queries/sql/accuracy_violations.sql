SELECT transaction_id, 'total_mismatch' AS violation,
    (total_amount - quantity::DECIMAL(20, 0) * unit_price)::DOUBLE AS difference
FROM kept_transactions WHERE abs(total_amount - quantity::DECIMAL(20, 0) * unit_price) > 0.01
UNION ALL
SELECT transaction_id, 'before_signup', signup_date - event_day
FROM kept_transactions JOIN curated_customers USING (customer_id) WHERE event_day < signup_date
UNION ALL
SELECT transaction_id, 'after_load', date_diff('microsecond', _loaded_at, transaction_ts) / 1e6
FROM kept_transactions WHERE transaction_ts > _loaded_at
