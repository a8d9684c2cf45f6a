SELECT country, coalesce(payment_method, 'unknown') AS payment_method, count(*) AS row_count,
    max(transaction_ts) AS latest_ts,
    date_diff('second', date_trunc('second', latest_ts), TIMESTAMP '2025-04-29') / 86400 AS staleness_days,
    staleness_days <= 2 AS passed
FROM curated_transactions JOIN curated_customers USING (customer_id) GROUP BY 1, 2
