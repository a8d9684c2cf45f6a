WITH arrivals AS (
    SELECT table_name, business_key, CASE
        WHEN _loaded_at < '2025-02-01' THEN 1 WHEN _loaded_at < '2025-03-01' THEN 2
        WHEN _loaded_at < '2025-04-01' THEN 3 ELSE 4 END AS increment
    FROM first_rows
)
SELECT curated_transactions.*, own.increment AS arrived_in,
    greatest(own.increment, buyer.increment, article.increment) AS admitted_in
FROM curated_transactions
JOIN arrivals own ON own.table_name = 'transactions' AND own.business_key = transaction_id
JOIN arrivals buyer ON buyer.table_name = 'customers' AND buyer.business_key = customer_id
JOIN arrivals article ON article.table_name = 'products' AND article.business_key = product_id
