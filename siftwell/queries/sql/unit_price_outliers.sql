SELECT transaction_id, product_id, unit_price,
    (q1 - 3 * (q3 - q1))::DECIMAL(12, 2) AS expected_low, (q3 + 3 * (q3 - q1))::DECIMAL(12, 2) AS expected_high
FROM curated_transactions JOIN (
    SELECT product_id, list(unit_price ORDER BY unit_price) AS prices,
        prices[(count(*) + 3) // 4] AS q1, prices[(3 * count(*) + 3) // 4] AS q3
    FROM curated_transactions WHERE unit_price IS NOT NULL GROUP BY product_id HAVING count(*) >= 20
) USING (product_id)
WHERE unit_price < expected_low OR unit_price > expected_high
