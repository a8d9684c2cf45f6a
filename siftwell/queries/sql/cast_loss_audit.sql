WITH numbers AS (
    SELECT 'products' AS table_name, product_id AS business_key, 'price' AS column_name,
        price::DECIMAL(12, 2) AS cast_value
    FROM curated_products
    UNION ALL
    SELECT 'transactions', transaction_id, unnest(['quantity', 'unit_price', 'total_amount']),
        unnest([quantity, unit_price, total_amount])
    FROM curated_transactions
)
SELECT table_name, business_key, column_name, value AS raw_value, cast_value AS curated_value,
    CASE WHEN cast_value IS NULL THEN 'overflow' WHEN cast_value = 0 THEN 'zeroed' ELSE 'rounded' END AS loss
FROM numbers JOIN readings USING (table_name, business_key, column_name) SEMI JOIN first_rows USING (table_name, _seq)
WHERE value IS NOT NULL
    AND (cast_value IS NULL OR cast_value = 0 OR cast_value != try_cast(number_text AS DECIMAL(38, 26)))
