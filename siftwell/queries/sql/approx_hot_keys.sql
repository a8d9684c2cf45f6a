SELECT column_name, value AS key_value, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS filled_rows
FROM cells WHERE table_name = 'transactions' AND ends_with(column_name, '_id') AND value IS NOT NULL
GROUP BY column_name, value QUALIFY 200 * estimated_rows >= filled_rows
