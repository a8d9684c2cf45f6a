WITH repeated AS (
    SELECT table_name, business_key, count(*) AS copies, count(DISTINCT fields) AS versions
    FROM raw_rows WHERE business_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
),
differing AS (
    SELECT table_name, business_key, list(column_name ORDER BY column_no) AS columns
    FROM (
        SELECT table_name, business_key, column_name, column_no FROM cells
        GROUP BY table_name, business_key, column_name, column_no HAVING count(DISTINCT [value]) > 1
    )
    GROUP BY ALL
)
SELECT repeated.*, coalesce(columns, []) AS differing_columns, first_seq AS kept_seq
FROM repeated LEFT JOIN differing USING (table_name, business_key) LEFT JOIN first_rows USING (table_name, business_key)
