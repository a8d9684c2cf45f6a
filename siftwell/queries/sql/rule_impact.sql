-- Curation is repeated for each fixed rule, and for none under the number 0.
WITH fixes AS (FROM rules WHERE kind IN ('required', 'in', 'positive', 'time', 'parent')),
firsts AS (
    SELECT fix, table_name, business_key, fields
    FROM (SELECT rule_no AS fix FROM fixes UNION ALL SELECT 0),
        (FROM raw_rows LEFT JOIN (SELECT table_name, _seq, failed_rules FROM invalid_rows) USING (table_name, _seq))
    WHERE failed_rules IS NULL OR failed_rules = [fix]
    QUALIFY business_key IS NULL
        OR row_number() OVER (PARTITION BY fix, table_name, business_key ORDER BY _loaded_at, _seq) = 1
),
kept AS (
    SELECT fix, table_name FROM firsts child
    WHERE table_name != 'transactions' OR (
        (fix = 32 OR fields[2] IS NULL
            OR fields[2] IN (SELECT business_key FROM firsts WHERE fix = child.fix AND table_name = 'customers'))
        AND (fix = 33 OR fields[3] IS NULL
            OR fields[3] IN (SELECT business_key FROM firsts WHERE fix = child.fix AND table_name = 'products')))
),
gains AS (
    SELECT rule_no, fixes.table_name, column_name, check_name,
        count(*) FILTER (fix > 0) - count(*) FILTER (fix = 0) AS gained_rows,
        count(*) FILTER (fix > 0 AND kept.table_name != fixes.table_name)
            - count(*) FILTER (fix = 0 AND kept.table_name != fixes.table_name) AS gained_children
    FROM fixes LEFT JOIN kept ON fix IN (0, rule_no) GROUP BY ALL
)
SELECT (rank() OVER (ORDER BY gained_rows DESC))::INTEGER AS rank, * FROM gains
