WITH firsts AS (
    FROM valid_rows, (VALUES (false), (true)) states(is_after)
    WHERE NOT (is_after AND _loaded_at = TIMESTAMP '2025-03-14 02:00:00')
    QUALIFY row_number() OVER (PARTITION BY is_after, table_name, business_key ORDER BY _loaded_at, _seq) = 1
),
behind AS (
    SELECT table_name, business_key, max(_seq) FILTER (NOT is_after) AS old_seq, max(_seq) FILTER (is_after) AS new_seq
    FROM firsts child
    WHERE table_name != 'transactions' OR (
        fields[2] IN (SELECT business_key FROM firsts WHERE is_after = child.is_after AND table_name = 'customers')
        AND fields[3] IN (SELECT business_key FROM firsts WHERE is_after = child.is_after AND table_name = 'products'))
    GROUP BY ALL
)
SELECT table_name, business_key,
    CASE WHEN new_seq IS NULL THEN 'deleted' WHEN old_seq IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
    old_seq, new_seq
FROM behind WHERE old_seq IS DISTINCT FROM new_seq
