WITH runnable AS (
    FROM check_rules SEMI JOIN source_columns USING (table_name, column_name)
    WHERE enabled AND (kind IN ('not_null', 'unique', 'positive_number', 'timestamp')
        OR kind IN ('null_rate', 'freshness') AND threshold IS NOT NULL
        OR kind = 'in_domain' AND allowed_values IS NOT NULL
        OR kind = 'foreign_key' AND EXISTS (
            FROM source_columns known WHERE known.table_name = parent_table AND known.column_name = parent_column))
),
present AS (SELECT DISTINCT table_name AS parent_table, column_name AS parent_column, value, true AS found FROM cells),
judged AS (
    SELECT rule_id, kind, threshold, _seq, if(contains(value, '$'), NULL, time) AS plain_time, CASE
        WHEN value IS NULL THEN kind IN ('not_null', 'null_rate')
        WHEN kind = 'unique' THEN count(*) OVER (PARTITION BY rule_id, value) > 1
        WHEN kind = 'in_domain' THEN NOT list_contains(allowed_values, value)
        WHEN kind = 'positive_number' THEN contains(value, '$') OR (number > 0) IS NOT TRUE
        WHEN kind = 'timestamp' THEN plain_time IS NULL
        WHEN kind = 'foreign_key' THEN found IS NULL END AS fails
    FROM runnable LEFT JOIN readings USING (table_name, column_name)
        LEFT JOIN present USING (parent_table, parent_column, value)
),
counted AS (
    SELECT rule_id, count(_seq) AS total_rows, count(_seq) FILTER (fails) AS failing, CASE kind
        WHEN 'null_rate' THEN failing / greatest(total_rows, 1) <= threshold
        WHEN 'freshness' THEN coalesce(
            date_diff('second', date_trunc('second', max(plain_time)), TIMESTAMP '2025-05-03') / 86400 <= threshold,
                false)
        ELSE failing = 0 END AS passed
    FROM judged GROUP BY rule_id, kind, threshold
)
SELECT rule_id, CASE passed WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'error' END AS outcome, total_rows,
    if(kind = 'freshness' AND NOT passed, total_rows, failing) AS failed_rows
FROM check_rules LEFT JOIN counted USING (rule_id) WHERE enabled
