WITH daily_clocks AS (SELECT max(_loaded_at) AS clock FROM raw_rows GROUP BY _loaded_at::DATE),
-- Each ruled cell with the span of clocks at which it fails.
spans AS (
    SELECT rule_no, readings._loaded_at, if(rules.kind = 'fresh', time, NULL) AS time,
        CASE
            WHEN rules.kind = 'parent' AND readings.value IS NOT NULL THEN readings._loaded_at
            WHEN failures.kind = 'unique' THEN nth_value(readings._loaded_at, 2) OVER (
                PARTITION BY rule_no, readings.value ORDER BY readings._loaded_at
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
            ELSE failures._loaded_at END AS fails_from,
        if(rules.kind = 'parent', arrived_at, NULL) AS fails_until
    FROM readings JOIN rules USING (table_name, column_name) LEFT JOIN parent_keys USING (column_name, value)
        LEFT JOIN failures USING (rule_no, _seq)
),
loads AS (
    SELECT rule_no, _loaded_at, fails_from, fails_until, count(*) AS n, max(time) AS newest FROM spans GROUP BY ALL
),
counted AS (
    SELECT clock, rules.rule_no, kind, threshold,
        coalesce(sum(n) FILTER (_loaded_at <= clock), 0)::BIGINT AS total_rows,
        sum(if(_loaded_at <= clock AND fails_from <= clock AND (fails_until <= clock) IS NOT TRUE, n, 0))::BIGINT
            AS failing,
        date_trunc('second', max(newest) FILTER (_loaded_at <= clock)) AS newest
    FROM daily_clocks, rules LEFT JOIN loads USING (rule_no) GROUP BY ALL
),
judged AS (
    SELECT *, if(kind = 'fresh', coalesce(newest >= clock - INTERVAL 2 DAY, false),
        failing / greatest(total_rows, 1) <= threshold) AS passed
    FROM counted
)
SELECT clock, rule_no, total_rows, if(kind = 'fresh' AND NOT passed, total_rows, failing) AS failed_rows, passed
FROM judged
