SELECT rule_no, (row_number() OVER (PARTITION BY rule_no ORDER BY count(*) DESC, value))::INTEGER AS value_rank,
    value AS failing_value, count(*) AS row_count, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at
FROM failures WHERE kind IN ('in', 'positive', 'time') GROUP BY rule_no, value
QUALIFY value_rank <= 10
