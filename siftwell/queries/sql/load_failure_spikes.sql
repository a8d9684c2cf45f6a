WITH counted AS (
    SELECT cells.table_name, cells._loaded_at, rule_no, count(failures.kind) AS failed_rows, count(*) AS total_rows
    FROM cells JOIN rules USING (table_name, column_name) LEFT JOIN failures USING (rule_no, _seq)
    WHERE rules.kind NOT IN ('unique', 'parent', 'fresh') GROUP BY ALL
),
compared AS (
    SELECT *, total_rows * (
        SELECT sum(failed_rows) / sum(total_rows) FROM counted other
        WHERE other.rule_no = counted.rule_no AND other._loaded_at != counted._loaded_at) AS expected_rows
    FROM counted
)
SELECT *, coalesce(failed_rows >= 2 * expected_rows AND sqrt(failed_rows) > sqrt(expected_rows) + 2, false) AS is_spike
FROM compared
