WITH judged AS (
    SELECT table_name, column_name, check_name, _seq, NOT coalesce(CASE check_name
        WHEN 'email_shape' THEN NOT contains(value, ' ') AND len(string_split(value, '@')) = 2
            AND NOT starts_with(value, '@') AND contains(split_part(value, '@', 2), '.')
        WHEN 'name_length' THEN length(value) BETWEEN 2 AND 80
        ELSE regexp_full_match(value, 'C[0-9]{9}') END, true) AS fails
    FROM (VALUES
        ('customers', 'email', 'email_shape'),
        ('customers', 'name', 'name_length'),
        ('transactions', 'customer_id', 'customer_id_shape')
    ) added(table_name, column_name, check_name) LEFT JOIN cells USING (table_name, column_name)
),
counted AS (
    SELECT table_name, column_name, check_name, count(_seq) AS total_rows, count(*) FILTER (fails) AS failed_rows
    FROM judged GROUP BY ALL
),
still_valid AS (FROM valid_rows ANTI JOIN (FROM judged WHERE fails) USING (table_name, _seq))
SELECT table_name, column_name, 'validity' AS dimension, check_name, failed_rows = 0 AS passed, total_rows, failed_rows,
    (20000 * failed_rows + total_rows) // greatest(2 * total_rows, 1) / 10000 AS failure_rate,
    0::DOUBLE AS threshold, if(passed, 'warning', 'medium') AS severity,
    format('{}/{} rows failed {}', failed_rows, total_rows, check_name) AS message,
    (SELECT count(*) FROM still_valid WHERE still_valid.table_name = counted.table_name) AS valid_rows
FROM counted
