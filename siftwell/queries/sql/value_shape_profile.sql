SELECT table_name, column_name,
    regexp_replace(regexp_replace(regexp_replace(
        value, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'A', 'g'), '[^[:ascii:]]+', 'U', 'g') AS shape,
    count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share,
    min(value) AS example
FROM cells WHERE value IS NOT NULL GROUP BY table_name, column_name, shape
