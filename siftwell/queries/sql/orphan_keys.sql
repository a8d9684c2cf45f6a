WITH letters(capitals, small) AS (VALUES ('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')),
spellings AS (
    SELECT column_name, translate(trim(value, ' '), capitals, small) AS folded, min(value) AS likely_parent
    FROM parent_keys, letters GROUP BY ALL
)
SELECT column_name, value AS key_value, count(*) AS orphan_rows, min(_loaded_at) AS first_loaded_at,
    max(_loaded_at) AS last_loaded_at, likely_parent
FROM (SELECT *, translate(trim(value, ' '), capitals, small) AS folded FROM failures, letters WHERE kind = 'parent')
LEFT JOIN spellings USING (column_name, folded)
GROUP BY ALL
