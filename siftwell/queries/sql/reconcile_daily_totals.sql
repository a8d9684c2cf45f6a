SELECT event_day, count(*) AS raw_rows, sum(amount)::DECIMAL(28, 2) AS raw_amount,
    count(*) FILTER (class = 'invalid') AS invalid_rows,
    sum(if(class = 'invalid', amount, 0))::DECIMAL(28, 2) AS invalid_amount,
    count(*) FILTER (class = 'duplicate') AS duplicate_rows,
    sum(if(class = 'duplicate', amount, 0))::DECIMAL(28, 2) AS duplicate_amount,
    count(*) FILTER (class = 'orphan') AS orphan_rows,
    sum(if(class = 'orphan', amount, 0))::DECIMAL(28, 2) AS orphan_amount,
    count(*) FILTER (class = 'curated') AS curated_rows,
    sum(if(class = 'curated', amount, 0))::DECIMAL(28, 2) AS curated_amount
FROM (
    SELECT event_day, coalesce(total_amount, 0) AS amount,
        if(disposition IN ('invalid', 'duplicate', 'curated'), disposition, 'orphan') AS class
    FROM judged_transactions
)
GROUP BY event_day
