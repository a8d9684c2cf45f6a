WITH counted AS (
    SELECT column_name, count(*) FILTER (NOT recent) AS earlier, count(*) FILTER (recent) AS later
    FROM (
        SELECT unnest(['payment_method', 'status', 'quantity']) AS column_name,
            unnest([payment_method, status, quantity::VARCHAR]) AS value, transaction_ts >= '2025-04-14' AS recent
        FROM curated_transactions
    )
    GROUP BY column_name, value
),
shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY column_name) AS earlier_share,
        (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY column_name) AS later_share
    FROM counted
)
SELECT column_name, count(earlier) AS classes, coalesce(sum(earlier), 0)::BIGINT AS baseline_rows,
    coalesce(sum(later), 0)::BIGINT AS current_rows,
    if(baseline_rows > 0 AND current_rows > 0,
        sum((later_share - earlier_share) * ln(later_share / earlier_share)), NULL) AS psi,
    psi > 0.1 AS drifted
FROM (SELECT unnest(['payment_method', 'status', 'quantity']) AS column_name) LEFT JOIN shares USING (column_name)
GROUP BY column_name
