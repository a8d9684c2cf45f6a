WITH shares AS (
    SELECT category, recent,
        sum(1 - recent) OVER up_to_price / nullif(sum(1 - recent) OVER (PARTITION BY category), 0) AS earlier_share,
        sum(recent) OVER up_to_price / nullif(sum(recent) OVER (PARTITION BY category), 0) AS later_share
    FROM (
        SELECT coalesce(category, 'unknown') AS category, unit_price,
            (transaction_ts >= '2025-04-14')::INTEGER AS recent
        FROM curated_transactions JOIN curated_products USING (product_id) WHERE unit_price IS NOT NULL
    )
    WINDOW up_to_price AS (PARTITION BY category ORDER BY unit_price)
)
SELECT category, count(*) FILTER (recent = 0) AS baseline_rows, count(*) FILTER (recent = 1) AS current_rows,
    max(abs(earlier_share - later_share)) AS ks_distance,
    1.63 * sqrt(count(*) / nullif(baseline_rows * current_rows, 0)) AS critical_distance,
    ks_distance > critical_distance AS drifted
FROM shares GROUP BY category
