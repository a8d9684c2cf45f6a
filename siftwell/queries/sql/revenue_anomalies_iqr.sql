WITH daily AS (
    SELECT event_day, coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(28, 2) AS revenue
    FROM kept_transactions GROUP BY event_day
),
quartiles AS (
    SELECT list(revenue ORDER BY revenue) AS sorted, sorted[(count(*) + 3) // 4] AS q1,
        sorted[(3 * count(*) + 3) // 4] AS q3
    FROM daily
)
SELECT event_day, revenue, (q1 - 1.5 * (q3 - q1))::DECIMAL(30, 3) AS expected_low,
    (q3 + 1.5 * (q3 - q1))::DECIMAL(30, 3) AS expected_high,
    revenue NOT BETWEEN expected_low AND expected_high AS is_anomaly
FROM daily, quartiles
