WITH dated AS (
    SELECT event_day, is_anomaly, unnest(['customer_id', 'product_id', 'payment_method', 'status']) AS column_name,
        unnest([customer_id, product_id, payment_method, status]) AS column_value
    FROM typed_transactions JOIN raw_days USING (event_day)
),
compared AS (
    SELECT outlier.event_day, column_name, column_value,
        count(*) FILTER (dated.event_day = outlier.event_day) AS row_count,
        count(*) FILTER (NOT dated.is_anomaly) AS ordinary_rows,
        (SELECT count(*) FROM raw_days WHERE NOT is_anomaly) AS ordinary_days
    FROM raw_days outlier, dated WHERE outlier.is_anomaly GROUP BY outlier.event_day, column_name, column_value
)
SELECT event_day, column_name, (row_number() OVER (
        PARTITION BY event_day, column_name
        ORDER BY abs(row_count * ordinary_days - ordinary_rows) DESC, column_value NULLS LAST))::INTEGER AS driver_rank,
    column_value, row_count, ordinary_rows / ordinary_days AS usual_rows
FROM compared QUALIFY driver_rank <= 5
