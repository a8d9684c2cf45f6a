SELECT coalesce(country, 'all') AS country, coalesce(category, 'all') AS category, count(*) AS raw_rows,
    count(*) FILTER (disposition = 'invalid') AS invalid_rows,
    count(*) FILTER (disposition = 'curated') AS curated_rows,
    count(*) FILTER (disposition = 'curated') / count(*) AS kept_share
FROM (
    SELECT coalesce(country, 'unknown') AS country, coalesce(category, 'unknown') AS category, disposition
    FROM judged_transactions LEFT JOIN curated_customers USING (customer_id)
    LEFT JOIN curated_products USING (product_id)
) segments
GROUP BY CUBE (segments.country, segments.category) HAVING count(*) > 0
