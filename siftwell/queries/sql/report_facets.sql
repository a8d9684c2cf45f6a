SELECT 'dataset' AS facet, dataset AS facet_value FROM newest_results
UNION
SELECT 'table_name', table_name FROM listed_points WHERE metric_name = 'row_count'
