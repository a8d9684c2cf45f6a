SELECT dataset, dimension, dimension_no,
    count(*) FILTER (passed) AS passed_checks, count(*) FILTER (NOT passed) AS failed_checks
FROM (
    SELECT dataset, unnest(['completeness', 'uniqueness', 'validity', 'consistency', 'timeliness']) AS dimension,
        unnest([1, 2, 3, 4, 5]) AS dimension_no
    FROM newest_runs
) LEFT JOIN newest_results USING (dataset, dimension)
GROUP BY ALL
