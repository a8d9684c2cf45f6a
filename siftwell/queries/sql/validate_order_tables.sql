WITH counted AS (
    SELECT unnest([1, 2, 3, 4]) AS rule_no, 'orders' AS table_name, count(*) AS total_rows, unnest([
        count(*) FILTER (o_custkey IS NULL),
        count(*) FILTER (o_orderpriority IS NULL),
        count(*) FILTER (o_orderstatus NOT IN ('F', 'O', 'P')),
        count(*) FILTER (NOT isfinite(o_totalprice) OR o_totalprice <= 0)]) AS failed_rows
    FROM orders
    UNION ALL
    SELECT unnest([5, 6, 7, 8, 9]), 'lineitem', count(*), unnest([
        count(*) FILTER (l_shipdate IS NULL),
        count(*) FILTER (copies > 1 AND l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL),
        count(*) FILTER (l_returnflag NOT IN ('A', 'N', 'R')),
        count(*) FILTER (NOT isfinite(l_quantity) OR l_quantity <= 0),
        count(*) FILTER (NOT isfinite(l_tax) OR l_tax <= 0)])
    FROM (SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS copies FROM lineitem)
)
SELECT *, if(rule_no = 2, 50 * failed_rows <= total_rows, failed_rows = 0) AS passed, CASE
    WHEN passed THEN 'warning' WHEN rule_no IN (1, 2, 5) THEN 'high' WHEN rule_no = 6 THEN 'critical'
    ELSE 'medium' END AS severity
FROM counted
