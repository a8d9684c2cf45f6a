WITH kept_customers AS (SELECT c_custkey FROM customer WHERE isfinite(c_acctbal) AND c_acctbal > 0),
kept_suppliers AS (SELECT s_suppkey FROM supplier WHERE isfinite(s_acctbal) AND s_acctbal > 0),
kept_parts AS (SELECT p_partkey FROM part WHERE isfinite(p_retailprice) AND p_retailprice > 0),
kept_orders AS (
    SELECT o_orderkey FROM orders
    WHERE isfinite(o_totalprice) AND o_totalprice > 0 AND o_custkey IN (FROM kept_customers)
),
judged AS (
    SELECT *, coalesce(isfinite(amount) AND amount > 0, false) AS is_valid FROM (
        SELECT 'customer' AS table_name, c_acctbal AS amount, true AS has_parents FROM customer
        UNION ALL SELECT 'supplier', s_acctbal, true FROM supplier
        UNION ALL SELECT 'part', p_retailprice, true FROM part
        UNION ALL SELECT 'orders', o_totalprice, o_custkey IN (FROM kept_customers) FROM orders
        UNION ALL SELECT 'lineitem', l_quantity,
            l_orderkey IN (FROM kept_orders) AND l_partkey IN (FROM kept_parts) AND l_suppkey IN (FROM kept_suppliers)
        FROM lineitem
    )
)
SELECT table_name, count(is_valid) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND has_parents IS NOT TRUE) AS gated_rows,
    count(*) FILTER (is_valid AND has_parents) AS kept_rows
FROM (SELECT unnest(['customer', 'supplier', 'part', 'orders', 'lineitem']) AS table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
