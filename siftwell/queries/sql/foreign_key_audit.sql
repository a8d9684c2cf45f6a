WITH children AS (
    SELECT unnest(['l_orderkey', 'l_partkey', 'l_suppkey']) AS link, unnest([l_orderkey, l_partkey, l_suppkey]) AS key
    FROM lineitem
    UNION ALL SELECT 'o_custkey', o_custkey FROM orders
    UNION ALL SELECT 'c_nationkey', c_nationkey FROM customer
    UNION ALL SELECT 's_nationkey', s_nationkey FROM supplier
),
parents AS (
    SELECT unnest(['c_nationkey', 's_nationkey']) AS link, n_nationkey AS key FROM nation
    UNION ALL SELECT 'l_orderkey', o_orderkey FROM orders
    UNION ALL SELECT 'l_partkey', p_partkey FROM part
    UNION ALL SELECT 'l_suppkey', s_suppkey FROM supplier
    UNION ALL SELECT 'o_custkey', c_custkey FROM customer
),
orphans AS (FROM children ANTI JOIN parents USING (link, key) WHERE key IS NOT NULL)
SELECT child_column,
    (SELECT count(*) FROM children WHERE link = child_column) AS total_rows,
    (SELECT count(*) FROM children WHERE link = child_column AND key IS NULL) AS null_rows,
    (SELECT count(*) FROM orphans WHERE link = child_column) AS orphan_rows,
    (SELECT count(DISTINCT key) FROM orphans WHERE link = child_column) AS orphan_keys,
    (SELECT count(*) FROM parents ANTI JOIN children USING (link, key) WHERE link = child_column) AS childless_parents,
    child_column NOT IN (SELECT link FROM orphans) AS passed
FROM (SELECT unnest(['l_orderkey', 'l_partkey', 'l_suppkey', 'o_custkey', 'c_nationkey', 's_nationkey'])
    AS child_column)
