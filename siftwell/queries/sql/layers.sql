-- The shop's rules and layers, stated cell by cell.
WITH
shop_tables(table_name) AS (VALUES ('customers'), ('products'), ('transactions')),
source_columns AS (
    SELECT table_name, unnest(columns) AS column_name, generate_subscripts(columns, 1) AS column_no
    FROM (VALUES
        ('customers', ['customer_id', 'name', 'email', 'signup_date', 'country']),
        ('products', ['product_id', 'product_name', 'category', 'price']),
        ('transactions', ['transaction_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'total_amount',
                          'transaction_ts', 'payment_method', 'status'])
    ) declared(table_name, columns)
),
raw_rows AS (
    SELECT *, fields[1] AS business_key FROM (
        SELECT 'customers' AS table_name, _seq, _loaded_at, [customer_id, name, email, signup_date, country] AS fields
        FROM raw_customers
        UNION ALL
        SELECT 'products', _seq, _loaded_at, [product_id, product_name, category, price] FROM raw_products
        UNION ALL
        SELECT 'transactions', _seq, _loaded_at, [transaction_id, customer_id, product_id, quantity, unit_price,
                                                  total_amount, transaction_ts, payment_method, status]
        FROM raw_transactions
    )
),
cells AS NOT MATERIALIZED (
    SELECT table_name, _seq, _loaded_at, business_key, column_name, column_no, fields[column_no] AS value
    FROM raw_rows JOIN source_columns USING (table_name)
),
-- Each cell read as a number and as a time, where it is one.
readings AS NOT MATERIALIZED (
    SELECT *,
        try_cast(number_text AS DOUBLE) AS number,
        CASE WHEN NOT starts_with(bare, '0000') AND regexp_full_match(bare,
                '\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?')
            THEN try_cast(regexp_extract(bare, '^[\d-]+([ T]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)?') AS TIMESTAMP)
        END AS time
    FROM (
        SELECT *, CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN bare END
            AS number_text
        FROM (SELECT *, trim(if(column_name = 'price', trim(value, '$'), value), e' \t\r\n') AS bare FROM cells)
    )
),
rule_kinds(kind, dimension, severity) AS (VALUES
    ('required', 'completeness', 'high'), ('null share', 'completeness', 'high'), ('unique', 'uniqueness', 'critical'),
    ('in', 'validity', 'medium'), ('positive', 'validity', 'medium'), ('time', 'validity', 'medium'),
    ('parent', 'consistency', 'high'), ('fresh', 'timeliness', 'high')
),
rules(rule_no, table_name, column_name, kind, check_name, threshold, allowed) AS (VALUES
    (1, 'customers', 'email', 'null share', 'null_rate', 0.05::DOUBLE, NULL),
    (2, 'customers', 'customer_id', 'required', 'not_nullable', 0, NULL),
    (3, 'customers', 'customer_id', 'unique', 'field_uniqueness', 0, NULL),
    (4, 'customers', 'name', 'required', 'not_nullable', 0, NULL),
    (5, 'customers', 'signup_date', 'required', 'not_nullable', 0, NULL),
    (6, 'customers', 'signup_date', 'time', 'validity_date_castable', 0, NULL),
    (7, 'customers', 'country', 'required', 'not_nullable', 0, NULL),
    (8, 'customers', 'country', 'in', 'validity_country_isin', 0, ['ID', 'SG', 'MY', 'PH', 'VN', 'TH']),
    (9, 'products', 'category', 'null share', 'null_rate', 0.20, NULL),
    (10, 'products', 'product_id', 'required', 'not_nullable', 0, NULL),
    (11, 'products', 'product_id', 'unique', 'field_uniqueness', 0, NULL),
    (12, 'products', 'product_name', 'required', 'not_nullable', 0, NULL),
    (13, 'products', 'category', 'in', 'validity_category_isin', 0,
        ['electronics', 'apparel', 'home', 'beauty', 'sports']),
    (14, 'products', 'price', 'required', 'not_nullable', 0, NULL),
    (15, 'products', 'price', 'positive', 'validity_price_castable', 0, NULL),
    (16, 'transactions', 'quantity', 'null share', 'null_rate', 0.02, NULL),
    (17, 'transactions', 'total_amount', 'null share', 'null_rate', 0.02, NULL),
    (18, 'transactions', 'payment_method', 'null share', 'null_rate', 0.25, NULL),
    (19, 'transactions', 'transaction_id', 'required', 'not_nullable', 0, NULL),
    (20, 'transactions', 'transaction_id', 'unique', 'field_uniqueness', 0, NULL),
    (21, 'transactions', 'customer_id', 'required', 'not_nullable', 0, NULL),
    (22, 'transactions', 'product_id', 'required', 'not_nullable', 0, NULL),
    (23, 'transactions', 'quantity', 'positive', 'validity_numeric_castable', 0, NULL),
    (24, 'transactions', 'unit_price', 'required', 'not_nullable', 0, NULL),
    (25, 'transactions', 'unit_price', 'positive', 'validity_numeric_castable', 0, NULL),
    (26, 'transactions', 'total_amount', 'positive', 'validity_numeric_castable', 0, NULL),
    (27, 'transactions', 'transaction_ts', 'required', 'not_nullable', 0, NULL),
    (28, 'transactions', 'transaction_ts', 'time', 'validity_timestamp_castable', 0, NULL),
    (29, 'transactions', 'payment_method', 'in', 'validity_payment_method_isin', 0,
        ['credit_card', 'e_wallet', 'bank_transfer', 'cod']),
    (30, 'transactions', 'status', 'required', 'not_nullable', 0, NULL),
    (31, 'transactions', 'status', 'in', 'validity_status_isin', 0, ['completed', 'refunded', 'cancelled', 'pending']),
    (32, 'transactions', 'customer_id', 'parent', 'referential_integrity', 0, NULL),
    (33, 'transactions', 'product_id', 'parent', 'referential_integrity', 0, NULL),
    (34, 'transactions', 'transaction_ts', 'fresh', 'max_staleness_days', 2, NULL)
),
parent_keys AS (
    SELECT 'customer_id' AS column_name, customer_id AS value, min(_loaded_at) AS arrived_at
    FROM raw_customers GROUP BY customer_id
    UNION ALL
    SELECT 'product_id', product_id, min(_loaded_at) FROM raw_products GROUP BY product_id
),
-- One row per raw row and rule that it fails.
failures AS (
    SELECT rule_no, kind, table_name, column_name, _seq, _loaded_at, business_key, value
    FROM readings JOIN rules USING (table_name, column_name) LEFT JOIN parent_keys USING (column_name, value)
    QUALIFY CASE
        WHEN value IS NULL THEN kind IN ('required', 'null share')
        WHEN kind = 'unique' THEN count(*) OVER (PARTITION BY rule_no, value) > 1
        WHEN kind = 'in' THEN NOT list_contains(allowed, value)
        WHEN kind = 'positive' THEN (number > 0) IS NOT TRUE
        WHEN kind = 'time' THEN time IS NULL
        WHEN kind = 'parent' THEN arrived_at IS NULL
    END
),
invalid_rows AS (
    SELECT table_name, _seq, business_key, list(rule_no ORDER BY rule_no) AS failed_rules
    FROM failures WHERE kind IN ('required', 'in', 'positive', 'time') GROUP BY ALL
),
valid_rows AS (
    SELECT *, first(_seq) OVER (PARTITION BY table_name, business_key ORDER BY _loaded_at, _seq) AS first_seq
    FROM raw_rows ANTI JOIN invalid_rows USING (table_name, _seq)
),
first_rows AS (SELECT * FROM valid_rows WHERE _seq = first_seq),
curated_customers AS (
    SELECT customer_id, name, email, time::DATE AS signup_date, country
    FROM raw_customers JOIN readings USING (_seq) SEMI JOIN first_rows USING (table_name, _seq)
    WHERE column_name = 'signup_date'
),
curated_products AS (
    SELECT product_id, product_name, category, try_cast(number_text AS DECIMAL(10, 2)) AS price
    FROM raw_products JOIN readings USING (_seq) SEMI JOIN first_rows USING (table_name, _seq)
    WHERE column_name = 'price'
),
typed_transactions AS (
    SELECT transaction_id, customer_id, product_id, typed.quantity, typed.unit_price, typed.total_amount,
        typed.transaction_ts, payment_method, status, _seq, _loaded_at, typed.transaction_ts::DATE AS event_day
    FROM raw_transactions JOIN (
        SELECT _seq,
            try_cast(try_cast(max(number_text) FILTER (column_name = 'quantity') AS DECIMAL(18, 0)) AS INTEGER)
                AS quantity,
            try_cast(max(number_text) FILTER (column_name = 'unit_price') AS DECIMAL(10, 2)) AS unit_price,
            try_cast(max(number_text) FILTER (column_name = 'total_amount') AS DECIMAL(12, 2)) AS total_amount,
            max(time) FILTER (column_name = 'transaction_ts') AS transaction_ts
        FROM readings WHERE table_name = 'transactions' AND column_no BETWEEN 4 AND 7 GROUP BY _seq
    ) typed USING (_seq)
),
judged_transactions AS (
    SELECT typed_transactions.*, first_seq, CASE
        WHEN first_seq IS NULL THEN 'invalid'
        WHEN first_seq != _seq THEN 'duplicate'
        WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE THEN 'unknown_customer'
        WHEN customer_id NOT IN (SELECT customer_id FROM curated_customers) THEN 'dropped_customer'
        WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE THEN 'unknown_product'
        WHEN product_id NOT IN (SELECT product_id FROM curated_products) THEN 'dropped_product'
        ELSE 'curated' END AS disposition
    FROM typed_transactions LEFT JOIN (FROM valid_rows WHERE table_name = 'transactions') USING (_seq)
),
kept_transactions AS (SELECT * EXCLUDE (first_seq, disposition) FROM judged_transactions WHERE disposition = 'curated'),
curated_transactions AS (SELECT * EXCLUDE (_seq, _loaded_at, event_day) FROM kept_transactions),
raw_counts AS (
    SELECT table_name, count(_seq) AS row_count FROM shop_tables LEFT JOIN raw_rows USING (table_name) GROUP BY ALL
),
curated_counts AS (
    SELECT 'customers' AS table_name, count(*) AS row_count FROM curated_customers
    UNION ALL SELECT 'products', count(*) FROM curated_products
    UNION ALL SELECT 'transactions', count(*) FROM curated_transactions
),
-- A raw run and a curated run at the default clocks.
clocks(dataset, clock) AS (
    VALUES ('raw', TIMESTAMP '2025-05-03 00:00:00'), ('curated', TIMESTAMP '2025-05-03 00:05:00')
),
layer_transactions AS NOT MATERIALIZED (
    SELECT 'raw' AS dataset, * FROM typed_transactions UNION ALL SELECT 'curated', * FROM kept_transactions
),
run_counts AS (
    SELECT 'raw' AS dataset, rule_no, row_count AS total_rows,
        (SELECT count(*) FROM failures WHERE failures.rule_no = rules.rule_no) AS failing
    FROM rules JOIN raw_counts USING (table_name)
    UNION ALL
    SELECT 'curated', rule_no, row_count, 0 FROM rules JOIN curated_counts USING (table_name) WHERE rule_no >= 32
),
run_results AS (
    SELECT dataset, rule_no, table_name, column_name, dimension, check_name,
        CASE kind WHEN 'fresh' THEN coalesce(age_days <= threshold, false)
            ELSE failing / greatest(total_rows, 1) <= threshold END AS passed,
        total_rows,
        if(kind = 'fresh' AND NOT passed, total_rows, failing) AS failed_rows,
        (20000 * failed_rows + total_rows) // greatest(2 * total_rows, 1) / 10000 AS failure_rate,
        threshold,
        if(passed, 'warning', severity) AS severity,
        CASE kind
            WHEN 'null share' THEN format('{}/{} null ({:.2f}%), threshold {:.0f}%',
                failed_rows, total_rows, 100 * failure_rate, 100 * threshold)
            WHEN 'parent' THEN format('{0} {1} values missing from {2}s.{1}', failed_rows, column_name,
                column_name[:-4])
            WHEN 'fresh' THEN coalesce(format('latest transaction {:.1f}d old, threshold 2d', round(age_days, 1)),
                'no valid transaction_ts values found')
            ELSE format('{}/{} rows failed {}', failed_rows, total_rows, check_name)
        END AS message
    FROM run_counts JOIN rules USING (rule_no) JOIN rule_kinds USING (kind) LEFT JOIN (
        SELECT dataset, date_diff('second', date_trunc('second', max(transaction_ts)), max(clock)) / 86400 AS age_days
        FROM layer_transactions JOIN clocks USING (dataset) GROUP BY dataset
    ) USING (dataset)
),
raw_results AS (SELECT * EXCLUDE (dataset) FROM run_results WHERE dataset = 'raw'),
run_statuses AS (
    SELECT dataset,
        CASE WHEN bool_or(severity IN ('critical', 'high')) THEN 'failed'
            WHEN bool_and(passed) THEN 'passed' ELSE 'warning' END AS status,
        count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks
    FROM run_results GROUP BY dataset
),
daily_series AS NOT MATERIALIZED (
    SELECT dataset, event_day, count(*) AS row_count,
        avg(count(*)) OVER (PARTITION BY dataset) AS mean,
        stddev_pop(count(*)) OVER (PARTITION BY dataset) AS deviation,
        abs(row_count - mean) > 3 * deviation + 1e-9 AS is_anomaly
    FROM layer_transactions WHERE event_day IS NOT NULL GROUP BY dataset, event_day
),
raw_days AS (SELECT * EXCLUDE (dataset) FROM daily_series WHERE dataset = 'raw'),
-- The stored history.
newest_runs AS (
    FROM validation_runs QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY started_at DESC, run_id DESC) = 1
),
newest_results AS (SELECT dataset, check_results.* FROM check_results JOIN newest_runs USING (run_id)),
listed_points AS (
    SELECT metrics_timeseries.*, dataset, started_at FROM metrics_timeseries JOIN validation_runs USING (run_id)
),
stored_series AS (
    SELECT captured_at, metric_value, run_id, dataset FROM listed_points WHERE metric_name = 'daily_transaction_count'
    QUALIFY row_number() OVER (PARTITION BY captured_at ORDER BY started_at DESC, run_id DESC, metric_value DESC) = 1
)
