SELECT _seq, customer_id, if(arrived_at <= _loaded_at + INTERVAL 72 HOUR, 'late_parent', 'orphan') AS outcome,
    if(outcome = 'late_parent', arrived_at, NULL) AS parent_loaded_at
FROM raw_transactions LEFT JOIN parent_keys ON column_name = 'customer_id' AND value = customer_id
WHERE customer_id IS NOT NULL AND (arrived_at <= _loaded_at) IS NOT TRUE
