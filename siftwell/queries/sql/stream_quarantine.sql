SELECT _loaded_at, count(*) - count(failed_rules) AS valid_rows, count(failed_rules) AS quarantined_rows,
    coalesce(sum(len(failed_rules)), 0)::BIGINT AS rule_failures
FROM raw_transactions LEFT JOIN (FROM invalid_rows WHERE table_name = 'transactions') USING (_seq)
GROUP BY _loaded_at
