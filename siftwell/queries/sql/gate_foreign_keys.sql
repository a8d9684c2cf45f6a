SELECT * FROM raw_transactions SEMI JOIN kept_transactions USING (_seq)
