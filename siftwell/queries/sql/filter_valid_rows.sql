SELECT * FROM raw_transactions SEMI JOIN (FROM valid_rows WHERE table_name = 'transactions') USING (_seq)
