SELECT * FROM raw_transactions SEMI JOIN (FROM first_rows WHERE table_name = 'transactions') USING (_seq)
