SELECT _seq, transaction_id, disposition, nullif(first_seq, _seq) AS first_seq FROM judged_transactions
