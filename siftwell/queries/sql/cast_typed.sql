SELECT * EXCLUDE (_loaded_at, event_day) FROM typed_transactions
