SELECT * FROM curated_customers
