SELECT * FROM curated_products
