SELECT * FROM curated_counts
