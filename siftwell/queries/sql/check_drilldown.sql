SELECT * EXCLUDE (dataset, id, run_id) FROM newest_results
WHERE dataset = 'raw' AND NOT passed AND dimension IN (SELECT dimension FROM rule_kinds)
