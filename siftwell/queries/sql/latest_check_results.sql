SELECT * FROM newest_results
