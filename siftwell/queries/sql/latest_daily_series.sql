SELECT * FROM stored_series
