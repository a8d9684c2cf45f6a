SELECT * FROM invalid_rows
