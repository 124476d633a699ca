SELECT * FROM landed_summary
