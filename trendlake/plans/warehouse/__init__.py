"""ETL from the landing zone to five catalog tables: cleaning, categories, enrichment, workflow."""
