"""Data quality checks for data dropped or overridden during cleaning, and for gaps in charts."""
