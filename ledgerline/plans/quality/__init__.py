"""Plans for data quality checks on the raw tables."""
