"""Data quality checks for the feeds, staging and the warehouse."""
