"""A listening-history warehouse on Spark: ingestion, star schema, audits, reports and models."""

__version__ = "0.1.0"
