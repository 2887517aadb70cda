"""Batch jobs that write tables: ingest, load, the daily refresh and derived layouts."""
