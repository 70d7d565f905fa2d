"""Batch jobs: ingest, bronze to silver, silver to gold, and their incremental variants."""
