"""A debt-collection lakehouse on Spark: paginated API ingestion, bronze, silver and gold layers, and reports."""

__version__ = "0.1.0"
