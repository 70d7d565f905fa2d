"""Readers and writers for the paginated API, the JSON landing zone and the Parquet tables."""
