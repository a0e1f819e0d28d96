"""Input table readers and Parquet storage for job outputs."""
