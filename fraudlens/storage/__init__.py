"""Named Parquet tables maintained by the jobs, and their write operations."""
