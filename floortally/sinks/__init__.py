"""Output sinks: named CSV and JSON files for end users, and Parquet tables for downstream jobs."""
