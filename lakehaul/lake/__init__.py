"""Publish DataFrames as versioned Parquet tables, apply row-level changes and run table maintenance."""
