"""The library's jobs and reports, configured for a billing dataset.

Each function takes a SparkSession and the dataset directory, and returns a DataFrame. Jobs that
modify a table run in a temporary lake. Most functions are accompanied by an equivalent
DuckDB SQL query, which the tests use to verify their results.
"""
