"""Readers and writers for Parquet datasets, versioned tables, HTTP and JDBC."""
