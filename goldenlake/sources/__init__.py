"""Readers and writers: Parquet tables, CSV, JDBC, versioned lake tables and keyed merges."""
