"""Readers and writers: Parquet, CSV, file listings and JDBC."""
