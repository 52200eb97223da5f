"""Readers and writers for raw station files, Parquet tables and tables that support upserts."""
