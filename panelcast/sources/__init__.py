"""Readers and writers for Parquet tables, CSV exports, saved runs and tables that support upserts."""
