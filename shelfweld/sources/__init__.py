"""Readers and writers for Parquet tables, text files, CSV and JDBC."""
