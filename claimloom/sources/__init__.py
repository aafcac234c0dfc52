"""Readers and writers for Parquet tables, uploaded text files, databases, CSV exports and job output."""
