"""Readers and writers for Parquet tables, raw CSV exports, JSON requests and job outputs."""
