"""Scans, sources and sinks: Parquet tables, CSV marks, JSON requests and configuration."""
