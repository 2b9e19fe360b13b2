"""Readers: Parquet tables, text and JSON lines, JDBC range scans."""
