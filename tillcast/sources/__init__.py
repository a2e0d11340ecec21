"""Readers and writers for Parquet, CSV, Excel, result directories and incrementally loaded tables."""
