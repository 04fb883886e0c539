"""Readers and writers for input tables, gzip dumps, partitioned Parquet and scratch space."""
