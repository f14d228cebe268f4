"""Readers and writers for input tables, landing files and the Parquet tables that the jobs maintain."""
