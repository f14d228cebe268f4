"""Batch jobs that write files and tables. All folder paths are passed as arguments."""
