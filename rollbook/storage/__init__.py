"""Parquet tables with atomic commits on any Hadoop file system."""
