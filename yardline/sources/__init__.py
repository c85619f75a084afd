"""Table readers: parquet tables by name and delimited-text input."""

from yardline.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
