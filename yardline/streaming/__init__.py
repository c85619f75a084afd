"""Incremental maintenance of tables from arriving files."""
