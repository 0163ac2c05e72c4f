"""Readers: stored timing tables, files by kind, and raw API responses."""

from pitwall.sources.readers import read, read_csv, read_parquet, read_table
from pitwall.sources.tables import TABLES, load

__all__ = ["read", "read_csv", "read_parquet", "read_table", "TABLES", "load"]
