"""Readers for the shop's tables and delivered files."""

from shoplens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
