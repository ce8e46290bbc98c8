"""Readers for the input tables."""

from kapflow.sources.tables import LedgerTables, load_tables, read_table

__all__ = ["LedgerTables", "load_tables", "read_table"]
