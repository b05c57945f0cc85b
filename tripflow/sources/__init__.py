"""Readers for the project's tables and for raw provider CSV deliveries."""

from tripflow.sources.tables import read_table, spread, TABLE_NAMES

__all__ = ["read_table", "spread", "TABLE_NAMES"]
