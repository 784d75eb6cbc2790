"""Readers and writers: the table folder, CSV, JDBC, API payloads and map features."""

from meteolake.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
