"""Readers and writers: Parquet tables, report exports, document exports, CSV sheets, JDBC."""

from ledgerline.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
