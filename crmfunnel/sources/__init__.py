"""Readers for the raw CRM exports and the catalog-backed table store."""

from crmfunnel.sources.raw import RawTables, read_raw_csv, read_raw_table, read_raw_tables
from crmfunnel.sources.store import TableStore

__all__ = ["RawTables", "TableStore", "read_raw_csv", "read_raw_table", "read_raw_tables"]
