"""Parquet tables in a Spark database, loaded using the write-audit-publish pattern."""

from playmart.warehouse.tables import LoadFailed, PendingLoad, Warehouse

__all__ = ["LoadFailed", "PendingLoad", "Warehouse"]
