"""Readers, writers and ingest jobs for the seller tables."""

from sellerlens.sources.tables import (
    TABLE_NAMES,
    distinct_panel,
    distinct_sellers,
    read_table,
    table_path,
)

__all__ = ["TABLE_NAMES", "distinct_panel", "distinct_sellers", "read_table", "table_path"]
