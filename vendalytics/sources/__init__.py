"""Readers and writers: Parquet tables, raw CSV exports, stored tables, CSV text exports."""

from vendalytics.sources.tables import read_table

__all__ = ["read_table"]
