"""Where rows come from: Parquet tables, raw CSV folders and saved JSON payloads."""

from candela.sources.tables import read_table

__all__ = ["read_table"]
