"""Readers: Parquet tables with declared schemas, streams and JDBC queries."""

from demandflow.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
