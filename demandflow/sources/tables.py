"""Parquet tables of the forecast warehouse, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema.

    The schema is given, not inferred, so the scan prunes columns and pushes
    filters without a footer-sampling pass and a type drift fails loudly.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` from ``source``.

    ``source`` is a folder that new Parquet files land in, or a glob.  A single
    ``<name>.parquet`` file in a tables folder is addressed through a one-file
    glob, since a file stream source watches folders.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def single_file_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly the file ``<name>.parquet`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"
