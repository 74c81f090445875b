"""Serving-table loads: append rows with new keys, or replace a table whole.

A serving table is a folder of Parquet files in which every load has a folder
of its own (``load-000001``, ...) beside the files the table began with.
Spark's committer writes a load and marks it complete; :func:`read_target`
reads complete loads only.  Nobody sees a load that was stopped, and the next
one takes its number and writes it anew.

* **append** (item sync): the target's key set is read afresh, and the rows
  found with a null-safe anti join become the next load.
* **replace** (forecast refresh): the new table is written complete into a
  hidden folder beside the target, checked to be non-empty, and then swapped
  in by renaming folders.  Until the swap the old rows stay in place; the
  previous version is kept beside the target for rollback.  A run that finds
  the target missing, because the one before stopped inside the swap, first
  puts the previous version back.

The audit table has one partition for each load, made from the load's own
rows.  Every run writes the partitions that are missing, so a stop between a
load and its audit is made good by the next run.

A target has one writer at a time.  Values bind to it by position
(:func:`conform_to_target`).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions.text import upload_message
from demandflow.operators.keys import conform_to_target, key_set, rows_with_new_keys
from demandflow.session import complete_folders, hadoop_fs, materialize, path_exists

ITEM_TARGET = "sku_serving"
FORECAST_TARGET = "fcst_serving"
# Inputs wider than this many columns are item rows; narrower ones are the rollup.
ROUTING_WIDTH = 7


class EmptyInputError(ValueError):
    """A replacement was asked for with no rows; the target is kept."""


@dataclass
class LoadResult:
    target: str
    rows_before: int
    rows_written: int
    rows_after: int


def read_target(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a serving table: those it began with and those of every complete load."""
    fs, folder = hadoop_fs(spark, path)
    has_files = any(st.isFile() and st.getPath().getName()[0] not in "._" for st in fs.listStatus(folder))
    return spark.read.parquet(*[path] * has_files, *[f"{path}/{load}" for load in complete_folders(spark, path, "load-")])


def next_load(spark: SparkSession, path: str) -> str:
    """The number after the last complete load of a table; a stopped load's number is used again."""
    numbers = [int(n[1]) for load in complete_folders(spark, path, "load-") if (n := re.fullmatch(r"load-(\d+)", load))]
    return f"load-{max(numbers, default=0) + 1:06d}"


def item_audit(rows: DataFrame, target_name: str = ITEM_TARGET) -> DataFrame:
    """Audit rows for appended items: ``<sku> | <description> uploaded``."""
    key, second = rows.columns[0], rows.columns[1]
    return rows.select(
        F.lit(target_name).alias("target"),
        F.lit(None).cast("bigint").alias("rn"),
        F.col(key).cast("string").alias("sku"),
        F.col(second).cast("string").alias("description"),
        F.lit(None).cast("int").alias("cal_month"),
        F.lit(None).cast("int").alias("cal_year"),
        F.lit(None).cast(schemas.CASES_SUM).alias("cases"),
        upload_message(F.col(key), F.col(second)).alias("message"),
    )


def forecast_audit(rows: DataFrame, target_name: str = FORECAST_TARGET) -> DataFrame:
    """Audit rows for the refreshed rollup: ``<rn> | <sku> | <month> | <year> | <cases> uploaded``."""
    return rows.select(
        F.lit(target_name).alias("target"),
        F.col("rn").cast("bigint").alias("rn"),
        F.col("sku").cast("string").alias("sku"),
        F.lit(None).cast("string").alias("description"),
        F.col("cal_month").cast("int").alias("cal_month"),
        F.col("cal_year").cast("int").alias("cal_year"),
        F.col("cases").cast(schemas.CASES_SUM).alias("cases"),
        upload_message(F.col("rn"), F.col("sku"), F.col("cal_month"), F.col("cal_year"), F.col("cases")).alias("message"),
    )


def write_missing_audits(spark: SparkSession, target_path: str, audit_path: str | None, target_name: str,
                         audit_of: Callable[[DataFrame, str], DataFrame]) -> None:
    """Write an audit partition ``load=<target>-<load>`` for each complete load that has none."""
    if not audit_path or not path_exists(spark, target_path):
        return
    written = set(complete_folders(spark, audit_path, f"load={target_name}-"))
    for load in complete_folders(spark, target_path, "load-"):
        partition = f"load={target_name}-{load}"
        if partition not in written:
            rows = spark.read.parquet(f"{target_path}/{load}")
            audit_of(rows, target_name).write.mode("overwrite").parquet(f"{audit_path}/{partition}")


def append_new_rows(source: DataFrame, target_path: str, audit_path: str | None = None,
                    target_name: str = ITEM_TARGET, key: str | None = None) -> LoadResult:
    """Append the source rows whose key the target lacks; never update or delete.

    The target's keys are read afresh on every call.  Source values bind to
    the target's columns by position.
    """
    spark = source.sparkSession
    target = read_target(spark, target_path)
    key = key or target.columns[0]
    before = target.count()
    new_rows = rows_with_new_keys(conform_to_target(source, target.schema), key_set(target, key), key)
    written = materialize(new_rows, f"{target_path}/{next_load(spark, target_path)}").count()
    write_missing_audits(spark, target_path, audit_path, target_name, item_audit)
    return LoadResult(target_name, before, written, before + written)


def restore_target(spark: SparkSession, target_path: str) -> None:
    """Put the newest previous version back if a stop inside a swap left no target."""
    if path_exists(spark, target_path):
        return
    parent, name = target_path.rstrip("/").rsplit("/", 1)
    if not path_exists(spark, parent):
        return
    fs, folder = hadoop_fs(spark, parent)
    kept = [st for st in fs.listStatus(folder) if st.getPath().getName().startswith(f".{name}.previous-")]
    if kept:
        newest = max(kept, key=lambda st: st.getModificationTime()).getPath()
        if not fs.rename(newest, hadoop_fs(spark, target_path)[1]):
            raise OSError(f"could not restore {target_path} from {newest}")


def replace_table(rows: DataFrame, target_path: str, audit_path: str | None = None,
                  target_name: str = FORECAST_TARGET, allow_empty: bool = False, new_columns: bool = False) -> LoadResult:
    """Replace every row of the target with ``rows``, staged.

    Rows are bound to the target's columns by position, unless ``new_columns``
    gives the table those of ``rows``.  Raises :class:`EmptyInputError` (target
    kept) when ``rows`` is empty, unless ``allow_empty``.
    """
    spark = rows.sparkSession
    restore_target(spark, target_path)
    write_missing_audits(spark, target_path, audit_path, target_name, forecast_audit)
    exists = path_exists(spark, target_path)
    before = 0
    if exists:
        target = read_target(spark, target_path)
        before = target.count()
        rows = rows if new_columns else conform_to_target(rows, target.schema)
    run = uuid.uuid4().hex
    parent, name = target_path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/.{name}.staging-{run}"
    written = materialize(rows, f"{staging}/{next_load(spark, target_path)}").count()
    if written == 0 and not allow_empty:
        raise EmptyInputError(f"refusing to replace {target_name} with no rows; the target is kept")
    _swap(spark, staging, target_path, f"{parent}/.{name}.previous-{run}" if exists else None)
    write_missing_audits(spark, target_path, audit_path, target_name, forecast_audit)
    return LoadResult(target_name, before, written, written)


def _swap(spark: SparkSession, staging: str, target: str, previous: str | None) -> None:
    """Publish ``staging`` as ``target``, moving the old folder, if there is one, to ``previous``."""
    fs, target_p = hadoop_fs(spark, target)
    _, staging_p = hadoop_fs(spark, staging)
    previous_p = hadoop_fs(spark, previous)[1] if previous else None
    if previous_p and not fs.rename(target_p, previous_p):
        raise OSError(f"could not move {target} aside; the target is unchanged")
    if not fs.rename(staging_p, target_p):
        if previous_p:
            fs.rename(previous_p, target_p)
        raise OSError(f"could not publish {staging}; {target} is as it was")


def routed_load(rows: DataFrame, item_target: str, forecast_target: str,
                audit_path: str | None = None) -> LoadResult:
    """Load by width: more than seven columns append to the item table, else replace the rollup."""
    if len(rows.columns) > ROUTING_WIDTH:
        return append_new_rows(rows, item_target, audit_path, ITEM_TARGET)
    return replace_table(rows, forecast_target, audit_path, FORECAST_TARGET)
