"""Serving runs: keep the dashboard's item and forecast tables current.

* :func:`sync_items` appends item master rows whose code the serving item
  table lacks (changed and removed items are left alone);
* :func:`sync_catalog` does the same for the alternative catalog;
* :func:`widen_items` gives the serving item table all columns of the master;
* :func:`refresh_forecast` replaces the serving forecast table with the
  numbered monthly rollup of the import feed;
* :func:`serving_run` does both, items first, routing each input to its
  target by width: input wider than seven columns is item rows.

Targets are Parquet folders; the audit table gets one row per written row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.operators.keys import key_set, rows_with_new_keys
from demandflow.operators.numbering import number_rows
from demandflow.operators.rollup import monthly_rollup
from demandflow.session import new_run_dir
from demandflow.sinks.loads import ITEM_TARGET, LoadResult, append_new_rows, read_target, replace_table, routed_load

RESULT_SCHEMA = "target string, rows_before bigint, rows_written bigint, rows_after bigint"


def numbered_rollup(forecast: DataFrame, items: DataFrame, stage_dir: str | None = None) -> DataFrame:
    """``rn, sku, cal_month, cal_year, cases, lbs``: the rollup numbered 1..N by SKU.

    Within a SKU, rows are numbered by year and month (null date last), which
    makes reruns give the same numbers.
    """
    rollup = monthly_rollup(forecast, items)
    numbered = number_rows(
        rollup,
        [F.col("sku").asc_nulls_last(), F.col("cal_year").asc_nulls_last(), F.col("cal_month").asc_nulls_last()],
        out_col="rn",
        stage_dir=stage_dir,
    )
    return numbered.select("rn", "sku", "cal_month", "cal_year", "cases", "lbs")


def sync_items(items: DataFrame, item_target: str, audit_path: str | None = None) -> LoadResult:
    """Append item rows with new codes to the serving item table."""
    return append_new_rows(items, item_target, audit_path)


def sync_catalog(catalog: DataFrame, catalog_target: str, audit_path: str | None = None) -> LoadResult:
    """Append alternative-catalog rows, at every level, whose item code the serving catalog lacks."""
    return append_new_rows(catalog, catalog_target, audit_path, target_name="catalog_serving", key="item")


def widened_items(served: DataFrame, items: DataFrame) -> DataFrame:
    """Serving rows with all columns of the item master, followed by the item rows of new codes.

    Columns that the serving table has keep their values.  The others come from
    the code's latest item row, and are null for codes without one.
    """
    key, more = items.columns[0], items.columns[len(served.columns):]
    latest = Window.partitionBy(key).orderBy(F.col("updated_at").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in more])
    details = items.where(F.col(key).isNotNull()).withColumn("_n", F.row_number().over(latest)).where("_n = 1").select(key, *more)
    own = served.toDF(*items.columns[: len(served.columns)])
    return own.join(details, key, "left").select(*items.columns).union(rows_with_new_keys(items, key_set(own, key), key))


def widen_items(items: DataFrame, item_target: str) -> LoadResult:
    """Give the serving item table all columns of the item master; a table that has them only gets new items."""
    served = read_target(items.sparkSession, item_target)
    if len(served.columns) >= len(items.columns):
        return append_new_rows(items, item_target)
    return replace_table(widened_items(served, items), item_target, target_name=ITEM_TARGET, allow_empty=True, new_columns=True)


def refresh_forecast(forecast: DataFrame, items: DataFrame, forecast_target: str,
                     audit_path: str | None = None, allow_empty: bool = False) -> LoadResult:
    """Replace the serving forecast table with the numbered monthly rollup (staged)."""
    stage = new_run_dir(forecast.sparkSession, "forecast_refresh")
    rows = numbered_rollup(forecast, items, stage_dir=stage)
    return replace_table(rows, forecast_target, audit_path, allow_empty=allow_empty)


def serving_run(items: DataFrame, forecast: DataFrame, item_target: str, forecast_target: str,
                audit_path: str | None = None) -> DataFrame:
    """Item sync, then forecast refresh, each routed by width; one result row per target."""
    spark = items.sparkSession
    stage = new_run_dir(spark, "serving_run")
    results = [routed_load(items, item_target, forecast_target, audit_path)]
    rollup = numbered_rollup(forecast, items, stage_dir=f"{stage}/numbering")
    results.append(routed_load(rollup, item_target, forecast_target, audit_path))
    return spark.createDataFrame(
        [(r.target, r.rows_before, r.rows_written, r.rows_after) for r in results], RESULT_SCHEMA
    )
