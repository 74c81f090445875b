"""Jobs that write the export feed onward: validation split and landing folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.plans.quality import tag_forecast_rows
from demandflow.session import new_run_dir, session_setting, work_root
from demandflow.sinks.landing import land_forecast
from demandflow.sinks.loads import read_target, replace_table
from demandflow.sources.tables import read_table


def write_validation(tagged: DataFrame, out_dir: str) -> DataFrame:
    """Write tagged rows once, split into the folders ``status=usable`` and ``status=quarantine``.

    Rows with a reason are quarantined with it.  Returns all rows read back.
    Each task keeps a file open in both folders; else Spark would sort its
    rows by status in memory first.
    """
    status = F.when(F.col("reason").isNull(), F.lit("usable")).otherwise(F.lit("quarantine"))
    with session_setting(tagged.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(out_dir).select(*tagged.columns)


def forecast_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag export rows usable or quarantined and write both parts; returns all rows with reason."""
    out_dir = out_dir or new_run_dir(spark, "forecast_validation")
    tagged = tag_forecast_rows(read_table(spark, tables_dir, "fcst_export"), read_table(spark, tables_dir, "item_master"))
    return write_validation(tagged, out_dir)


def _folder_of(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The one output folder that ``job`` has in the work area for a tables folder."""
    feed = hashlib.md5(tables_dir.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/demandflow/{job}/{feed}"


def forecast_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the export feed partitioned by bucket year and month; returns the landed rows.

    Without ``out_dir`` each tables folder has one landing folder in the work
    area, which every run replaces.
    """
    out_dir = out_dir or _folder_of(spark, tables_dir, "forecast_landing")
    landed = land_forecast(read_table(spark, tables_dir, "fcst_export"), out_dir)
    return landed.select(*[f.name for f in schemas.FCST_EXPORT.fields], "cal_year", "cal_month")


def latest_versions(forecast: DataFrame) -> DataFrame:
    """The distinct rows of each bucket (SKU, group, location, start) that were published last."""
    bucket = ["sku", "dmd_group", "loc", "start_ts"]
    latest = forecast.groupBy(*bucket).agg(F.max("published_at").alias("published_at"))
    latest = latest.select([F.col(c).alias(f"_{c}") for c in latest.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*bucket, "published_at")]
    return forecast.join(latest, same, "left_semi").distinct()


def forecast_current(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Keep a forecast table with only the latest version of each export bucket; returns its rows.

    The table is replaced whole once the new rows are complete.  Without
    ``target`` each tables folder has one in the work area.
    """
    target = target or f"{_folder_of(spark, tables_dir, 'forecast_current')}/fcst_current"
    rows = latest_versions(read_table(spark, tables_dir, "fcst_export"))
    replace_table(rows, target, target_name="fcst_current", allow_empty=True)
    return read_target(spark, target)
