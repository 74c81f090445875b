"""Monthly rollups of the import feed and comparisons between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.operators import rollup as R
from demandflow.operators.networks import match_labels
from demandflow.sources.tables import read_table


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and pounds per SKU and calendar month of the import feed, before numbering."""
    fc = read_table(spark, tables_dir, "fcst_import")
    items = read_table(spark, tables_dir, "item_master")
    return R.monthly_rollup(fc, items)


def network_monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases and pounds per SKU restricted to each network's items."""
    fc = read_table(spark, tables_dir, "fcst_import")
    items = read_table(spark, tables_dir, "item_master")
    networks = read_table(spark, tables_dir, "networks")
    matched = match_labels(items.select("sku", "description", "case_weight"), networks)
    return R.network_monthly_rollup(fc, matched)


def monthly_demand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company-wide cases and pounds per calendar month, with the SKUs forecast."""
    fc = read_table(spark, tables_dir, "fcst_import")
    items = read_table(spark, tables_dir, "item_master")
    per_sku = R.monthly_rollup(fc, items)
    return per_sku.groupBy("cal_year", "cal_month").agg(
        F.sum("cases").cast(schemas.CASES_SUM).alias("cases"),
        F.sum("lbs").cast(schemas.LBS_SUM).alias("lbs"),
        F.count(F.lit(1)).alias("skus"),
    )


def _feed_month_cases(fc: DataFrame, name: str) -> DataFrame:
    return (
        fc.where(F.col("sku").isNotNull())
        .groupBy("sku", F.year("start_ts").cast("int").alias("cal_year"), F.month("start_ts").cast("int").alias("cal_month"))
        .agg(F.sum("qty").cast(schemas.CASES_SUM).alias(name))
    )


def forecast_source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases per SKU and month in the export feed against the import feed."""
    exp = _feed_month_cases(read_table(spark, tables_dir, "fcst_export"), "export_cases")
    imp = _feed_month_cases(read_table(spark, tables_dir, "fcst_import"), "import_cases")
    keys = ["sku", "cal_year", "cal_month"]
    cond = [exp[k].eqNullSafe(imp[k]) for k in keys]
    joined = exp.join(imp, cond, "full_outer")
    return joined.select(
        *[F.coalesce(exp[k], imp[k]).alias(k) for k in keys],
        "export_cases",
        "import_cases",
        (F.coalesce("export_cases", F.lit(0)) - F.coalesce("import_cases", F.lit(0))).cast("decimal(29,4)").alias("diff"),
    )


def forecast_refresh_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next refresh changes: old versus new cases and pounds per SKU and month."""
    new = R.monthly_rollup(read_table(spark, tables_dir, "fcst_import"), read_table(spark, tables_dir, "item_master"))
    new = new.select("sku", "cal_month", "cal_year", F.col("cases").alias("new_cases"), F.col("lbs").alias("new_lbs"))
    old = (
        read_table(spark, tables_dir, "fcst_serving")
        .select("sku", "cal_month", "cal_year", "cases", "lbs")
        .distinct()
        .groupBy("sku", "cal_month", "cal_year")
        .agg(F.sum("cases").cast("decimal(38,4)").alias("old_cases"), F.sum("lbs").cast(schemas.LBS_SUM).alias("old_lbs"))
    )
    keys = ["sku", "cal_month", "cal_year"]
    joined = old.join(new, [old[k].eqNullSafe(new[k]) for k in keys], "full_outer")
    in_old = old["sku"].isNotNull()
    in_new = new["sku"].isNotNull()
    same = F.col("old_cases").eqNullSafe(F.col("new_cases")) & F.col("old_lbs").eqNullSafe(F.col("new_lbs"))
    change = (
        F.when(~in_old, F.lit("added")).when(~in_new, F.lit("removed")).when(same, F.lit("same")).otherwise(F.lit("changed"))
    )
    return joined.select(
        *[F.coalesce(old[k], new[k]).alias(k) for k in keys],
        "old_cases", "new_cases", "old_lbs", "new_lbs", change.alias("change"),
    )


def monthly_active_skus_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct SKUs per calendar month of the export feed (HyperLogLog)."""
    fc = read_table(spark, tables_dir, "fcst_export").where(F.col("start_ts").isNotNull())
    return fc.groupBy(
        F.year("start_ts").cast("int").alias("cal_year"), F.month("start_ts").cast("int").alias("cal_month")
    ).agg(F.approx_count_distinct("sku", rsd).cast("double").alias("skus"))
