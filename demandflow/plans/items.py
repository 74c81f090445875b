"""Item master views: what the item sync reads, compares and would append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow.operators.keys import conform_to_target, key_set, rows_with_new_keys
from demandflow.operators.numbering import rank_rows
from demandflow.sources.tables import read_table


def item_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole item master with its declared schema, in ascending item code order."""
    return read_table(spark, tables_dir, "item_master").orderBy(F.col("sku").asc_nulls_last())


def target_key_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct item codes already in the serving item table."""
    return key_set(read_table(spark, tables_dir, "sku_serving"), "sku")


def item_rows_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item master rows bound by position to the serving item table's columns and types."""
    items = read_table(spark, tables_dir, "item_master")
    target = read_table(spark, tables_dir, "sku_serving")
    return conform_to_target(items, target.schema)


def new_item_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item master rows whose code the serving table lacks: what a sync would append."""
    items = read_table(spark, tables_dir, "item_master")
    keys = key_set(read_table(spark, tables_dir, "sku_serving"), "sku")
    return rows_with_new_keys(items, keys, "sku")


def removed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving item rows whose code is no longer in the item master."""
    target = read_table(spark, tables_dir, "sku_serving")
    keys = key_set(read_table(spark, tables_dir, "item_master"), "sku")
    return rows_with_new_keys(target, keys, "sku")


def changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in both tables whose bound values differ; the append-only sync ignores them."""
    items = read_table(spark, tables_dir, "item_master")
    target = read_table(spark, tables_dir, "sku_serving")
    src = conform_to_target(items, target.schema)
    cols = target.columns[1:]
    s = src.where(F.col("sku").isNotNull()).select("sku", *[F.col(c).alias(f"source_{c}") for c in cols]).distinct()
    t = target.where(F.col("sku").isNotNull()).select("sku", *[F.col(c).alias(f"target_{c}") for c in cols]).distinct()
    same = None
    for c in cols:
        eq = F.col(f"source_{c}").eqNullSafe(F.col(f"target_{c}"))
        same = eq if same is None else (same & eq)
    out = s.join(t, "sku").where(~same)
    return out.select("sku", *[x for c in cols for x in (f"source_{c}", f"target_{c}")])


def duplicate_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item codes with more than one master row: rows, distinct versions, distinct weights."""
    items = read_table(spark, tables_dir, "item_master")
    versions = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("sku")
        .agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.countDistinct("case_weight").cast("bigint").alias("weights"),
        )
        .where(F.col("row_count") > 1)
    )


def items_without_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master item codes no export forecast row carries, with their import row count."""
    items = key_set(read_table(spark, tables_dir, "item_master"), "sku")
    exp = read_table(spark, tables_dir, "fcst_export").select("sku").where(F.col("sku").isNotNull()).distinct()
    imp = (
        read_table(spark, tables_dir, "fcst_import")
        .where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count(F.lit(1)).alias("import_rows"))
    )
    missing = items.join(exp, "sku", "left_anti")
    return missing.join(imp, "sku", "left").select("sku", F.coalesce("import_rows", F.lit(0)).cast("bigint").alias("import_rows"))


def catalog_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alternative catalog ranked by item code; equal codes share a rank, nulls last."""
    catalog = read_table(spark, tables_dir, "item_catalog")
    ranked = rank_rows(catalog, ["item"], out_col="rn")
    return ranked.select(F.col("rn").cast("int"), *catalog.columns)


def catalog_new_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative-catalog rows, at every level, whose item code never reached the serving item table."""
    served = key_set(read_table(spark, tables_dir, "sku_serving"), "sku")
    return rows_with_new_keys(read_table(spark, tables_dir, "item_catalog"), served, "item")


def versions_over_syncs(extracts: DataFrame) -> DataFrame:
    """Each version of an item with the time it became valid and the time it ended.

    ``extracts`` holds the whole item table as each sync received it
    (``synced_at``).  A version that goes and returns gets one row per
    unbroken run of syncs; ``valid_to`` is null while the last sync holds it.
    """
    by_time = Window.orderBy("synced_at")
    syncs = extracts.select("synced_at").distinct().select(
        "synced_at", F.row_number().over(by_time).alias("_n"), F.lead("synced_at").over(by_time).alias("_next")
    )
    version = [c for c in extracts.columns if c != "synced_at"]
    # One short row per sync: a sync every minute for a year makes some 12 MB.
    held = extracts.distinct().join(F.broadcast(syncs), "synced_at")
    run = F.col("_n") - F.row_number().over(Window.partitionBy(*version).orderBy("_n"))
    return (
        held.withColumn("_run", run)
        .groupBy(*version, "_run")
        .agg(F.min("synced_at").alias("valid_from"), F.max_by("_next", "_n").alias("valid_to"))
        .drop("_run")
    )


def item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each item over successive syncs, which the append-only sync loses."""
    return versions_over_syncs(read_table(spark, tables_dir, "item_extracts"))


def dashboard_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per serving item with the list of its monthly forecasts, oldest first.

    Nulls sort last within the list; an item without forecasts has an empty one.
    """
    fields = ["cal_year", "cal_month", "cases", "lbs"]
    sortable = F.struct(*[c for f in fields for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))])
    lists = (
        read_table(spark, tables_dir, "fcst_serving")
        .distinct()
        .groupBy("sku")
        .agg(F.sort_array(F.collect_list(sortable)).alias("_sorted"))
        .select("sku", F.transform("_sorted", lambda m: F.struct(*[m[f].alias(f) for f in fields])).alias("months"))
    )
    items = read_table(spark, tables_dir, "sku_serving").distinct()
    return items.join(lists, "sku", "left").withColumn("months", F.coalesce("months", F.array().cast(lists.schema["months"].dataType)))
