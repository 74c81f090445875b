"""Data-quality checks: rows and defects that silently change demand numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions.periods import at_month_start
from demandflow.operators.keys import key_set
from demandflow.sources.tables import read_table

NULL_SKU = "null_sku"
UNKNOWN_SKU = "unknown_sku"
NULL_START = "null_start"


def tag_forecast_rows(forecast: DataFrame, items: DataFrame) -> DataFrame:
    """Every forecast row with ``reason``: why the demand joins would drop it, or null.

    ``null_sku`` when the code is null, else ``unknown_sku`` when no item has
    exactly that code, else ``null_start`` when the date is null.  A task holds
    its share of the item codes and passes the forecast rows by them unsorted.
    """
    known = key_set(items, "sku").where(F.col("sku").isNotNull()).select("sku", F.lit(True).alias("_known"))
    cols = forecast.columns
    joined = forecast.join(known.hint("shuffle_hash"), "sku", "left")
    reason = (
        F.when(F.col("sku").isNull(), F.lit(NULL_SKU))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_SKU))
        .when(F.col("start_ts").isNull(), F.lit(NULL_START))
    )
    return joined.select(*cols, reason.alias("reason"))


def orphan_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: forecast codes with no item master row, with rows, cases and date span."""
    keys = key_set(read_table(spark, tables_dir, "item_master"), "sku")
    frames = []
    for feed in ("fcst_export", "fcst_import"):
        per_sku = (
            read_table(spark, tables_dir, feed)
            .where(F.col("sku").isNotNull())
            .groupBy("sku")
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.sum("qty").cast(schemas.CASES_SUM).alias("cases"),
                F.min("start_ts").alias("first_start"),
                F.max("start_ts").alias("last_start"),
            )
        )
        frames.append(per_sku.join(keys, "sku", "left_anti").select(F.lit(feed).alias("feed"), "*"))
    return frames[0].unionByName(frames[1])


def item_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of item master defects: repeated and conflicting codes, missing text and weights."""
    items = read_table(spark, tables_dir, "item_master")
    per_version = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_sku = per_version.groupBy("sku").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    flagged = items.join(per_sku, "sku", "left")
    checks: list[tuple[str, Column]] = [
        ("repeated_code", F.col("_rows") > 1),
        ("conflicting_code", F.col("_versions") > 1),
        ("null_description", F.col("description").isNull()),
        ("empty_description", F.col("description").isNotNull() & (F.regexp_replace("description", " ", "") == "")),
        ("null_weight", F.col("case_weight").isNull()),
        ("nonpositive_weight", F.col("case_weight") <= 0),
    ]
    return _check_counts(flagged, checks, "sku")


def _check_counts(df: DataFrame, checks: list[tuple[str, Column]], key: str | None) -> DataFrame:
    """One row per check with the failing rows (and distinct keys when asked)."""
    stacked = df.select(
        *([key] if key else []),
        F.explode(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
        ).alias("check_name"),
    ).where(F.col("check_name").isNotNull())
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if key:
        aggs.append(F.countDistinct(key).alias("codes"))
    counts = stacked.groupBy("check_name").agg(*aggs)
    names = df.sparkSession.createDataFrame([(n,) for n, _ in checks], "check_name string")
    out = names.join(counts, "check_name", "left").select(
        "check_name",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        *([F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes")] if key else []),
    )
    return out


def forecast_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: counts and shares of missing, unknown and padded codes, gaps, repeats, boundary and late rows.

    Defects are counted per code first, which is also where codes without an
    item are found; only repeated rows need the feed grouped by all columns.
    """
    items = read_table(spark, tables_dir, "item_master")
    known = key_set(items, "sku").select("sku", F.lit(True).alias("_known"))
    sku, ts, qty = F.col("sku"), F.col("start_ts"), F.col("qty")
    frames = []
    for feed, loaded in (("fcst_export", "published_at"), ("fcst_import", "loaded_at")):
        fc = read_table(spark, tables_dir, feed)
        defects = {
            "null_sku": sku.isNull(),
            "padded_sku": sku.startswith(" ") | sku.endswith(" "),
            "null_start": ts.isNull(),
            "null_qty": qty.isNull(),
            "negative_qty": qty < 0,
            "boundary_midnight": at_month_start(ts),
            "late": F.col(loaded) > ts,
        }
        per_code = fc.groupBy("sku").agg(F.count("*").alias("_rows"), *[F.count_if(when).alias(name) for name, when in defects.items()])
        unknown = F.when(sku.isNotNull() & F.col("_known").isNull(), F.col("_rows"))
        totals = per_code.join(known, "sku", "left").agg(
            F.sum("_rows").alias("_rows"), F.sum(unknown).alias("unknown_sku"), *[F.sum(name).alias(name) for name in defects]
        )
        copies = fc.groupBy(*fc.columns).agg((F.count("*") - 1).alias("_more")).agg(F.sum("_more").alias("repeated_row"))
        names = [*defects, "unknown_sku", "repeated_row"]
        both = totals.unionByName(copies, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("_rows", *names)])
        counts = F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(n, F.lit(0)).alias("row_count")) for n in names])
        frames.append(both.select("_rows", F.explode(counts).alias("c")).select(
            F.lit(feed).alias("feed"), "c.*", (F.col("c.row_count") / F.when(F.col("_rows") > 0, F.col("_rows"))).alias("share")
        ))
    return reduce(DataFrame.unionByName, frames)


def forecast_bucket_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export buckets (sku, dmd_group, loc, start_ts) carried by more than one row.

    The matrix sums every row, so a bucket sent again with a new quantity
    counts twice; this lists such buckets with their rows, distinct
    quantities, summed cases and first and last publication time.
    """
    fc = read_table(spark, tables_dir, "fcst_export")
    keys = ["sku", "dmd_group", "loc", "start_ts"]
    return (
        fc.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("qty").alias("quantities"),
            F.sum("qty").cast(schemas.CASES_SUM).alias("cases"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .where(F.col("row_count") > 1)
    )
