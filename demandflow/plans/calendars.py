"""Demand over calendars other than months, given as lists of boundary dates.

A calendar's boundaries (text ``MM/DD/YYYY``) pair into periods: bound p and
bound p+1 form period p.  Forecast rows are assigned to periods with closed
bounds, so a row at midnight on an inner bound counts in both neighbours.

No join is needed: each calendar is a short sorted list of bounds, in which a
forecast row's date is found by binary search.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions.periods import count_up_to, parse_bound
from demandflow.operators.matrix import described_items
from demandflow.operators.pricing import priced_totals
from demandflow.sources.tables import read_table

def periods_of(bounds: DataFrame) -> DataFrame:
    """``calendar, period, period_start, period_end, start_text`` from boundary rows."""
    b = bounds.select("calendar", "seq", "bound_text", parse_bound(F.col("bound_text")).alias("day"))
    nxt = b.select("calendar", (F.col("seq") - 1).alias("seq"), F.col("day").alias("period_end"))
    return b.join(nxt, ["calendar", "seq"], "inner").select(
        "calendar",
        F.col("seq").cast("int").alias("period"),
        F.col("day").alias("period_start"),
        "period_end",
        F.col("bound_text").alias("start_text"),
    )


def calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of each boundary calendar: consecutive bounds paired into start and end."""
    return periods_of(read_table(spark, tables_dir, "period_bounds"))


def periods_containing(ts: Column, periods: list[Row]) -> Column:
    """The periods of one calendar (sorted, meeting at most at their bounds) that contain ``ts``, both ends included."""
    starts = F.array(*[F.lit(p["period_start"]) for p in periods]).cast("array<timestamp_ntz>")
    last = count_up_to(starts, len(periods), ts) - 1
    whole = F.array(*[
        F.struct(*[F.lit(p[c]).alias(c) for c in ("calendar", "period", "period_start", "period_end")]) for p in periods
    ])
    # At midnight on an inner bound the period before also contains the date.
    near = F.transform(F.array(last - 1, last), lambda k: F.when(k >= 0, F.get(whole, k)))
    return F.filter(near, lambda p: p["period_end"].cast("timestamp_ntz") >= ts)


def calendar_demand(forecast: DataFrame, items: DataFrame, periods: DataFrame) -> DataFrame:
    """Pounds per calendar, period and SKU for rows inside each period (closed bounds).

    ``periods`` is a short table of rising periods: it becomes part of the plan.
    """
    keys = ["calendar", "period", "period_start", "period_end"]
    listed = periods.select(*keys).orderBy("calendar", "period_start", "period").collect()
    found = [periods_containing(F.col("start_ts"), list(own)) for _, own in groupby(listed, key=lambda p: p["calendar"])]
    if not found:
        return periods.select(*keys, F.lit("").alias("sku"), F.lit(0).cast(schemas.LBS_SUM).alias("lbs"))
    first, last = min(p["period_start"] for p in listed), max(p["period_end"] for p in listed)
    inside = F.col("start_ts").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    rows = forecast.select("sku", "start_ts", "qty").where(F.col("sku").isNotNull() & inside)
    assigned = rows.select("sku", "qty", F.explode(F.flatten(F.array(*found))).alias("p")).select("sku", "qty", "p.*")
    sums = assigned.groupBy("sku", *keys).agg(F.sum("qty").alias("qty"))
    out = priced_totals(sums, items.select("sku", "case_weight"), keys, ["qty"], lbs_names=["lbs"])
    return out.select(*keys, "sku", "lbs")


def custom_calendar_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pounds per SKU for the periods of every calendar in the boundary table."""
    bounds = read_table(spark, tables_dir, "period_bounds")
    fc = read_table(spark, tables_dir, "fcst_export")
    items = described_items(read_table(spark, tables_dir, "item_master"))
    return calendar_demand(fc, items, periods_of(bounds).drop("start_text"))
