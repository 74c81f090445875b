"""Planning studies: what the forecast covers, how early it can be trusted, and what moves it.

* :func:`forecast_coverage`: unbroken spans of time that an item's buckets cover;
* :func:`forecast_waterfall`: each month's forecast as it stood before the month;
* :func:`baseline_forecast`: a forecast from shipments alone, as a yardstick;
* :func:`planning_group_demand`: pounds by product group of the alternative catalog;
* :func:`weight_change_impact`: pounds at the case weight of the time against today's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions.periods import count_up_to
from demandflow.operators.dealing import deal_by_keys
from demandflow.operators.pricing import CASES_FOR_PRODUCT
from demandflow.operators.rollup import monthly_rollup
from demandflow.sources.tables import read_table

# Share by which a month moves the baseline's size and chance.
SMOOTHING = 0.1
GROUP_LEVELS = ["level_code", "segment_desc", "category_desc", "load_group"]


def covered_spans(forecast: DataFrame) -> DataFrame:
    """Unbroken spans of time that the buckets of each SKU, group and location cover.

    Every bucket opens at its start and closes at its end.  Running sums over
    these instants tell how many buckets are open after each one; a span begins
    where none was open before.
    """
    key = ["sku", "dmd_group", "loc"]
    buckets = forecast.where(F.col("start_ts").isNotNull() & (F.col("dur_min") > 0)).select(*key, "start_ts", "dur_min").distinct()
    buckets = deal_by_keys(buckets, key, forecast)  # serves all groupings and windows that follow
    end = F.col("start_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.col("dur_min"))
    turns = F.array(F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                    F.struct(end.alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))
    instants = buckets.select(*key, F.explode(turns).alias("t")).groupBy(*key, F.col("t.at").alias("at")).agg(
        F.sum("t.opened").alias("opened"), F.sum("t.closed").alias("closed")
    )
    in_time = Window.partitionBy(*key).orderBy("at")
    left_open = F.sum(F.col("opened") - F.col("closed")).over(in_time)
    # Seconds keep their fractions; plain subtraction does not depend on the session's time zone.
    seconds = (F.lead("at").over(in_time) - F.col("at")).cast("interval second").cast("decimal(18,6)").cast("double")
    steps = instants.select(*key, "at", "opened", left_open.alias("open"), seconds.alias("seconds"))
    begins = F.coalesce(F.lag("open").over(in_time), F.lit(0)) == 0
    spans = steps.withColumn("begins", begins).withColumn("span", F.count_if("begins").over(in_time))
    return spans.groupBy(*key, "span").agg(
        F.min("at").alias("span_start"), F.max("at").alias("span_end"), F.sum("opened").alias("buckets"),
        (F.coalesce(F.sum(F.when(F.col("open") > 1, F.col("seconds"))), F.lit(0.0)) / 60).alias("double_minutes"),
    ).drop("span")


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of time the export feed covers per SKU, group and location, to find gaps and time forecast twice."""
    return covered_spans(read_table(spark, tables_dir, "fcst_export"))


def forecast_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases per SKU and location as forecast two, one and no months before the month, latest, and as shipped."""
    bucket = ["sku", "dmd_group", "loc", "start_ts"]
    # One shuffle by bucket serves the three groupings that follow.
    export = read_table(spark, tables_dir, "fcst_export")
    rows = deal_by_keys(export, bucket, export).distinct()
    versions = rows.groupBy(*bucket, "published_at").agg(F.sum("qty").alias("qty"))
    month = F.trunc("start_ts", "month")

    def as_of(months_before: int) -> Column:
        known = F.col("published_at") <= F.add_months(month, -months_before).cast("timestamp_ntz")
        return F.max_by("qty", F.when(known, F.col("published_at")))

    stages = {"lag_2": as_of(2), "lag_1": as_of(1), "lag_0": as_of(0), "latest": F.max_by("qty", "published_at")}
    buckets = versions.groupBy(*bucket).agg(*[value.alias(name) for name, value in stages.items()])
    key = ["sku", "loc", "cal_year", "cal_month"]

    def monthly(rows: DataFrame, date: str, sums: dict[str, str]) -> DataFrame:
        dated = rows.groupBy("sku", "loc", F.year(date).alias("cal_year"), F.month(date).alias("cal_month"))
        return dated.agg(*[F.sum(c).cast(schemas.CASES_SUM).alias(name) for name, c in sums.items()])

    forecast = monthly(buckets, "start_ts", {name: name for name in stages})
    shipped = monthly(read_table(spark, tables_dir, "shipments"), "ship_date", {"shipped_cases": "cases"})
    return forecast.unionByName(shipped, allowMissingColumns=True).groupBy(*key).agg(
        *[F.max(c).alias(c) for c in (*stages, "shipped_cases")]
    )


def smoothed_demand(shipments: DataFrame) -> DataFrame:
    """``sku, size, chance, cases``: a forecast for items that sell in some months only.

    ``size`` is the smoothed demand of the months with demand and ``chance``
    the smoothed share of such months; their product is the forecast for each
    coming month.  An item that stops shipping fades towards 0.
    """
    month = F.year("ship_date") * 12 + F.month("ship_date")
    last = shipments.agg(F.max(month)).first()[0]
    monthly = shipments.where(F.col("sku").isNotNull()).groupBy("sku", month.alias("month")).agg(F.sum("cases").cast("double").alias("cases"))
    sold = F.when(F.col("cases") > 0, F.struct("month", "cases"))
    series = monthly.groupBy("sku").agg(F.sort_array(F.collect_list(sold)).alias("sold"))  # one entry per calendar month at most
    fade = 1 - SMOOTHING

    def advance(state: Column, sale: Column) -> Column:
        first = state["month"].isNull()
        idle = F.pow(F.lit(fade), sale["month"] - state["month"] - 1)
        size = state["size"] + SMOOTHING * (sale["cases"] - state["size"])
        chance = state["chance"] * idle * fade + SMOOTHING
        return F.struct(sale["month"].alias("month"), F.when(first, sale["cases"]).otherwise(size).alias("size"),
                        F.when(first, F.lit(1.0)).otherwise(chance).alias("chance"))

    start = F.struct(F.lit(None).cast("int").alias("month"), F.lit(0.0).alias("size"), F.lit(0.0).alias("chance"))
    state = series.select("sku", F.aggregate("sold", start, advance).alias("s"))
    chance = F.coalesce(F.col("s.chance") * F.pow(F.lit(fade), F.lit(last) - F.col("s.month")), F.lit(0.0))
    return state.select("sku", F.col("s.size").alias("size"), chance.alias("chance")).withColumn("cases", F.col("size") * F.col("chance"))


def baseline_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's coming monthly cases, forecast from its shipments alone."""
    return smoothed_demand(read_table(spark, tables_dir, "shipments"))


def groups_of(levels: list[Column]) -> Column:
    """The groups of depth 1, 2, ... that a catalog row belongs to; columns beyond a group's depth are null."""
    none = F.lit(None).cast("string")
    return F.array(*[
        F.struct(F.lit(depth).alias("depth"), *[
            (value if at < depth else none).alias(name) for at, (name, value) in enumerate(zip(GROUP_LEVELS, levels))
        ])
        for depth in range(1, len(GROUP_LEVELS) + 1)
    ])


def planning_group_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pounds and SKUs of every product group of the alternative catalog, from planning level to load group.

    An item counts once in each group that holds it, whatever number of catalog
    rows put it there; items without catalog rows form groups of their own.
    """
    catalog = read_table(spark, tables_dir, "item_catalog").where(F.col("item").isNotNull())
    placed = catalog.select(F.col("item").alias("sku"), F.explode(groups_of([F.upper(F.trim(c)) for c in GROUP_LEVELS])).alias("group"))
    groups = placed.groupBy("sku").agg(F.collect_set("group").alias("groups"))
    pounds = monthly_rollup(read_table(spark, tables_dir, "fcst_export"), read_table(spark, tables_dir, "item_master"))
    nowhere = groups_of([F.lit(None).cast("string")] * len(GROUP_LEVELS))
    counted = pounds.join(groups, "sku", "left").withColumn("group", F.explode(F.coalesce("groups", nowhere)))
    return counted.select("group.*", "cal_year", "cal_month", "lbs").groupBy("depth", *GROUP_LEVELS, "cal_year", "cal_month").agg(
        F.sum("lbs").cast(schemas.LBS_SUM).alias("lbs"), F.count("*").alias("skus")
    )


def repriced_demand(forecast: DataFrame, extracts: DataFrame) -> DataFrame:
    """Pounds per SKU and month at the weights valid when each bucket started, and at those of the last sync.

    The times of the syncs, one each, become part of the plan.
    """
    times = [r[0] for r in extracts.select("synced_at").where(F.col("synced_at").isNotNull()).distinct().orderBy("synced_at").collect()]
    syncs = F.array(*[F.lit(t.isoformat(sep=" ")) for t in times]).cast("array<timestamp_ntz>")
    valid = F.greatest(count_up_to(syncs, len(times), F.col("start_ts")), F.lit(1)) - 1
    month = ["sku", "cal_year", "cal_month"]
    sums = forecast.where(F.col("sku").isNotNull() & F.col("start_ts").isNotNull()).groupBy(
        "sku", F.year("start_ts").alias("cal_year"), F.month("start_ts").alias("cal_month"), F.get(syncs, valid).alias("valid")
    ).agg(F.sum("qty").cast(CASES_FOR_PRODUCT).alias("qty"))
    pricings = F.array(F.struct(F.lit("then").alias("at"), F.col("valid").alias("synced_at")),
                       F.struct(F.lit("now").alias("at"), F.get(syncs, F.lit(len(times) - 1)).alias("synced_at")))
    priced = sums.select(*month, "qty", F.explode(pricings).alias("p")).select(*month, "qty", "p.*").join(
        extracts.select("sku", "synced_at", "case_weight"), ["sku", "synced_at"]
    )
    pounds = F.col("qty") * F.col("case_weight")
    totals = priced.groupBy(*month).agg(*[
        F.sum(F.when(F.col("at") == at, pounds)).cast(schemas.LBS_SUM).alias(f"lbs_{at}") for at in ("then", "now")
    ])
    known = [F.coalesce(c, F.lit(0)).cast("decimal(37,8)") for c in ("lbs_now", "lbs_then")]
    return totals.withColumn("change", (known[0] - known[1]).cast(schemas.LBS_SUM))


def weight_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed case weights do to past months: pounds at the weights of the time against today's."""
    return repriced_demand(read_table(spark, tables_dir, "fcst_export"), read_table(spark, tables_dir, "item_extracts"))
