"""Planning views built on the demand matrix's rules (closed monthly bounds,
exact code join, pounds = cases x case weight).

* :func:`late_forecast_impact`: how much of each report cell arrived after
  its bucket had started, i.e. how much a report run early would have missed;
* :func:`sku_month_over_month`: each SKU's pounds against its previous month,
  to flag forecast jumps before a report goes out;
* :func:`demand_by_location`: pounds per network, distribution centre and
  month, for site-level planning;
* :func:`forecast_accuracy`: each feed against shipped cases;
* :func:`time_phased_demand`: buckets shared out over the months they cover.

Like the matrix, each sums cases per code (and extra key) before the item
join, so hot codes never reach a join or a final aggregate as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions import periods as P
from demandflow.operators import matrix as M
from demandflow.operators.dealing import deal_by_keys
from demandflow.operators.networks import match_labels
from demandflow.operators.pricing import priced_totals
from demandflow.sources.tables import read_table


def _period_sums_by(forecast: DataFrame, extra: list[str], aggs: dict) -> DataFrame:
    """Per code, extra keys and closed monthly period: the given sums of horizon rows."""
    rows = forecast.where(F.col("sku").isNotNull() & P.in_horizon(F.col("start_ts")))
    ts = F.col("start_ts")
    base = rows.groupBy("sku", *extra, P.month_index(ts).alias("p"), P.at_month_start(ts).alias("b")).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    periods = M.periods_of_month(F.col("p"), F.col("b"))
    # One shuffle by code serves the sums per period, the item join and the totals after it.
    spread = deal_by_keys(base, ["sku"], forecast).select("sku", *extra, *aggs, F.explode(periods).alias("period"))
    return spread.groupBy("sku", *extra, "period").agg(*[F.sum(c).alias(c) for c in aggs])


def _matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = read_table(spark, tables_dir, "item_master")
    networks = read_table(spark, tables_dir, "networks")
    return match_labels(items.select("sku", "description", "case_weight"), networks).select(
        "network", "sku", "case_weight"
    )


def late_forecast_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network and period: all pounds, pounds published after the bucket start, and their share."""
    fc = read_table(spark, tables_dir, "fcst_export")
    late = F.col("published_at") > F.col("start_ts")
    sums = _period_sums_by(fc, [], {
        "qty": F.sum("qty"),
        "late_qty": F.sum(F.when(late, F.col("qty"))),
        "late_n": F.sum(F.when(late, F.lit(1)).otherwise(F.lit(0))),
    })
    it = _matched(spark, tables_dir).where(F.col("sku").isNotNull())
    joined = sums.join(it, "sku")
    lbs = F.col("qty").cast("decimal(25,4)") * F.col("case_weight")
    late_lbs = F.col("late_qty").cast("decimal(25,4)") * F.col("case_weight")
    out = joined.groupBy("network", F.col("period").cast("int").alias("period")).agg(
        F.sum(lbs).cast(schemas.LBS_SUM).alias("lbs"),
        F.sum(late_lbs).cast(schemas.LBS_SUM).alias("late_lbs"),
        F.sum("late_n").cast("bigint").alias("late_rows"),
    )
    late_part = F.when(F.col("late_rows") == 0, F.lit(0.0)).otherwise(F.col("late_lbs").cast("double"))
    share = F.when(F.col("lbs") != 0, late_part / F.col("lbs").cast("double"))
    return out.select("network", "period", "lbs", "late_lbs", "late_rows", share.alias("late_share"))


def sku_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per described SKU and period: pounds, the previous period's pounds and the change.

    A period without rows counts as zero pounds, so a SKU that starts or stops
    shows its full jump; periods in which neither month has rows are left out.
    The first period has no previous one.
    """
    fc = read_table(spark, tables_dir, "fcst_export")
    items = M.described_items(read_table(spark, tables_dir, "item_master")).select("sku", "case_weight")
    long = priced_totals(M.period_case_sums_long(fc), items, ["period"], ["qty"], lbs_names=["lbs"])
    # Each total counts in its own period and as the previous one of the next.
    own = F.struct(F.col("period").alias("period"), F.lit(True).alias("own"))
    following = F.struct((F.col("period") + 1).alias("period"), F.lit(False).alias("own"))
    both = long.select("sku", "lbs", F.explode(F.array(own, following)).alias("at")).where(F.col("at.period") <= P.REPORT_MONTHS)
    is_own = F.col("at.own")

    def total(when: Column) -> Column:
        return F.when(F.count_if(when) == 0, F.lit(0)).otherwise(F.max(F.when(when, F.col("lbs")))).cast(schemas.LBS_SUM)

    joined = both.groupBy("sku", F.col("at.period").alias("period")).agg(
        total(is_own).alias("lbs"), total(~is_own).alias("prev_lbs")
    ).withColumn("prev_lbs", F.when(F.col("period") > 1, F.col("prev_lbs")))
    # DECIMAL(37,8) operands keep the difference at scale 8 (DECIMAL(38,8)).
    change = (F.col("lbs").cast("decimal(37,8)") - F.col("prev_lbs").cast("decimal(37,8)")).cast(schemas.LBS_SUM)
    return joined.select("sku", F.col("period").cast("int").alias("period"), "lbs", "prev_lbs", change.alias("change"))


def demand_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pounds per network, distribution centre (loc) and period holding rows."""
    fc = read_table(spark, tables_dir, "fcst_export")
    sums = _period_sums_by(fc, ["loc"], {"qty": F.sum("qty")})
    out = priced_totals(sums, _matched(spark, tables_dir), ["loc", "period"], ["qty"], item_group_cols=["network"],
                        lbs_names=["lbs"])
    return out.select("network", "loc", F.col("period").cast("int").alias("period"), "sku", "lbs")


def network_month_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per network and period: its pounds, company-wide pounds and its share of them.

    Company-wide pounds are all priced forecast rows of the period, with no
    description filter, so the share shows how much of total demand a
    product group carries.
    """
    fc = read_table(spark, tables_dir, "fcst_export")
    sums = M.period_case_sums_long(fc)
    per_network = priced_totals(sums, _matched(spark, tables_dir), ["period"], ["qty"], item_group_cols=["network"],
                                lbs_names=["lbs"]).groupBy("network", "period").agg(
        F.sum("lbs").cast(schemas.LBS_SUM).alias("lbs"))
    items = read_table(spark, tables_dir, "item_master").select("sku", "case_weight")
    company = priced_totals(sums, items, ["period"], ["qty"], lbs_names=["lbs"]).groupBy("period").agg(
        F.sum("lbs").cast(schemas.LBS_SUM).alias("company_lbs"))
    joined = per_network.join(company, "period", "left")
    share = F.when(F.col("company_lbs") != 0, F.col("lbs").cast("double") / F.col("company_lbs").cast("double"))
    return joined.select("network", F.col("period").cast("int").alias("period"), "lbs", "company_lbs",
                         share.alias("share"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast against shipped cases per feed, SKU, location and month, with bias and absolute error.

    Each table is summed to that grain first; the sums then meet in one more
    grouping, which matches null keys and keeps keys that only one side has.
    """
    none = F.lit(None).cast(schemas.CASES_SUM)

    def monthly(table: str, date: str, cases: str) -> DataFrame:
        rows = read_table(spark, tables_dir, table)
        keys = ["sku", "loc", F.year(date).alias("cal_year"), F.month(date).alias("cal_month")]
        return rows.groupBy(*keys).agg(F.sum(cases).cast(schemas.CASES_SUM).alias("total"))

    keys = ["feed", "sku", "loc", "cal_year", "cal_month"]
    feeds = ["fcst_export", "fcst_import"]
    shipped = monthly("shipments", "ship_date", "cases").withColumn("feed", F.explode(F.array(*map(F.lit, feeds))))
    both = shipped.select(*keys, none.alias("forecast_cases"), F.col("total").alias("shipped_cases"))
    for feed in feeds:
        forecast = monthly(feed, "start_ts", "qty").withColumn("feed", F.lit(feed))
        both = both.union(forecast.select(*keys, "total", none))
    zero = F.lit(0).cast(schemas.CASES_SUM)
    return (
        both.groupBy(*keys)
        .agg(F.max("forecast_cases").alias("forecast_cases"), F.max("shipped_cases").alias("shipped_cases"))
        .withColumn("bias", (F.coalesce("forecast_cases", zero) - F.coalesce("shipped_cases", zero)).cast("decimal(29,4)"))
        .withColumn("abs_error", F.abs("bias"))
    )


def spread_over_months(forecast: DataFrame) -> DataFrame:
    """Cases per SKU and calendar month, each bucket shared out by the time it spends in a month.

    A bucket without a positive duration falls wholly in the month of its
    start; one without a start falls in a null month.  Equal buckets are summed
    before they are spread, so hot codes stay small.
    """
    start, day = F.col("start_ts"), 86_400_000_000
    # Microseconds since the start's month began; whole numbers keep midnight exact.
    clock = F.hour(start) * 3600 + F.minute(start) * 60
    offset = ((F.dayofmonth(start) - 1).cast("long") * day + clock.cast("long") * 1_000_000
              + (F.extract(F.lit("SECOND"), start) * 1_000_000).cast("long"))
    lasting = F.when(F.col("dur_min") > 0, F.col("dur_min").cast("long") * 60_000_000)
    buckets = forecast.where(F.col("sku").isNotNull()).groupBy("sku", "start_ts", "dur_min").agg(F.sum("qty").alias("qty"))
    timed = buckets.select(
        "sku", "qty", F.trunc(start, "month").alias("first"), offset.alias("begin"), lasting.alias("lasting"),
        (offset + lasting).alias("end"),
    )
    last_day = F.date_add("first", F.floor((F.col("end") - 1) / day).cast("int"))
    months = F.sequence("first", F.trunc(last_day, "month"), F.expr("interval 1 month"))
    spread = timed.withColumn("month", F.explode(F.coalesce(months, F.array("first"))))
    opens = F.datediff("month", "first").cast("long") * day
    closes = F.datediff(F.add_months("month", 1), "first").cast("long") * day
    share = F.coalesce((F.least("end", closes) - F.greatest("begin", opens)) / F.col("lasting"), F.lit(1.0))
    return spread.groupBy("sku", F.year("month").alias("cal_year"), F.month("month").alias("cal_month")).agg(
        F.sum(F.col("qty").cast("double") * share).alias("cases")
    )


def time_phased_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases and pounds per SKU, with buckets that cross a month end counted in both months."""
    cases = spread_over_months(read_table(spark, tables_dir, "fcst_export"))
    weights = read_table(spark, tables_dir, "item_master").groupBy("sku").agg(
        F.count("*").alias("rows"), F.sum("case_weight").cast("double").alias("weight")
    )
    return cases.join(weights, "sku").select(
        "sku", "cal_year", "cal_month", (F.col("cases") * F.col("rows")).alias("cases"), (F.col("cases") * F.col("weight")).alias("lbs")
    )
