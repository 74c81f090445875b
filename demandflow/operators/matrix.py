"""The demand matrix: forecast pounds per network, SKU and monthly period.

One scan of the forecast feed computes every period at once, instead of one
query per month whose results are then merged on SKU:

1. keep rows inside the horizon (the bound is on ``start_ts`` itself, so it
   is pushed into the Parquet scan) and with a non-null code;
2. sum cases per code, month and boundary flag (one sum per row; map-side
   partial aggregation folds hot codes), then spread those sums over the
   periods, the closed-bounds rule counting a row at midnight on an inner
   boundary in both neighbouring periods;
3. pair item rows with their networks (the text match runs once per item, not
   per forecast row) and join them to the per-code sums;
4. multiply by the case weight and total per network and code.

No zero fill: a cell without rows, or with only null pounds, stays null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow import schemas
from demandflow.functions import periods as P
from demandflow.operators.networks import match_labels
from demandflow.operators.pricing import priced_totals


def horizon_rows(forecast: DataFrame, start: dt.date = P.REPORT_START, months: int = P.REPORT_MONTHS,
                 bounds: str = P.CLOSED) -> DataFrame:
    """Forecast rows with a code, inside the horizon; only sku, start_ts and qty."""
    return forecast.select("sku", "start_ts", "qty").where(
        F.col("sku").isNotNull() & P.in_horizon(F.col("start_ts"), start, months, bounds)
    )


def month_case_sums(forecast: DataFrame, start: dt.date = P.REPORT_START, months: int = P.REPORT_MONTHS,
                    bounds: str = P.CLOSED) -> DataFrame:
    """Summed cases per code, month index ``p`` and boundary flag ``b`` inside the horizon.

    This is the only step that touches every forecast row, so it does one sum
    per row; ``b`` marks rows at exactly midnight on the first of the month,
    which closed bounds also count in the previous period.
    """
    rows = horizon_rows(forecast, start, months, bounds)
    ts = F.col("start_ts")
    return rows.groupBy(
        "sku", P.month_index(ts, start).alias("p"), P.at_month_start(ts).alias("b")
    ).agg(F.sum("qty").alias("qty"))


def periods_of_month(p, b, months: int = P.REPORT_MONTHS, bounds: str = P.CLOSED):
    """Periods (1..months) that a month index ``p`` with boundary flag ``b`` counts in."""
    both = F.array(p - 1, p) if bounds == P.CLOSED else F.array(p)
    return F.filter(F.when(b, both).otherwise(F.array(p)), lambda n: (n >= 1) & (n <= months))


def period_case_sums(forecast: DataFrame, start: dt.date = P.REPORT_START, months: int = P.REPORT_MONTHS,
                     bounds: str = P.CLOSED) -> DataFrame:
    """One row per code with any row in the horizon: ``q_1 .. q_<months>`` summed cases."""
    base = month_case_sums(forecast, start, months, bounds)
    p, b = F.col("p"), F.col("b")
    sums = []
    for n in range(1, months + 1):
        member = (p == n) | (b & (p == n + 1)) if bounds == P.CLOSED else (p == n)
        sums.append(F.sum(F.when(member, F.col("qty"))).alias(f"q_{n}"))
    return base.groupBy("sku").agg(*sums)


def period_case_sums_single_pass(forecast: DataFrame, start: dt.date = P.REPORT_START,
                                 months: int = P.REPORT_MONTHS, bounds: str = P.CLOSED) -> DataFrame:
    """The same result as :func:`period_case_sums` in one aggregation.

    Streams use this form: a streaming query keeps one stateful aggregation,
    keyed by code, instead of two chained ones.
    """
    rows = horizon_rows(forecast, start, months, bounds)
    ts = F.col("start_ts")
    sums = [
        F.sum(F.when(P.in_period(ts, n, start, bounds), F.col("qty"))).alias(f"q_{n}")
        for n in range(1, months + 1)
    ]
    return rows.groupBy("sku").agg(*sums)


def period_case_sums_long(forecast: DataFrame, start: dt.date = P.REPORT_START, months: int = P.REPORT_MONTHS,
                          bounds: str = P.CLOSED) -> DataFrame:
    """One row per code and period holding a row: ``sku, period, qty`` (summed cases)."""
    base = month_case_sums(forecast, start, months, bounds)
    return (
        base.select("sku", "qty", F.explode(periods_of_month(F.col("p"), F.col("b"), months, bounds)).alias("period"))
        .groupBy("sku", "period")
        .agg(F.sum("qty").alias("qty"))
    )


def described_items(items: DataFrame) -> DataFrame:
    """Items a blank search term selects: description neither null nor empty."""
    return items.where(F.col("description").isNotNull() & (F.col("description") != F.lit("")))


def network_matrix(forecast: DataFrame, items: DataFrame, networks: DataFrame,
                   start: dt.date = P.REPORT_START, months: int = P.REPORT_MONTHS,
                   bounds: str = P.CLOSED) -> DataFrame:
    """Wide matrix: ``network, sku, month_1 .. month_<months>`` (DECIMAL(38,8))."""
    sums = period_case_sums(forecast, start, months, bounds)
    matched = match_labels(items.select("sku", "description", "case_weight"), networks).select(
        "network", "sku", "case_weight"
    )
    qty_cols = [f"q_{n}" for n in range(1, months + 1)]
    return priced_totals(sums, matched, [], qty_cols, item_group_cols=["network"],
                         lbs_names=schemas.month_columns(months))


def sku_matrix(forecast: DataFrame, items: DataFrame, start: dt.date = P.REPORT_START,
               months: int = P.REPORT_MONTHS, bounds: str = P.CLOSED) -> DataFrame:
    """Wide matrix over every described item (the blank term): ``sku, month_1 ..``."""
    sums = period_case_sums(forecast, start, months, bounds)
    it = described_items(items).select("sku", "case_weight")
    qty_cols = [f"q_{n}" for n in range(1, months + 1)]
    return priced_totals(sums, it, [], qty_cols, lbs_names=schemas.month_columns(months))


def network_period_long(forecast: DataFrame, items: DataFrame, networks: DataFrame,
                        start: dt.date = P.REPORT_START, months: int = P.REPORT_MONTHS,
                        bounds: str = P.CLOSED) -> DataFrame:
    """Long matrix: ``network, sku, period, lbs`` for cells holding at least one row."""
    sums = period_case_sums_long(forecast, start, months, bounds)
    matched = match_labels(items.select("sku", "description", "case_weight"), networks).select(
        "network", "sku", "case_weight"
    )
    return priced_totals(sums, matched, ["period"], ["qty"], item_group_cols=["network"], lbs_names=["lbs"])


def single_period_totals(forecast: DataFrame, items: DataFrame, lower: dt.datetime, upper: dt.datetime) -> DataFrame:
    """Pounds per code for rows with lower <= start_ts <= upper, over described items."""
    rows = forecast.select("sku", "start_ts", "qty").where(
        F.col("sku").isNotNull()
        & (F.col("start_ts") >= P.ts_literal(lower))
        & (F.col("start_ts") <= P.ts_literal(upper))
    )
    sums = rows.groupBy("sku").agg(F.sum("qty").alias("qty"))
    it = described_items(items).select("sku", "case_weight")
    return priced_totals(sums, it, [], ["qty"], lbs_names=["lbs"])


def merge_period_totals(totals: DataFrame, months: int = P.REPORT_MONTHS) -> DataFrame:
    """``sku, month_1..``: single-period totals ``(sku, period, lbs)`` merged to one row per code.

    Each code has at most one total per period, so one grouped maximum per
    column does what a full outer merge of the monthly tables would.
    """
    return totals.groupBy("sku").agg(
        *[F.max(F.when(F.col("period") == n, F.col("lbs"))).alias(f"month_{n}") for n in range(1, months + 1)]
    )
