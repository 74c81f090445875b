"""Monthly rollup: cases and pounds per SKU and calendar month.

Cases are summed per code, year and month straight from the feed (map-side
partial aggregation folds the hot codes), then joined to the item rows and
multiplied by their weights.  Each item row of a code adds its own cases and
pounds, exactly as the row-level join would.  Rows with no start date form one
group per code with null month and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.operators.pricing import priced_totals


def monthly_case_sums(forecast: DataFrame) -> DataFrame:
    """Summed cases per code, calendar year and month (null date: one group)."""
    return (
        forecast.where(F.col("sku").isNotNull())
        .groupBy(
            "sku",
            F.year("start_ts").cast("int").alias("cal_year"),
            F.month("start_ts").cast("int").alias("cal_month"),
        )
        .agg(F.sum("qty").alias("qty"))
    )


def monthly_rollup(forecast: DataFrame, items: DataFrame) -> DataFrame:
    """``sku, cal_month, cal_year, cases, lbs`` over forecasts joined to items."""
    sums = monthly_case_sums(forecast)
    it = items.select("sku", "case_weight")
    out = priced_totals(sums, it, ["cal_month", "cal_year"], ["qty"], lbs_names=["lbs"], cases_names=["cases"])
    return out.select("sku", "cal_month", "cal_year", "cases", "lbs")


def network_monthly_rollup(forecast: DataFrame, matched_items: DataFrame) -> DataFrame:
    """Monthly rollup per network over items already paired with their networks."""
    sums = monthly_case_sums(forecast)
    it = matched_items.select("network", "sku", "case_weight")
    out = priced_totals(sums, it, ["cal_month", "cal_year"], ["qty"], item_group_cols=["network"],
                        lbs_names=["lbs"], cases_names=["cases"])
    return out.select("network", "sku", "cal_month", "cal_year", "cases", "lbs")
