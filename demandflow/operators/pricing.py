"""Forecast rows priced in pounds: the forecast-to-item join and case weights.

Forecast lines join the item master on exactly equal item code (no trimming or
case folding).  Unmatched and null codes drop out; an item code listed twice
multiplies its forecast rows.  Pounds are cases times the item's net case
weight, null when either factor is null.

Because pounds are linear in cases, a job that only needs totals sums cases
to its output grain first and multiplies by the weight after the join
(:func:`priced_totals`).  That is exact in decimal arithmetic and removes the
hot-key skew before any shuffle, since the map-side partial aggregate folds a
hot code's rows into one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandflow import schemas

# Sums of cases are narrowed to this type before multiplying by a case weight
# so that the product keeps 8 decimal places: DECIMAL(25,4) x DECIMAL(12,4)
# is DECIMAL(38,8).  It holds totals below 10^21 cases.
CASES_FOR_PRODUCT = "decimal(25,4)"


def case_weight_lbs(qty: Column, weight: Column) -> Column:
    """Pounds of a forecast quantity: cases times net pounds per case."""
    return qty * weight


def priced_rows(forecast: DataFrame, items: DataFrame) -> DataFrame:
    """One row per forecast row and matching item row: sku, start_ts, qty, case_weight, lbs.

    Used where every priced row is part of the result.  Spark broadcasts the
    items when they are small; else its adaptive skew join splits the rows of a
    hot code over several tasks.
    """
    fc = forecast.select("sku", "start_ts", "qty").where(F.col("sku").isNotNull())
    it = items.select("sku", "case_weight").where(F.col("sku").isNotNull())
    return fc.join(it, "sku").select(
        "sku", "start_ts", "qty", "case_weight",
        case_weight_lbs(F.col("qty"), F.col("case_weight")).cast(schemas.LBS_ROW).alias("lbs"),
    )


def priced_totals(
    forecast_sums: DataFrame,
    items: DataFrame,
    group_cols: Sequence[str],
    qty_cols: Sequence[str],
    item_group_cols: Sequence[str] = (),
    lbs_names: Sequence[str] | None = None,
    cases_names: Sequence[str] | None = None,
) -> DataFrame:
    """Join pre-summed forecast cases to items and total them per output group.

    ``forecast_sums`` holds one row per ``sku`` and forecast grain with summed
    cases in ``qty_cols``.  Each item row of the code multiplies its weight
    into the sums; the result is grouped by ``item_group_cols`` (such as the
    network), ``sku`` and ``group_cols``.  For each qty column the result has
    the summed pounds (``lbs_names``) and, when asked, the summed cases over
    all matching item rows (``cases_names``), each null when no non-null term
    exists, exactly like summing the priced rows themselves.
    """
    lbs_names = list(lbs_names or [f"{c}_lbs" for c in qty_cols])
    it = items.where(F.col("sku").isNotNull())
    joined = forecast_sums.join(it, "sku", "inner")
    aggs = []
    for q, name in zip(qty_cols, lbs_names):
        product = case_weight_lbs(F.col(q).cast(CASES_FOR_PRODUCT), F.col("case_weight"))
        aggs.append(F.sum(product).cast(schemas.LBS_SUM).alias(name))
    if cases_names:
        for q, name in zip(qty_cols, cases_names):
            aggs.append(F.sum(F.col(q)).cast(schemas.CASES_SUM).alias(name))
    keys = [*item_group_cols, "sku", *group_cols]
    return joined.groupBy(*keys).agg(*aggs)
