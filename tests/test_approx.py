"""The approximate monthly SKU count stays within 5 % of the exact count."""

import os

from pyspark.sql import functions as F

from demandflow.plans.rollup import monthly_active_skus_approx
from demandflow.sources.tables import read_table


def test_estimates_within_five_percent(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = {(r["cal_year"], r["cal_month"]): r["skus"] for r in monthly_active_skus_approx(spark, tables).collect()}
    fc = read_table(spark, tables, "fcst_export").where(F.col("start_ts").isNotNull())
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in fc.groupBy(F.year("start_ts").alias("y"), F.month("start_ts").alias("m"))
        .agg(F.countDistinct("sku").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
