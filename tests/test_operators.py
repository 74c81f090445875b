"""Operators checked against brute-force versions on small built rows."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from demandflow.operators.numbering import number_rows
from demandflow.operators.pricing import priced_rows
from demandflow.operators.topk import top_k_with_ties


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_numbering_equals_a_plain_window(spark, buckets):
    rng = random.Random(buckets)
    rows = [(rng.choice(["n1", "n2"]), f"{rng.randint(0, 60):04d}") for _ in range(400)]
    df = spark.createDataFrame(rows, "network string, sku string").distinct()
    got = number_rows(df, [F.col("sku").asc()], out_col="i", partition_by=["network"], buckets=buckets, start=0)
    want = df.withColumn("i", F.row_number().over(Window.partitionBy("network").orderBy("sku")) - 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_numbering_has_no_gaps_with_repeated_keys(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", "b", None, "c", "a", "a"]], "k string")
    got = number_rows(df, [F.col("k").asc_nulls_last()], buckets=4)
    pairs = sorted((r["rn"], r["k"]) for r in got.collect())
    assert [p[0] for p in pairs] == list(range(1, 8))
    assert [p[1] for p in pairs] == ["a", "a", "a", "b", "b", "c", None]


SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_pricing_splits_a_hot_code_without_jobs_of_its_own(spark):
    # Made-up rows in which one code holds most rows, as the busiest item codes do in real feeds.
    codes = ["hot"] * 20_000 + [f"k{i % 50}" for i in range(500)] + [None, "orphan"]
    forecast = spark.createDataFrame([(c, Decimal(i)) for i, c in enumerate(codes)], "sku string, qty decimal(18,4)").repartition(8)
    forecast = forecast.withColumn("start_ts", F.lit("2016-01-01").cast("timestamp_ntz"))
    items = spark.createDataFrame([("hot", Decimal(1)), ("hot", Decimal(2))] + [(f"k{i}", Decimal(3)) for i in range(50)],
                                  "sku string, case_weight decimal(12,4)")
    before = {k: spark.conf.get(k) for k in SPLIT_SMALL_PARTITIONS}
    try:
        for k, v in SPLIT_SMALL_PARTITIONS.items():
            spark.conf.set(k, v)
        spark.sparkContext.setJobGroup("pricing", "planning a pricing join")
        priced = priced_rows(forecast, items)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("pricing")
        rows = priced.collect()
        plan = priced._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "skew=true" in plan
    assert len(rows) == 2 * 20_000 + 500
    assert sum(r["lbs"] for r in rows) == sum(3 * i for i, c in enumerate(codes) if c not in (None, "orphan"))


def test_top_k_keeps_ties_like_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, f"s{i}", Decimal(rng.choice([1, 2, 3, 5, 8, 8, 13]))) for g in ("x", "y") for i in range(200)]
    rows.append(("x", "nul", None))
    df = spark.createDataFrame(rows, "g string, sku string, v decimal(10,0)")
    got = sorted((r["g"], r["sku"], r["rank"]) for r in top_k_with_ties(df, ["g"], ["sku"], "v", 3, spread=16).collect())
    want = []
    for g in ("x", "y"):
        vals = [(s, v) for gg, s, v in rows if gg == g and v is not None]
        for s, v in vals:
            rank = 1 + sum(1 for _, o in vals if o > v)
            if rank <= 3:
                want.append((g, s, rank))
    assert got == sorted(want)


def test_two_level_and_single_pass_period_sums_agree(spark, data_root):
    import os

    from demandflow.functions import periods as P
    from demandflow.operators import matrix as M
    from demandflow.sources.tables import read_table
    from tests.oracle import rows_of_spark

    fc = read_table(spark, os.path.join(data_root, "odd"), "fcst_export")
    for bounds in (P.CLOSED, P.HALF_OPEN):
        assert rows_of_spark(M.period_case_sums(fc, bounds=bounds)) == rows_of_spark(
            M.period_case_sums_single_pass(fc, bounds=bounds)
        )


def test_hot_tie_spreads_over_buckets_and_ranks_match(spark):
    from demandflow.operators.numbering import rank_rows

    # Made-up keys: a third of the rows share one key and some keys are null.
    rows = [("hot",)] * 300 + [(f"k{i:03d}",) for i in range(500)] + [(None,)] * 100
    df = spark.createDataFrame(rows, "k string")
    numbered = number_rows(df, [F.col("k").asc_nulls_last()], buckets=8)
    assert sorted(r["rn"] for r in numbered.collect()) == list(range(1, 901))
    got = sorted(((r["k"] or "~"), r["rank"]) for r in rank_rows(df, ["k"], buckets=8).collect())
    want = sorted(((r["k"] or "~"), r["rank"]) for r in df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("k").asc_nulls_last()))).collect())
    assert got == want
