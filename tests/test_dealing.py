"""Jobs that group and sort much in one task deal their rows by number."""

import pytest

from demandflow.operators import dealing
from demandflow.plans import insights, planning
from tests.builders import export_df, items_df, networks_df

JOBS = [planning.forecast_waterfall, insights.demand_by_location, planning.forecast_coverage]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_partitions_follow_the_number_of_rows(spark, scratch, monkeypatch, job):
    many = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 3)
    rows = [(f"S{i}", "2016-03-10 00:00:00", 1) for i in range(3 * many)]
    export_df(spark, rows).write.parquet(f"{scratch}/fcst_export.parquet")
    items_df(spark, [("S1", "Wafer", 1)]).write.parquet(f"{scratch}/item_master.parquet")
    networks_df(spark, ["Wafer"]).write.parquet(f"{scratch}/networks.parquet")
    spark.createDataFrame([], "sku string, loc string, ship_date date, cases decimal(18,4)").write.parquet(f"{scratch}/shipments.parquet")
    plan = job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert f", {many}), REPARTITION_BY_NUM" in plan
