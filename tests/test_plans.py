"""Plan shape of the matrix: one pruned forecast scan with pushed date bounds,
cases summed before the item join, and no Python in the plan."""

import os

from demandflow.operators import matrix as M
from demandflow.operators.rollup import monthly_rollup
from demandflow.sources.tables import read_table


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_matrix_plan(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    wide = M.network_matrix(read_table(spark, tables, "fcst_export"), read_table(spark, tables, "item_master"),
                            read_table(spark, tables, "networks"))
    plan = _plan(wide, capsys)
    assert plan.count("fcst_export.parquet") == 1
    assert "GreaterThanOrEqual(start_ts,2016-01-01T00:00)" in plan
    assert "LessThanOrEqual(start_ts,2018-01-01T00:00)" in plan
    assert "ReadSchema: struct<sku:string,start_ts:timestamp_ntz,qty:decimal(18,4)>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The forecast side is aggregated before the join: a partial aggregate sits under the first exchange.
    scan_section = plan.split("== Physical Plan ==")[1]
    assert scan_section.index("HashAggregate") < scan_section.index("Scan parquet")


def test_rollup_reads_three_forecast_columns(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(monthly_rollup(read_table(spark, tables, "fcst_import"), read_table(spark, tables, "item_master")), capsys)
    assert "ReadSchema: struct<sku:string,start_ts:timestamp_ntz,qty:decimal(18,4)>" in plan
    assert "EvalPython" not in plan


def test_no_job_plans_a_cross_join_or_python(spark, data_root):
    from demandflow.jobs import JOBS

    tables = os.path.join(data_root, "sf0.001")
    for name, job in JOBS.items():
        plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF"):
            assert bad not in plan, (name, bad)
