"""The shared work area comes from the session's checkpoint setting."""

import os

from demandflow.session import materialize, new_run_dir, path_exists, work_root


def test_run_folders_are_fresh_and_under_the_checkpoint_dir(spark):
    root = work_root(spark)
    configured = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert root == configured
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/demandflow/job/")


def test_materialize_round_trip(spark):
    path = os.path.join(new_run_dir(spark, "materialize"), "rows")
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, v string")
    assert not path_exists(spark, path)
    back = materialize(df, path)
    assert path_exists(spark, path) and sorted(map(tuple, back.collect()), key=repr) == [(1, "a"), (2, None)]
