"""Writing tagged rows to the folders of usable and quarantined ones."""

import pytest
from pyspark.sql import DataFrameWriter

from demandflow.plans.outputs import forecast_validation
from demandflow.plans.quality import tag_forecast_rows
from demandflow.session import session_setting
from demandflow.streaming.validation import forecast_validation_stream
from tests.builders import GOLDEN_FORECAST, GOLDEN_ITEMS, export_df, items_df

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("job", [forecast_validation, forecast_validation_stream], ids=lambda job: job.__name__)
def test_both_folders_are_open_at_once(spark, scratch, monkeypatch, job):
    export_df(spark, GOLDEN_FORECAST).coalesce(1).write.parquet(f"{scratch}/fcst_export.parquet")
    items_df(spark, GOLDEN_ITEMS).write.parquet(f"{scratch}/item_master.parquet")
    write, seen = DataFrameWriter.parquet, []

    def watched(writer, *args, **kwargs):
        seen.append(writer._spark.conf.get(OPEN_FILES))
        return write(writer, *args, **kwargs)

    before = spark.conf.get(OPEN_FILES)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    assert job(spark, scratch).count() == len(GOLDEN_FORECAST)
    assert seen == ["2"]
    assert spark.conf.get(OPEN_FILES) == before


def test_rows_are_tagged_without_a_sort(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        tagged = tag_forecast_rows(export_df(spark, GOLDEN_FORECAST), items_df(spark, GOLDEN_ITEMS))
        plan = tagged._jdf.queryExecution().executedPlan().toString()
        assert tagged.count() == len(GOLDEN_FORECAST)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
