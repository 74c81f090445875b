"""Landing a forecast feed as a folder partitioned by bucket year and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows in a landed file.
ROWS_PER_FILE = 5_000_000


def with_bucket_month(forecast: DataFrame) -> DataFrame:
    """The feed's columns plus ``cal_year`` and ``cal_month`` of ``start_ts`` (null stays null)."""
    return forecast.withColumn("cal_year", F.year("start_ts").cast("int")).withColumn(
        "cal_month", F.month("start_ts").cast("int")
    )


def land_forecast(forecast: DataFrame, out_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write the feed partitioned by ``cal_year``/``cal_month``, replacing the folder.

    Spark balances the months over tasks, splitting busy ones, and no file
    gets more than ``rows_per_file`` rows.  Returns the landed rows read back
    with the declared schema.
    """
    (
        with_bucket_month(forecast)
        .hint("rebalance", "cal_year", "cal_month")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("cal_year", "cal_month")
        .parquet(out_dir)
    )
    schema = T.StructType(forecast.schema.fields + [
        T.StructField("cal_year", T.IntegerType()), T.StructField("cal_month", T.IntegerType())
    ])
    return forecast.sparkSession.read.schema(schema).parquet(out_dir)
