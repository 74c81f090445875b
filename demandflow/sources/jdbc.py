"""Relational sources and targets over Spark's JDBC data source.

A SQL statement on the planning database becomes a DataFrame that Spark
reads in parallel instead of on one client: given a numeric or date column and its bounds, the
query is wrapped as a derived table and split into ``num_partitions`` range
reads, each fetched by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000
DEFAULT_BATCH_SIZE = 10_000


def jdbc_read_options(url: str, query: str | None = None, table: str | None = None,
                      partition_column: str | None = None, lower_bound=None, upper_bound=None,
                      num_partitions: int | None = None, fetch_size: int = DEFAULT_FETCH_SIZE,
                      properties: dict | None = None) -> dict[str, str]:
    """Reader options for a query or table, split into range reads when a partition column is given."""
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    opts = {"url": url, "fetchsize": str(fetch_size)}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        opts["dbtable"] = table if table is not None else f"({query}) demand_src"
        opts.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    elif query is not None:
        opts["query"] = query
    else:
        opts["dbtable"] = table
    return opts


def sql_source(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """Run ``query`` on a relational source and return its rows as a DataFrame."""
    return spark.read.format("jdbc").options(**jdbc_read_options(url, query=query, **kwargs)).load()


def jdbc_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read a whole table (or a split range read of it)."""
    return spark.read.format("jdbc").options(**jdbc_read_options(url, table=table, **kwargs)).load()


def jdbc_write_options(url: str, table: str, batch_size: int = DEFAULT_BATCH_SIZE, truncate: bool = False,
                       properties: dict | None = None) -> dict[str, str]:
    """Writer options: batched inserts; ``truncate`` keeps the table definition on overwrite."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "truncate": str(truncate).lower()}
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    return opts


def append_jdbc(rows: DataFrame, url: str, table: str, **kwargs) -> None:
    """Append rows to a table with batched inserts from every task."""
    rows.write.format("jdbc").options(**jdbc_write_options(url, table, **kwargs)).mode("append").save()


def replace_jdbc(staged_rows: DataFrame, url: str, table: str, **kwargs) -> None:
    """Replace a table's rows, keeping its definition (truncate, then insert).

    Pass rows that are already staged (written complete elsewhere), so a
    failure while inserting can be repaired by running the insert again from
    the same staged rows.
    """
    opts = jdbc_write_options(url, table, truncate=True, **kwargs)
    staged_rows.write.format("jdbc").options(**opts).mode("overwrite").save()
