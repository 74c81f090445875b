"""Dealing rows over as many tasks as their number asks for.

Adaptive execution joins shuffle partitions by their compressed size.  Forecast
rows compress so well that such a partition can take forty times its size once
a task groups or sorts it, so jobs that do several such steps in one task deal
their rows by number instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Source rows for one task: some hundred MB in each grouping or sort.
ROWS_PER_TASK = 400_000


def deal_by_keys(df: DataFrame, keys: Sequence[str], source: DataFrame) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, in a number of partitions that grows with the rows of ``source``.

    ``source`` is a table that ``df`` has no more rows than; counting it reads little but its files' footers.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-source.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
