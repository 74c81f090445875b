"""Top-k per group with ties, without gathering a whole group in one task.

A network can hold almost every SKU, so ranking it with one window partition
would put the whole group in one task.  Rows are first spread over ``spread``
sub-groups by a hash of the row key; each sub-group keeps its rows of local
rank <= k (ties kept).  Every row whose true rank is <= k survives this step,
and so do the k largest values of the group, so ranking the survivors per group
gives every true rank <= k exactly, while each window sees at most about
``k * spread`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], value_col: str, k: int,
                    rank_col: str = "rank", spread: int | None = None) -> DataFrame:
    """Rows with ``rank <= k`` where rank = 1 + number of group rows with a larger value.

    Rows with a null value are left out.  ``key_cols`` identify rows within a
    group and decide the spreading.
    """
    if spread is None:
        spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = df.where(F.col(value_col).isNotNull()).withColumn(
        "_spread", F.pmod(F.xxhash64(*key_cols), F.lit(spread))
    )
    local = Window.partitionBy(*group_cols, "_spread").orderBy(F.col(value_col).desc())
    survivors = rows.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= k).drop("_local", "_spread")
    final = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return survivors.withColumn(rank_col, F.rank().over(final).cast("int")).where(F.col(rank_col) <= k)
