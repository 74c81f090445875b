"""Connected components of a graph that may be larger than any machine.

Alternates two steps until nothing changes: every node links its larger
neighbours to the smallest node it knows, then its smaller ones.  Each step is
a grouped minimum, summed up before the shuffle, and a join; the link list
never grows and ends as one link from each node to its component's smallest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.llm.common import stage


def _pointed(links: DataFrame) -> DataFrame:
    """Each node with the smallest one it is linked to, itself included."""
    return links.groupBy("node").agg(F.min("to").alias("root")).select("node", F.least("node", "root").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every linked id that is not itself the smallest.

    ``links`` has two long columns; order, repeats and self-links do not matter.
    """
    a, b = links.columns
    now = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct(), "links")
    state = None
    while True:
        before = state
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("node").alias("id"), F.col("to").alias("component"))
        both = now.union(now.select("to", "node"))
        wide = both.join(_pointed(both), "node").where("to > node").select(F.col("to").alias("node"), F.col("root").alias("to")).distinct()
        low = _pointed(wide)
        moved = wide.join(low, "node").where("to > root").select("to", "root")
        now = stage(low.select("node", F.col("root").alias("to")).union(moved).distinct(), "links")


def with_components(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """``rows`` with ``component``: that of ``column``, or the value itself where it has no smaller one."""
    found = components.withColumnRenamed("id", "_node")
    return rows.join(found, F.col(column) == F.col("_node"), "left").drop("_node").withColumn(
        "component", F.coalesce("component", F.col(column))
    )
