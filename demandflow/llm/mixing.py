"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture's
bytes over the bytes it has.  A document is then repeated a Poisson number of
times with that mean, found by inverting the distribution at a number hashed
from a seed and the document.  Every document decides alone, so the mixture
needs no counting pass beyond one sum per source, a recomputed task repeats
its choices, and expected shares hold at any size.  The copies are shuffled
globally by a hash of document and copy number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm.common import read_corpus, stage

# Shares are the sources' natural shares to this power: below 1, small sources gain on large ones.
SMOOTHING = 0.7
# Probability left beyond the last tabulated count of a source.
TAIL = 12.0


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0,
                     source_col: str = "source", text_col: str = "text", smoothing: float = SMOOTHING) -> DataFrame:
    """``source``, ``bytes``, ``share`` (target) and ``rate`` (mean copies per document) per source.

    ``weights`` maps a source to its relative weight; sources left out get
    none.  Without weights, natural shares are smoothed.  The mixture is
    ``epochs`` times as large as the input.  Null is a source of its own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1)).alias("bytes")
    )
    sizes = stage(sizes, "mix_sources")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("bytes"), F.lit(smoothing)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double"
        )
        weighted = sizes.join(given, F.col("source").cast("string").eqNullSafe(F.col("name")), "left").select(
            "source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    whole = weighted.agg(F.sum("weight").alias("weights"), F.sum("bytes").alias("total"))
    share = F.coalesce(F.try_divide("weight", "weights"), F.lit(0.0))
    return weighted.join(F.broadcast(whole)).select(
        "source", "bytes", share.alias("share"), (share * epochs * F.col("total") / F.col("bytes")).alias("rate")
    )


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities P(X <= 0), P(X <= 1), ... as an array.

    Terms are carried as logarithms, so large rates do not underflow.
    """
    last = F.ceil(rate + TAIL * F.sqrt(rate) + TAIL).cast("int")
    start = F.struct(
        (-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps")
    )

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate / k)
        total = state["total"] + F.exp(log_p)
        return F.struct(
            log_p.alias("log_p"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps")
        )

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0))
    )


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0,
                seed: int = 11, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", copy_col: str | None = "copy") -> DataFrame:
    """``docs`` with each row repeated to reach the target weights, in random order.

    Returns the input columns, whatever their names, and an integer column
    ``copy_col`` from 1 (it replaces an input column of that name; None leaves
    it out).  Rows equal in
    id and text get equal counts.  A source without weight disappears; an
    empty table stays empty.
    """
    rates = repetition_rates(docs, weights, epochs, source_col, text_col)
    steps = stage(rates.select("source", poisson_steps(F.col("rate")).alias("steps")), "mix_steps")
    key = [F.col(f"doc.{id_col}"), F.col(f"doc.{text_col}")]
    draw = F.xxhash64(F.lit(seed), *key).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    # The staged table has one row per source, so Spark sees its size and broadcasts it while it is small.
    counted = rows.join(steps, F.col(f"doc.{source_col}").eqNullSafe(F.col("source"))).select(
        "doc", draw.alias("draw"), "steps"
    ).select("doc", F.size(F.filter("steps", lambda p: p <= F.col("draw"))).alias("copies"))
    copies = counted.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no"))
    place = F.xxhash64(F.lit(seed + 1), *key, F.col("copy_no"))
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    if copy_col is None:
        return shuffled.select("doc.*")
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != copy_col.lower()]
    return shuffled.select(*kept, F.col("copy_no").alias(copy_col))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a mixture in which small sources weigh more than they do by size."""
    return mix_sources(read_corpus(spark, tables_dir, "documents"))
