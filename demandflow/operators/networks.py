"""Networks: groups of items chosen by a search term on their description.

The term list is configuration (a handful of search terms), so it is read on
the driver and each term becomes a literal LIKE pattern.  Literal patterns
let Catalyst simplify ``%term%`` to a plain substring test and keep the match
inside whole-stage code generation; the item table is scanned once for all
terms.  Very long term lists are matched in chunks, so the expression size
stays bounded while every term is still applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.functions.text import DEFAULT_LABEL, matches_pattern, term_label, term_pattern

# Terms applied per pass over the items; more terms mean more passes.
TERMS_PER_PASS = 200


def network_labels(networks: DataFrame, default_label: str = DEFAULT_LABEL) -> DataFrame:
    """One row per search term: the term, its match pattern and its report label."""
    return networks.select(
        "term",
        term_pattern(F.col("term")).alias("pattern"),
        term_label(F.col("term"), default_label).alias("label"),
    )


def _term_rows(networks: DataFrame, default_label: str) -> list[tuple[str, str, str]]:
    rows = network_labels(networks, default_label).where(F.col("term").isNotNull()).collect()
    return [(r["term"], r["pattern"], r["label"]) for r in rows]


def _chunks(seq, size):
    for i in range(0, len(seq), size):
        yield seq[i : i + size]


def match_terms(items: DataFrame, networks: DataFrame, default_label: str = DEFAULT_LABEL, description_col: str = "description") -> DataFrame:
    """Item rows paired with every term they match: adds ``term`` and ``network``.

    One output row per (term, matching item row); repeated item rows stay
    repeated and an item can fall into several networks.
    """
    terms = _term_rows(networks, default_label)
    desc = F.col(description_col)
    parts = []
    for chunk in _chunks(terms, TERMS_PER_PASS):
        hits = F.array(
            *[
                F.when(matches_pattern(desc, pattern), F.struct(F.lit(term).alias("term"), F.lit(label).alias("network")))
                for term, pattern, label in chunk
            ]
        )
        parts.append(
            items.withColumn("_hit", F.explode(F.filter(hits, lambda h: h.isNotNull())))
            .select("*", "_hit.term", "_hit.network")
            .drop("_hit")
        )
    if not parts:
        return items.select("*", F.lit(None).cast("string").alias("term"), F.lit(None).cast("string").alias("network")).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def match_labels(items: DataFrame, networks: DataFrame, default_label: str = DEFAULT_LABEL, description_col: str = "description") -> DataFrame:
    """Item rows paired with every network label they fall into: adds ``network``.

    Terms that share a label (they differ only in case) form one network, so
    an item row is paired with each label at most once.
    """
    terms = _term_rows(networks, default_label)
    desc = F.col(description_col)
    by_label: dict[str, list[str]] = {}
    for _, pattern, label in terms:
        by_label.setdefault(label, [])
        if pattern not in by_label[label]:
            by_label[label].append(pattern)
    labels = sorted(by_label)
    parts = []
    for chunk in _chunks(labels, TERMS_PER_PASS):
        hits = []
        for label in chunk:
            cond = None
            for pattern in by_label[label]:
                m = matches_pattern(desc, pattern)
                cond = m if cond is None else (cond | m)
            hits.append(F.when(cond, F.lit(label)))
        parts.append(items.withColumn("network", F.explode(F.filter(F.array(*hits), lambda h: h.isNotNull()))))
    if not parts:
        return items.withColumn("network", F.lit(None).cast("string")).where(F.lit(False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
