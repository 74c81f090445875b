"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles.  For each of many hash functions
the smallest hash over the set is found; two sets agree in it with a
probability equal to their Jaccard similarity.

* Candidates: the minima are cut into bands, and documents that agree in a
  whole band meet.  The number of bands follows from the similarity and the
  chance of missing a pair (``MISS``).
* Estimate: only the lowest ``BITS`` bits of each minimum are kept, packed
  into a few integers.  Counting equal positions and taking off those equal by
  chance estimates the similarity without touching the texts.
* Confirmation: pairs that may be similar enough are compared on full sets.

Documents with equal sets are one class from the start.  Within a band's
bucket not all pairs are formed.  Every class is compared with a few hubs of
its bucket, which joins nearly all that belongs together; then only classes
outside the bucket's largest component are compared with the rest.  That is
done in blocks of bounded size, which return the links found and not the pairs
looked at.  So large groups of copies cost time in proportion to their size,
and no link that could connect two components is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.common import WordHashes, mix64, read_corpus, rows_with_ids, stage, tidy, words_of
from demandflow.llm.components import connected_components, with_components

ROWS_PER_BAND = 7
MISS = 1e-5
BITS = 2
HUBS = 3
# An estimate this many standard deviations too low still leads to a comparison.
DEVIATIONS = 6
CHUNK = 1024
# Shingles in a block of sets that are compared at once, and the least that a set counts as.
BLOCK = 1 << 17
LEAST_WEIGHT = 256
# Cells of the matrix that counts shared shingles.
CELLS = 1 << 21
_HASHES = WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words = _HASHES.of(words_of(text))
    if not len(words):
        return words
    width = min(width, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        shingles = mix64(shingles * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - width + k + 1])
    return np.unique(shingles)


@lru_cache(maxsize=64)
def _recent_set(text: str, width: int) -> np.ndarray:
    """As ``shingle_set``; hubs are compared many times in a row."""
    return shingle_set(text, width)


def band_count(similarity: float, rows: int = ROWS_PER_BAND, miss: float = MISS) -> int:
    """Bands needed so that a pair of this similarity meets in none with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows))


def minima(shingles: np.ndarray, hashes: int) -> np.ndarray:
    """The smallest value of each of ``hashes`` hash functions over the set."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, (hashes, 1), np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = random.integers(0, 1 << 32, (hashes, 1), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(short[at : at + CHUNK] * factors + shifts).min(1) for at in range(0, len(short), CHUNK)]
    return np.minimum.reduce(parts)


def pack_low_bits(values: np.ndarray) -> np.ndarray:
    """The low ``BITS`` bits of each value as 64-bit words, one run of words per bit."""
    planes = [(values >> np.uint32(bit)) & np.uint32(1) for bit in range(BITS)]
    padded = np.zeros((BITS, -(-len(values) // 64) * 64), np.uint8)
    padded[:, : len(values)] = planes
    return np.packbits(padded, axis=1).reshape(-1).view(np.int64)


def signature(width: int, bands: int, rows: int = ROWS_PER_BAND):
    """A function of texts: set size, a 128-bit fingerprint of the set, packed low bits, band keys."""

    def sign(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            shingles = shingle_set(text, width)
            if not len(shingles):
                out.append((0, 0, 0, None, None))
                continue
            low = minima(shingles, bands * rows)
            keys = np.arange(1, bands + 1, dtype=np.uint64)
            for column in low.reshape(bands, rows).T:
                keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column)
            prints = np.array([shingles.sum(), mix64(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).view(np.int64)
            out.append((len(shingles), int(prints[0]), int(prints[1]), pack_low_bits(low), keys.view(np.int64)))
        return pd.DataFrame(out, columns=["n", "print_a", "print_b", "bits", "bands"])

    @pandas_udf("n long, print_a long, print_b long, bits array<long>, bands array<long>")
    @tidy
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from map(sign, batches)

    return signed


def estimated_similarity(a: Column, b: Column, hashes: int) -> Column:
    """Jaccard similarity from two packed signatures, corrected for low bits that agree by chance."""
    words = -(-hashes // 64)
    differ = sum(
        F.bit_count(
            F.expr(" | ".join(f"({{a}}[{w + p * words}] ^ {{b}}[{w + p * words}])" for p in range(BITS)).format(a=a, b=b))
        )
        for w in range(words)
    )
    chance = 0.5**BITS
    return (1 - differ / hashes - chance) / (1 - chance)


def likely_similarity(similarity: float, hashes: int) -> float:
    """The lowest estimate that a pair of this similarity can reasonably get."""
    chance = 0.5**BITS
    equal = similarity + (1 - similarity) * chance
    return similarity - DEVIATIONS * math.sqrt(equal * (1 - equal) / hashes) / (1 - chance)


def share_enough(width: int, percent: int):
    """A function of two texts: whether the shared shingles are ``percent`` or more of all."""

    @pandas_udf("boolean")
    def enough(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            a, b = _recent_set(a, width), _recent_set(b, width)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common) and common > 0)
        return pd.Series(out, dtype=bool)

    return enough


def set_bytes(width: int):
    """A function of texts: the shingle set as 64-bit hashes in a row."""

    @pandas_udf("binary")
    @tidy
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shingle_set(text, width).tobytes() for text in texts], dtype=object)

    return packed


def in_open_bands(joined: DataFrame) -> DataFrame:
    """Members of the bands that hold several components; ``top`` marks those of the band's largest one."""
    parts = joined.groupBy("band", "component").agg(F.count("*").alias("size"))
    bands = parts.groupBy("band").agg(F.count("*").alias("parts"), F.max(F.struct("size", "component"))["component"].alias("largest"))
    rows = joined.join(bands.where("parts > 1").select("band", "largest"), "band")
    return rows.select("band", "id", "component", (F.col("component") == F.col("largest")).alias("top"))


def in_blocks(members: DataFrame) -> DataFrame:
    """Deal each band's members over blocks and bring every two blocks together that may hold a new link.

    A block holds about ``BLOCK`` shingles, so a task never needs a whole band.
    Blocks of the largest component meet only blocks of the others.  Rows come
    sorted by ``band``, ``i`` and ``j``, the two blocks that meet.
    """
    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    blocks = members.groupBy("band").agg(
        F.ceil(F.sum(F.when(~F.col("top"), weight)) / BLOCK).cast("int").alias("others"),
        F.coalesce(F.ceil(F.sum(F.when(F.col("top"), weight)) / BLOCK), F.lit(0)).cast("int").alias("tops"),
    ).where("others > 0")
    spread = F.xxhash64("id", F.lit("block"))
    block = F.when(F.col("top"), F.col("others") + F.pmod(spread, "tops")).otherwise(F.pmod(spread, "others")).cast("int")
    last = F.when(F.col("top"), F.col("others")).otherwise(F.col("others") + F.col("tops")) - 1
    alone = F.col("others") + F.col("tops") == 1
    dealt = members.join(blocks, "band").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    met = dealt.where((F.col("other") != F.col("block")) | alone)
    met = met.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    return met.drop("others", "tops", "block", "other", "top").repartition("band", "i", "j").sortWithinPartitions("band", "i", "j")


def _grouped(compare):
    """Apply ``compare`` to each run of rows with one ``band``, ``i`` and ``j``, holding one run at a time."""

    @tidy
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = rows[["band", "i", "j"]].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1)]
            found = [compare(rows.iloc[a:b]) for a, b in zip(cuts, cuts[1:])]
            held = rows.iloc[cuts[-1] :]
            if found:
                yield pd.concat(found)
        if held is not None:
            yield compare(held)

    return run


def likely_members(rows: pd.DataFrame, hashes: int, least: float) -> pd.DataFrame:
    """The rows whose packed signature is close enough to that of another component's row."""
    component = rows["component"].to_numpy()
    planes = np.stack(rows["bits"].to_list()).view(np.uint64).reshape(len(rows), BITS, -1)
    differ = np.zeros((len(rows), len(rows)), np.uint16)
    for word in range(planes.shape[2]):
        unequal = np.zeros(differ.shape, np.uint64)
        for plane in planes[:, :, word].T:
            unequal |= plane[:, None] ^ plane
        differ += np.bitwise_count(unequal)
    chance = 0.5**BITS
    close = differ <= hashes * (1 - chance) * (1 - least)
    return rows.loc[(close & (component[:, None] != component)).any(1), ["band", "id"]]


def linked_members(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare the full sets of different components; each row linked to others, with the smallest that links reach."""
    sets = [np.frombuffer(b, np.uint64) for b in rows["shingles"]]
    sizes, ids = np.array([len(s) for s in sets]), rows["id"].to_numpy()
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shared shingles count; they get columns 0, 1, ... and are multiplied a few at a time.
    column = (np.cumsum(times > 1) - 1)[shingle]
    shared = times[shingle] > 1
    order = np.argsort(column[shared], kind="stable")
    column, owner = column[shared][order], owner[shared][order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    wide = max(1, CELLS // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        here = slice(*np.searchsorted(column, [start, start + wide]))
        held = np.zeros((len(sets), min(wide, int(column[-1]) + 1 - start)), np.float32)
        held[owner[here], column[here] - start] = 1
        common += (held @ held.T).astype(np.int64)
    component = rows["component"].to_numpy()
    linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0) & (component[:, None] != component)
    smallest, before = ids, None
    while before is None or (smallest != before).any():
        before = smallest
        smallest = np.minimum(before, np.where(linked, before, np.iinfo(np.int64).max).min(1))
    return pd.DataFrame({"a": smallest, "b": ids})[smallest != ids]


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = ROWS_PER_BAND,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Documents are linked when shared shingles are at least ``percent`` of all
    their shingles.  Returns per row: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (true where that is
    the row's own id).  Documents without words are linked with nothing; so
    are rows with a null id, which are kept.  Rows sharing an id count as one
    document.
    """
    bands = band_count(percent / 100, rows)
    hashes = bands * rows
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(texts.select("id", signature(width, bands, rows)("text").alias("s")).select("id", "s.*"), "signatures")

    key = ["print_a", "print_b", "n"]
    classes = stage(
        signed.where("n > 0 and id is not null").groupBy(*key).agg(F.min(F.struct("id", "bits", "bands")).alias("first")).select(*key, "first.*"),
        "shingle_classes",
    )
    met = classes.select("id", F.explode("bands").alias("band"))
    hubs = [F.min("id")] + [F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(1, HUBS)]
    buckets = met.groupBy("band").agg(F.count("*").alias("members"), F.array_distinct(F.array(*hubs)).alias("hubs"))
    met = stage(met.join(buckets.where("members > 1"), "band"), "shared_bands")

    least = likely_similarity(percent / 100, hashes)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs of columns ``a`` and ``b`` whose sets are similar enough."""
        bits = classes.select("id", "bits")
        pairs = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
        likely = stage(pairs.where(estimated_similarity("bits_a", "bits_b", hashes) >= least).select("a", "b"), "likely_pairs")
        ids = stage(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "likely_ids")
        full = stage(rows_with_ids(texts, "id", ids).distinct(), "likely_texts")
        compared = likely.join(full.toDF("b", "text_b"), "b").join(full.toDF("a", "text_a"), "a")
        return stage(compared.where(share_enough(width, percent)("text_a", "text_b")).select("a", "b"), "similar_pairs")

    with_hubs = met.select(F.explode("hubs").alias("a"), F.col("id").alias("b")).where("a <> b")
    links = confirmed(with_hubs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    joined = stage(with_components(met.select("band", "id"), "id", connected_components(links)), "joined_bands")

    # Buckets that still hold several components are compared block by block.
    open_rows = in_open_bands(joined)
    sized = open_rows.join(classes.select("id", "n", "bits"), "id")
    likely = in_blocks(sized).mapInPandas(_grouped(lambda rows: likely_members(rows, hashes, least)), "band long, id long")
    likely = stage(likely.distinct(), "likely_members")
    full = rows_with_ids(texts, "id", stage(likely.select("id").distinct(), "likely_member_ids")).distinct()
    sets = stage(full.select("id", set_bytes(width)("text").alias("shingles")), "likely_sets")
    members = open_rows.join(likely, ["band", "id"]).join(classes.select("id", "n"), "id").join(sets, "id")
    links = links.union(
        stage(in_blocks(members).mapInPandas(_grouped(lambda rows: linked_members(rows, percent)), "a long, b long"), "block_links")
    )

    groups = with_components(classes.select(*key, "id"), "id", connected_components(links))
    members = signed.select("id", *key).join(groups.select(*key, "component"), key, "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    return members.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, as groups."""
    return near_duplicates(read_corpus(spark, tables_dir, "documents"), width=3, percent=85)
