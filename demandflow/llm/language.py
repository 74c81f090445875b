"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order of
frequency.  A document gets such a list too; its distance to a language is the
sum, over its n-grams, of how many places each is out of order, with a fixed
penalty for n-grams the profile lacks.  The nearest profile wins.  Profiles
are counted in Spark over every training text; they hold ``profile_size``
entries per language, so they travel with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from demandflow.llm.common import id_bucket, read_corpus, tidy

PROFILE_SIZE = 300
UNKNOWN = "und"
HOLD_OUT_FOLDS = 5
SPACE = 32
# Documents whose n-gram counts are merged at a time.
MERGE_EVERY = 256


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def count_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the text's lower-cased words, with counts.

    Words are runs of letters with a space on either side.  An n-gram is
    packed into an integer, 21 bits per character.  No letters: empty arrays.
    """
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.concatenate(([SPACE], np.where(_letters()[chars], chars, SPACE), [SPACE])).astype(np.int64)
    spaces = chars == SPACE
    chars = chars[~spaces | np.concatenate(([True], ~spaces[:-1]))]  # one space in place of several
    if len(chars) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pairs = chars[:-1] << 21 | chars[1:]
    triples = (pairs[:-1] << 21 | chars[2:])[chars[1:-1] != SPACE]
    grams = np.sort(np.concatenate((chars[chars != SPACE], pairs, triples)))
    starts = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)


@tidy
def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            parts = []
            for text in texts:
                parts.append(count_ngrams(text))
                if len(parts) == MERGE_EVERY:
                    parts = [_merged(parts)]
            grams, counts = _merged(parts)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def language_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE, text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``lang``, ``gram``, ``place`` (from 0): the top n-grams of each language, ties to the smaller code.

    Rows with a null text or language teach nothing.
    """
    texts = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = texts.mapInPandas(_count_by_language, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The cut on the row number is applied before the exchange too, so a task gets a few hundred rows per partition.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = totals.withColumn("place", place).where(F.col("place") <= profile_size)
    return top.select("lang", "gram", (F.col("place") - 1).alias("place"))


def identify(text: Column, profiles: DataFrame) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column.

    ``score`` is 1 for a text whose n-grams stand exactly where the profile
    has them and 0 for one that shares none.  Texts without letters, nulls
    and everything under empty profiles are ``und`` with score 0.  Equal
    distances go to the language first in the alphabet.
    """
    table = profiles.toPandas()  # profile_size rows per language
    langs = sorted(table["lang"].unique())
    size = int(table["place"].max()) + 1 if langs else 0
    known = np.unique(table["gram"].to_numpy(np.int64))
    places = np.full((len(known) + 1, len(langs)), -1, np.int32)
    places[np.searchsorted(known, table["gram"]), [langs.index(x) for x in table["lang"]]] = table["place"]

    def nearest(value: str | None) -> tuple[str, float]:
        grams, counts = count_ngrams(value)
        if not len(grams) or not langs:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        theirs = places[at]
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(0)
        best = int(apart.argmin())
        return langs[best], 1.0 - float(apart[best]) / (size * len(top))

    @pandas_udf("lang_pred string, score double")
    @tidy
    def identified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([nearest(x) for x in batch], columns=["lang_pred", "score"])

    return identified(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those with a known language."""
    docs = read_corpus(spark, tables_dir, "documents")
    fold = id_bucket("doc_id", HOLD_OUT_FOLDS)
    profiles = language_profiles(docs.where(fold != 0))
    found = docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                        identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
