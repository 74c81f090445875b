"""From raw documents to training tokens in five stages.

Each stage takes the documents that the one before it kept and returns
documents again; the last adds piece ids.  Stages are written as Parquet to
the shared work area and read back, so a lost executor costs one stage.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandflow.llm.common import read_corpus, rows_with_ids, stage
from demandflow.llm.language import UNKNOWN, identify, language_profiles
from demandflow.llm.mixing import mix_sources
from demandflow.llm.neardup import near_duplicates
from demandflow.llm.pieces import encode_and_decode, read_model
from demandflow.llm.quality import fit_quality, quality_score
from demandflow.session import build_session

# Below this a text's n-grams look like no known language.  Labelled documents of any length score 0.38 or more, single
# sentences in their languages 0.365 or more, and sentences in related languages up to 0.358.
LEAST_LIKENESS = 0.36
# A document goes when it is more likely bad than good.
LEAST_QUALITY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the corpus's languages; texts without letters go."""
    found = identify(F.col("text"), language_profiles(docs))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["score"] >= LEAST_LIKENESS))


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text looks like those labelled good."""
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles.

    Of rows with one id, and of rows without id but with one text, one stays.
    """
    groups = near_duplicates(docs).where("kept and doc_id is not null")
    ids = stage(groups.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("rows")), "kept_documents")
    repeated = ids.where("rows > 1").select("id")
    once = rows_with_ids(docs, "doc_id", ids.where("rows = 1").select("id"))
    return once.union(rows_with_ids(docs, "doc_id", repeated).dropDuplicates(["doc_id"])).union(
        docs.where("doc_id is null").dropDuplicates(["text"])
    )


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(docs, copy_col=None)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their piece ids; the text becomes what the ids decode to."""
    both = encode_and_decode(F.col("text"), read_model())
    return docs.withColumn("_both", both).withColumns({"pieces": F.col("_both.pieces"), "text": F.col("_both.decoded")}).drop("_both")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix),
    ("pieces", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"corpus_{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus_pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
