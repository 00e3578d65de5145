"""Prepare a text corpus for language-model training, from raw documents to token ids.

Each stage takes the documents that the one before it kept and returns documents again; the
last returns token ids. Every stage's result is stored and read back before the next begins,
so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import bpe, lines, mixing, near_duplicates, quality
from cardwise.sources import storage

LEAST_QUALITY = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, does not reject.

    An empty or null text is scored like any other; rows that repeat a doc_id go or stay together
    if their texts are equal. Without labels, nothing is learned and every score is a chance.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.train(docs, labels)
    return quality.score(docs, model, "_quality").where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the long lines that many of them share.

    A null text becomes an empty one. Rows that repeat a doc_id stay, each with its own text.
    """
    own = {c: f"own_{c}" for c in ("n_lines", "n_dropped") if c in docs.columns}
    cleaned = lines.without_repeated_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    cleaned = cleaned.withColumnsRenamed({new: c for c, new in own.items()}).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group.

    Texts without words are groups of their own. Of rows that repeat a doc_id one stays.
    """
    kept = near_duplicates.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed to their target weights: a row for each time a document is taken.

    A null source is a source of its own; documents without words are never taken.
    """
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with digests of the ids and of their decoded text.

    A null or empty text has no tokens; every row of the mix gives one row.
    """
    return bpe.tokenized(docs, bpe.load_vocabulary())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("source mixing", mixed_to_weights),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = storage.stash(stage(spark, docs, sf_dir), f"stage_{number}")
    return docs
