"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. All but the last return documents with their columns
unchanged. ``run`` writes what a stage returns to the shared work folder and
reads it again for the next one, so a restart or a lost executor costs one stage
at most.

Documents are told apart by id and text together, so null and repeated ids do
no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.common import read_corpus, stored
from ridgeline.llm.decontamination import benchmark_matches
from ridgeline.llm.exact_dedup import drop_exact_duplicates
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.simhash_dedup import near_duplicates
from ridgeline.llm.toxicity import TOXIC_SCORE, toxicity
from ridgeline.operators.joins import join_small

_KEY = "__document"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_KEY, F.struct("doc_id", F.xxhash64("text").alias("text")))


def _without(docs: DataFrame, rejected: DataFrame, key: str = _KEY) -> DataFrame:
    """The rows of ``docs`` whose key is not the first column of ``rejected``."""
    keys = stored(rejected.toDF(key).distinct(), "rejected")
    return join_small(docs, keys, [key], "left_anti").drop(key)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the score depends on the text alone."""
    scores = toxicity(docs, read_corpus(spark, tables_dir, "labels"))
    toxic = scores.where(F.col("score") >= TOXIC_SCORE).select("text_hash")
    return _without(docs.withColumn(_KEY, F.xxhash64("text")), toxic)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    found = near_duplicates(_keyed(docs), id_column=_KEY)
    return _without(_keyed(docs), found.where(F.col("doc_id") != F.col("component_id")).select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not consist of benchmark passages to a notable part."""
    found = benchmark_matches(_keyed(docs), read_corpus(spark, tables_dir, "benchmark"), id_column=_KEY)
    return _without(_keyed(docs), found.where("contaminated").select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every piece of every remaining document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
