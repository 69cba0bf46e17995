"""Prepare a text corpus for training: filter, deduplicate, mix and encode ``documents``.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps.
``run`` writes each stage's result and hands it to the next, so a run that loses
executors repeats no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bit_filter import rows_without
from marketlake.llm.bpe_codec import encode_documents
from marketlake.llm.common import read_corpus, stored
from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.language_id import UNKNOWN, fit_languages, identify_languages
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.source_mix import mix_sources


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """All documents but those in ``dropped``; documents that surely stay don't shuffle."""
    return rows_without(docs, stored(dropped.select("doc_id").distinct(), "corpus"), "doc_id")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters."""
    model = fit_languages(docs)
    if not model.languages:  # no document has a label to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return _without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Weigh the sources: a document comes as often as the mix reads it, from never to twice."""
    times = mix_sources(docs).groupBy("doc_id").agg(F.max("times").alias("mix_times")).where("mix_times > 0")
    return docs.join(times, "doc_id").withColumn("mix_pass", F.explode(F.sequence(F.lit(1), "mix_times"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    return encode_documents(docs)


STAGES = [
    ("language identification", with_language),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("source mixing", mixed),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
