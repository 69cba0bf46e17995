"""Exact duplicates by two-pass Bloom filtering: only rows that may be repeated shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bit_filter import BitFilter
from marketlake.llm.common import lower_ascii, read_corpus, stored


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest id of a group stays.

    Returns a row for each input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Null texts equal empty ones. A null id never
    wins over another id. Rows that share an id are kept or dropped together.
    Other columns of the input are ignored; an empty input gives an empty result.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(lower_ascii(F.col(text_col)), 256)).alias("digest")), "exact-dedup"
    )
    # The first pass marks the filter cells that several rows hit, and the second tests every row against them.
    tested = BitFilter(digests, "digest", hits=2).test(digests, "digest", "repeated")
    groups = tested.where("repeated").groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups.where("group_size > 1"), "exact-dedup")
    alone = tested.where("not repeated").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = (
        tested.where("repeated").join(groups, "digest", "left")
        .select("doc_id", "digest", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
    )
    return alone.union(maybe).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_corpus(spark, folder, "documents"))
