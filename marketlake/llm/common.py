"""Helpers shared by the corpus jobs: stored intermediates, text rules and grouped streaming."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import work_folder
from marketlake.tables import read_table

#: Rows sent to Python at a time: texts can be very long, so batches stay small.
BATCH_ROWS = 500


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows may be large, and keep Python batches small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return read_table(spark, folder, name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and the result is computed once however often it is used.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null counts as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def finite_vector(vector: Column) -> Column:
    """Whether a vector is there, without null, NaN or infinite components."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, as UTF-8 (``bytes`` methods know ASCII only)."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def in_groups(df: DataFrame, key: str, each: Callable[[pd.DataFrame], Iterable[pd.DataFrame]], schema: str, groups: int | None = None) -> DataFrame:
    """Apply ``each`` to all rows of a key together.

    Rows are dealt and sorted by key, and groups are cut out of the stream of
    batches. Millions of small groups cost one Python call each, not one Arrow
    exchange each. Memory: one group. If keys are the numbers below ``groups``,
    each group gets a task of its own.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            keys = frame[key].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(frame)]
            if held and held[-1][key].iloc[-1] != keys[0]:
                yield from each(pd.concat(held, ignore_index=True))
                held = []
            for start, end in zip(cuts[:-2], cuts[1:-1], strict=True):
                held.append(frame.iloc[start:end])
                yield from each(pd.concat(held, ignore_index=True))
                held = []
            held.append(frame.iloc[cuts[-2] :])
        if held:
            yield from each(pd.concat(held, ignore_index=True))

    dealt = df.repartitionById(groups, key) if groups else df.repartition(key)
    return dealt.sortWithinPartitions(key).mapInPandas(run, schema)


def in_tiles(df: DataFrame, group: str, size: str, row_id: str, tile_rows: int) -> DataFrame:
    """Cut each group into tiles of about ``tile_rows`` rows and pair every two tiles.

    ``size`` holds the row count of the row's group. Each row comes once for
    each tile of its group, with ``tile`` (its own) and ``pair`` (a text key of
    the two tiles that meet). A group of any size is thus compared in blocks of
    bounded memory, and no pair of rows is ever written out.
    """
    tiles = F.ceil(F.col(size) / tile_rows).cast("int")
    own, other = F.col("tile"), F.col("other_tile")
    return (
        df.withColumn("tile", F.pmod(F.xxhash64(row_id), tiles).cast("int"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("pair", F.concat_ws("-", F.col(group).cast("string"), F.least(own, other).cast("string"), F.greatest(own, other).cast("string")))
        .drop("other_tile")
    )


class Forest:
    """Union-find over positions 0..n-1; the smallest position is the root."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = self.up[self.up[x]]
            x = self.up[x]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = sorted((self.root(a), self.root(b)))
        self.up[b] = a
        return a != b
