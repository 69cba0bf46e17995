"""Near duplicates of embedding vectors: int8 tile products with error bounds, then exact cosines.

Vectors of equal label are cut into tiles, and every two tiles of a label meet
in one task. There the product of the quantised vectors, plus a bound on what
quantising can have changed, rules out most pairs. Only the others are computed
in double precision, so no link is lost and none is made up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import Forest, finite_vector, in_groups, in_tiles, read_corpus, stored
from marketlake.llm.components import components

TILE_ROWS = 2000
#: Rows of a tile whose products are held at a time.
BLOCK_ROWS = 250
#: Room for rounding in double precision.
ROUNDING = 1e-9


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the exact length of each one's error."""
    scale = np.abs(unit).max(1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of left, row of right) with a cosine of at least ``threshold``, a block of rows at a time.

    With x = x' + e and y = y' + f, the product x.y differs from x'.y' by at
    most |e||y'| + |x||f|, and |y'| <= 1 + |f|. Int8 products are summed in
    floating point, which is exact for whole numbers of this size.
    """
    (codes_a, scale_a, error_a), (codes_b, scale_b, error_b) = (
        quantised(x / np.linalg.norm(x, axis=1)[:, None]) for x in (left, right)
    )
    kind = np.float32 if left.shape[1] * 127**2 < 2**24 else np.float64
    codes_b = codes_b.astype(kind).T
    length_a, length_b = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    for start in range(0, len(left), BLOCK_ROWS):
        rows = slice(start, start + BLOCK_ROWS)
        product = (codes_a[rows].astype(kind) @ codes_b) * scale_a[rows, None] * scale_b
        bound = error_a[rows, None] * (1 + error_b) + error_b + ROUNDING
        a, b = np.nonzero(product + bound >= threshold)
        a += start
        keep = np.empty(len(a), bool)
        for at in range(0, len(a), 100_000):
            part = slice(at, at + 100_000)
            dot = np.einsum("ij,ij->i", left[a[part]], right[b[part]])
            keep[part] = dot / (length_a[a[part]] * length_b[b[part]]) >= threshold
        yield a[keep], b[keep]


def _compare(frame: pd.DataFrame, threshold: float) -> Iterator[pd.DataFrame]:
    """Each linked vector of a tile pair: its number of links here, and the root of its group here."""
    tiles = frame["tile"].to_numpy()
    vectors = np.stack(frame["vector"].to_numpy()).astype(np.float64)
    first, last = map(int, frame["pair"].iloc[0].split("-")[-2:])
    left, right = np.flatnonzero(tiles == first), np.flatnonzero(tiles == last)
    if not len(left) or not len(right):
        return
    links, forest = np.zeros(len(frame), np.int64), Forest(len(frame))
    for a, b in linked_pairs(vectors[left], vectors[right], threshold):
        a, b = left[a], right[b]
        if first == last:
            a, b = a[a < b], b[a < b]
        links += np.bincount(a, minlength=len(frame)) + np.bincount(b, minlength=len(frame))
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            if forest.up[i] != forest.up[j]:
                forest.join(i, j)
    linked = np.flatnonzero(links)
    if len(linked):
        ids = frame["vec_id"].to_numpy()
        yield pd.DataFrame({"vec_id": ids[linked], "n_links": links[linked], "root": ids[[forest.root(int(i)) for i in linked]]})


def near_vectors(vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns a row for each id: ``vec_id``, ``n_links``, ``component_id`` (the
    smallest id reachable) and ``kept`` (that id is its own). Linked with
    nothing are vectors without id or label, null or zero vectors, those with a
    null or non-finite component, and pairs of different length. Of rows that
    repeat an id, the one with the largest vector counts. Other columns are
    ignored; an empty input gives an empty result.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.struct(F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label")).alias("row"))
    rows = stored(rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"), "vector-dedup")
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    usable = usable.withColumn("group", F.concat_ws("-", F.col("label").cast("string"), F.size("vector").cast("string")))
    sizes = usable.groupBy("group").agg(F.count("*").alias("size"))
    tiled = in_tiles(usable.join(sizes, "group"), "group", "size", "vec_id", TILE_ROWS).select("vec_id", "vector", "tile", "pair")
    found = stored(
        in_groups(tiled, "pair", lambda frame: _compare(frame, threshold), f"vec_id {id_type}, n_links long, root {id_type}"), "vector-dedup"
    )
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return rows.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.cast(id_type).alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``embeddings``, at a cosine of 0.93."""
    return near_vectors(read_corpus(spark, folder, "embeddings"), threshold=0.93)
