"""Hard negatives for anchors of a vector table, found by coordinate pruning.

Anchors come in blocks and all vectors in stripes, and every block meets every
stripe in one task. A task reads its stripe by falling length, in buckets. For each
anchor the score that a vector still needs limits the values that its largest
coordinates can take; those ranges are cut out of sorted coordinate lists, and only
vectors in all of them are scored. The needed score rises as better vectors are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.common import finite_vector, stored

#: Anchors that a task holds, vectors that it reads at most, and vectors of a bucket.
BLOCK_ROWS, STRIPE_ROWS, BUCKET_ROWS = 2048, 1 << 20, 4096
#: An anchor's largest coordinates, whose lists are searched.
FOCUS = 3
#: Vectors from this squared length on have products that double precision can't hold exactly.
MOST_SQUARED = float(2**50)
#: Room for rounding in the limits of coordinates.
ROUNDING = 1e-9


class Bucket:
    """Vectors of similar length, with the sorted values of each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = self.unit.argsort(0)
        self.sorted = np.take_along_axis(self.unit, self.order, 0)

    def candidates(self, anchor: np.ndarray, needed: float) -> np.ndarray:
        """Positions of all vectors whose product with ``anchor`` can reach ``needed``, and of few others.

        A product of s needs an angle of at most acos(s / (length * length)). So
        the angle between the vector and each axis lies within that of the
        anchor's own angle to the axis, which limits the coordinate.
        """
        length = np.linalg.norm(anchor)
        if needed <= 0 or not length:
            return np.arange(len(self.ids) if needed <= 0 else 0)
        cosine = needed / (length * max(self.longest, 1e-300))
        if cosine > 1 + ROUNDING:
            return np.arange(0)
        focus = np.argpartition(-np.abs(anchor), min(FOCUS, len(anchor)) - 1)[:FOCUS]
        own, room = np.arccos(np.clip(anchor[focus] / length, -1, 1)), np.arccos(min(cosine, 1))
        low, high = np.cos(np.minimum(own + room, np.pi)) - ROUNDING, np.cos(np.maximum(own - room, 0)) + ROUNDING
        spans = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, "right")) for f, a, b in zip(focus, low, high, strict=True)]
        best = int(np.argmin([end - start for start, end in spans]))
        found = self.order[slice(*spans[best]), focus[best]]
        values = self.unit[found[:, None], focus]
        return found[((values >= low) & (values <= high)).all(1)]


class Best:
    """The best-scored rows so far within a range of scores; ties go to the smaller id."""

    def __init__(self, most: int, low: float = -np.inf, high: float = np.inf) -> None:
        self.most, self.low, self.high = most, low, high
        self.ids, self.scores = np.empty(0, np.int64), np.empty(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            ids, scores = np.r_[self.ids, ids[fits]], np.r_[self.scores, scores[fits]]
            order = np.lexsort((ids, -scores))[: self.most]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.most:
                self.low = self.scores[-1]


class Anchor:
    """An anchor and what it looks for: rows of its own label, or for each positive rows of other labels."""

    def __init__(self, anchor_id: int, label: object, vector: np.ndarray, wanted: dict[int, Best], same: bool) -> None:
        self.id, self.label, self.vector, self.wanted, self.same = anchor_id, label, vector, wanted, same

    def search(self, bucket: Bucket) -> None:
        if not self.wanted:
            return
        found = bucket.candidates(self.vector, min(best.low for best in self.wanted.values()))
        own = bucket.labels[found] == self.label
        found = found[own & (bucket.ids[found] != self.id) if self.same else ~own]
        scores = bucket.vectors[found] @ self.vector
        for best in self.wanted.values():
            best.add(bucket.ids[found], scores)


def _meet(rows: DataFrame, anchors: DataFrame, same: bool, most: int, low: int, high: int) -> DataFrame:
    """The best rows of each stripe for each anchor and positive (0 where positives are what is looked for)."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = -(-anchors.count() // BLOCK_ROWS)
    stripes = max(-(-rows.count() // STRIPE_ROWS), -(-cores // max(blocks, 1)))
    shared = ["vec_id", "label", "vector", "length", "positives"]

    def place(seed: int, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(max(parts, 1))).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1)))

    seekers = anchors.select(*shared, F.lit(0).alias("part"), place(1, blocks).alias("block")).withColumn("stripe", every(stripes))
    sought = rows.select(*shared[:-1], F.lit(None).cast(anchors.schema["positives"].dataType).alias("positives"), F.lit(1).alias("part"), place(2, stripes).alias("stripe"))
    cells = seekers.unionByName(sought.withColumn("block", every(blocks))).repartition("block", "stripe")
    cells = cells.sortWithinPartitions("block", "stripe", "part", F.desc("length"))

    def start(row: tuple) -> Anchor:
        wanted = {0: Best(most)} if same else {p["id"]: Best(most, -(-low * p["score"] // 100), high * p["score"] // 100) for p in row.positives if p["score"] >= 0}
        return Anchor(row.vec_id, row.label, np.asarray(row.vector, float), wanted, same)

    def results(seeking: list[Anchor]) -> Iterator[pd.DataFrame]:
        found = [(anchor.id, positive, best) for anchor in seeking for positive, best in anchor.wanted.items() if len(best.ids)]
        if found:
            sizes, (anchors, positives, best) = [len(x[2].ids) for x in found], zip(*found, strict=True)
            ids, scores = np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best]).astype(np.int64)
            yield pd.DataFrame({"anchor_id": np.repeat(anchors, sizes), "positive_id": np.repeat(positives, sizes), "found_id": ids, "score": scores})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, seeking, held, size = None, [], [], 0

        def scan() -> None:
            if held and seeking:
                frame = pd.concat(held)
                bucket = Bucket(frame["vec_id"].to_numpy(), frame["label"].to_numpy(), np.stack(frame["vector"].to_numpy()).astype(float))
                for anchor in seeking:
                    anchor.search(bucket)

        for frame in frames:
            for (block, stripe, part), rows in frame.groupby(["block", "stripe", "part"]):
                if (block, stripe) != cell:
                    scan()
                    yield from results(seeking)
                    cell, seeking, held, size = (block, stripe), [], [], 0
                if part == 0:
                    seeking += map(start, rows.itertuples())
                    continue
                held.append(rows)
                size += len(rows)
                if size >= BUCKET_ROWS:
                    scan()
                    held, size = [], 0
        scan()
        yield from results(seeking)

    return cells.mapInPandas(run, "anchor_id long, positive_id long, found_id long, score long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of all stripes; Spark limits each task's part before the shuffle."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that aren't too close.

    ``anchors`` is a condition on the columns ``vec_id`` and ``label``. Components
    become whole numbers, ``floor(scale * x)``, and a score is the product of two
    vectors. An anchor's positives are the ``positives`` best other vectors of its
    label. A negative's score is ``low`` to ``high`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller id. Rows
    without id, label or vector take no part, nor do those with a null or
    non-finite component or too long for exact products (``MOST_SQUARED``); if the
    table holds vectors of several lengths, only the longest do. Of rows
    that repeat an id, the one with the largest vector counts. Other columns are
    ignored. An empty input, or one without anchors, gives an empty result.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(finite_vector(F.col(vector_col)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0))
    rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.struct(F.size(vector_col).alias("size"), whole.alias("vector"), F.col(label_col).alias("label")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    rows = stored(rows.withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)), "hard-negatives")
    rows = rows.where((F.col("size") == F.lit(rows.agg(F.max("size")).first()[0])) & (F.col("length") < MOST_SQUARED))
    chosen = rows.where(anchors)

    none = F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives")
    near = _ranked(_meet(rows, chosen.select("*", none), True, positives, low, high), positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("positives"))
    seekers = stored(chosen.join(near, "vec_id"), "hard-negatives")
    found = _ranked(_meet(rows, seekers, False, negatives, low, high), negatives)
    scores = seekers.select(F.col("vec_id").alias("anchor_id"), F.inline("positives").alias("positive_id", "positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
