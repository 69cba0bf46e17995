"""Centroid clustering by column blocks: exact whole numbers, whatever the partitioning.

Vectors are cut into blocks of columns. In each round tasks measure their block
against the same columns of the centroids, blocks are added up by vector, and the
nearest centroid goes back to the blocks, which average their own columns. So wide
vectors spread over tasks, and the vectors themselves are shuffled only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import finite_vector, read_corpus, stored

#: Columns of a block, and vectors that travel together.
COLUMNS, CHUNK_ROWS = 32, 4096
#: Pieces (one block of one chunk) that a task handles.
TASK_PIECES = 64
#: Vectors from this squared length on have distances that double precision can't hold exactly.
MOST_SQUARED = float(2**50)


def _packed(rows: DataFrame) -> DataFrame:
    """``chunk``, ``ids`` (as text) and ``blocks``: up to ``CHUNK_ROWS`` vectors of a partition in a row."""

    def pack(held: list[pd.DataFrame], number: int) -> pd.DataFrame:
        frame = pd.concat(held)
        whole = np.stack(frame["vector"].to_numpy()).astype("<i4")
        blocks = [np.ascontiguousarray(whole[:, at : at + COLUMNS]).tobytes() for at in range(0, whole.shape[1], COLUMNS)]
        return pd.DataFrame({"chunk": [(TaskContext.get().partitionId() << 32) + number], "ids": [frame["id"].tolist()], "blocks": [blocks]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = [], 0, 0
        for frame in frames:
            if len(frame):
                held.append(frame)
                size += len(frame)
            if size >= CHUNK_ROWS:
                yield pack(held, number)
                held, size, number = [], 0, number + 1
        if held:
            yield pack(held, number)

    return rows.mapInPandas(run, "chunk long, ids array<string>, blocks array<binary>")


def block_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid over these columns; exact for whole numbers below 2**53."""
    return (block**2).sum(1)[:, None] - 2 * (block @ centroids.T) + (centroids**2).sum(1)


def _totals(pieces: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``chunk`` and ``total``, the distances of each of its vectors to all centroids: blocks are added up."""
    slices = [centroids[:, at : at + COLUMNS] for at in range(0, centroids.shape[1], COLUMNS)]

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (frame for frame in frames if len(frame)):
            parts = [block_distances(_values(values, slices[block]), slices[block]) for block, values in zip(frame["block"], frame["values"], strict=True)]
            yield pd.DataFrame({"chunk": frame["chunk"], "part": [list(x.astype(np.int64)) for x in parts]})

    parts = pieces.mapInPandas(measure, "chunk long, part array<array<long>>").groupBy("chunk").agg(F.collect_list("part").alias("parts"))  # one part a block
    added = F.aggregate(F.slice("parts", 2, F.size("parts")), F.col("parts")[0], lambda total, part: F.zip_with(total, part, lambda x, y: F.zip_with(x, y, add)))
    return parts.select("chunk", added.alias("total"))


def _nearest(distances: Column) -> Column:
    """The nearest centroid; of equally near ones, the first."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _values(values: bytes, centroids: np.ndarray) -> np.ndarray:
    return np.frombuffer(values, "<i4").reshape(-1, centroids.shape[1]).astype(float)


def _averaged(pieces: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """New centroids: each block averages its own columns over the vectors nearest to each."""
    size, slices = len(centroids), [centroids[:, at : at + COLUMNS] for at in range(0, centroids.shape[1], COLUMNS)]

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, values, nearest in zip(frame["block"], frame["values"], frame["nearest"], strict=True):
                member = (np.asarray(nearest)[:, None] == np.arange(size)).astype(float)
                total[block] = total.get(block, 0) + np.c_[member.sum(0), member.T @ _values(values, slices[block])].astype(np.int64)
        if total:
            yield pd.DataFrame({"block": list(total), "sums": [x.ravel() for x in total.values()]})

    blocks = F.explode(F.sequence(F.lit(0), F.lit(len(slices) - 1)))
    nearest = _totals(pieces, centroids).select("chunk", F.transform("total", _nearest).alias("nearest"), blocks.alias("block"))
    found = pieces.join(nearest, ["chunk", "block"]).select("block", "values", "nearest").mapInPandas(sums, "block int, sums array<long>")
    found = found.select("block", F.posexplode("sums")).groupBy("block", "pos").agg(F.sum("col").alias("sum")).toPandas()  # as many numbers as the centroids have
    new = [x["sum"].to_numpy().reshape(size, -1) for _, x in found.sort_values(["block", "pos"]).groupby("block")]
    count, new = new[0][:, :1], np.hstack([x[:, 1:] for x in new])
    return np.where(count > 0, new // np.maximum(count, 1), centroids).astype(float)


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 1024, seed: str = "0", id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Cluster vectors around ``clusters`` centroids in ``rounds`` rounds of Lloyd's method.

    Components become whole numbers, ``floor(scale * x)``, so that results are
    exact. The centroids start as the vectors whose id has the smallest SHA-256
    with ``seed``. Of equally near centroids the first counts. A centroid without
    vectors stays where it is.

    Returns for each vector ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and
    over all) and ``centroid_sha256``. Left out are null vectors, those of other
    lengths than ``dimensions`` or with a null or non-finite component, and those
    too long for exact distances (``MOST_SQUARED``). Repeated rows count each
    time, null ids pass through, and other columns are ignored. With fewer vectors
    than ``clusters``, each is a centroid; an empty input gives an empty result.
    """
    spark, id_type = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where((F.size(vector_col) == dimensions) & finite_vector(F.col(vector_col))).select(F.col(id_col).cast("string").alias("id"), whole.alias("vector"))
    usable = usable.where(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < MOST_SQUARED)
    first = usable.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256).asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row["vector"] for row in first])

    packed = stored(_packed(usable), "centroids")
    parts = max(spark.sparkContext.defaultParallelism, packed.count() * -(-dimensions // COLUMNS) // TASK_PIECES)
    # Shuffled once and kept on the executors' disks; what is lost with one is read again from the stored table.
    pieces = packed.select("chunk", F.posexplode("blocks").alias("block", "values")).repartition(parts, "chunk", "block").persist(StorageLevel.DISK_ONLY)
    for _ in range(rounds):
        before, centroids = centroids, _averaged(pieces, centroids)
        if (before == centroids).all():  # further rounds would change nothing
            break
    found = packed.select("chunk", "ids").join(_totals(pieces, centroids), "chunk").select(F.inline(F.arrays_zip("ids", "total")).alias("id", "total"))
    found = stored(found.select("id", _nearest(F.col("total")).alias("cluster"), F.array_min("total").alias("distance")), "centroids")
    pieces.unpersist()
    sums = {r["cluster"]: r["distance"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}  # one row a cluster
    digests = [hashlib.sha256(",".join(str(int(x)) for x in row).encode()).hexdigest() for row in centroids]
    about = spark.createDataFrame([(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").cast(id_type).alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all ``embeddings`` of 64 components around 8 centroids."""
    return cluster_vectors(read_corpus(spark, folder, "embeddings"), clusters=8, rounds=10, dimensions=64, seed="3")
