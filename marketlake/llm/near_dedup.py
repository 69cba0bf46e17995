"""Near duplicates of documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Every text becomes its set of hashed word shingles and a sketch: for each of
   128 buckets, the leading-zero count and ten mantissa bits of the smallest
   hash. Texts with equal sets form one class from here on.
2. Bands of five registers name buckets of possibly similar classes.
3. In each bucket the sketches give a Jaccard estimate, corrected for registers
   that agree by chance. Classes with a pair above a generous margin go on.
4. These get their full sets, and pairs are confirmed exactly. Pairs that are
   connected already are skipped, so a task returns a forest and never all pairs.
5. Connected components of the forests give the groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.bit_filter import rows_among
from marketlake.llm.common import Forest, in_groups, in_tiles, read_corpus, stored, words_of
from marketlake.llm.components import components

REGISTERS, MANTISSA_BITS = 128, 10
BAND_ROWS = 5
BANDS = REGISTERS // BAND_ROWS
TILE_ROWS = 1000
#: Standard errors by which an estimate may fall short of the threshold and still be checked.
MARGIN = 6.0


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle, no words none."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(hashes) - width + 1 + k]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A register for each bucket: leading zeros and mantissa of the smallest hash, 0 if the bucket is empty."""
    shift = np.uint64(64 - (REGISTERS.bit_length() - 1))
    first = np.searchsorted(shingles, np.arange(REGISTERS, dtype=np.uint64) << shift)
    lowest = shingles[np.minimum(first, len(shingles) - 1)]
    filled = (first < len(shingles)) & (lowest >> shift == np.arange(REGISTERS, dtype=np.uint64))
    mantissa, exponent = np.frexp((lowest << np.uint64(64 - int(shift))).astype(np.float64))
    register = (64 - exponent) * 2**MANTISSA_BITS + ((mantissa - 0.5) * 2 ** (MANTISSA_BITS + 1)).astype(np.int64)
    return np.where(filled, np.clip(register, 0, 65534) + 1, 0).astype(np.uint16)


def chance_of_collision(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Chance that registers of two unrelated sets agree, for these numbers of hashes in a bucket.

    The smallest of m uniform hashes is near an exponential variable of rate m.
    Both fall into the same of the 2^10 equal cells between two powers of two.
    """
    width = 0.5 ** np.arange(1, 58)
    rate = np.asarray(one + other, float)[..., None]
    density = np.asarray(one * other, float)[..., None] * np.exp(-1.5 * rate * width) * width**2
    return density.sum(-1) / 2**MANTISSA_BITS


def similar(row: int, sketches: np.ndarray, sizes: np.ndarray, others: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of one row with others, and which could reach the threshold."""
    a, b = sketches[row], sketches[others]
    used = np.maximum(((a > 0) | (b > 0)).sum(1), 1)
    agree = ((a == b) & (a > 0)).sum(1) / used
    chance = chance_of_collision(sizes[row] / REGISTERS, sizes[others] / REGISTERS)
    estimate = (agree - chance) / (1 - chance)
    return estimate, estimate >= threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / used)


def _own_pairs(frame: pd.DataFrame, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row of a tile pair: later rows that may be similar, and their estimates.

    Each pair is taken in the first band that both share, and in no other.
    """
    sketches = np.frombuffer(b"".join(frame["sketch"]), np.uint16).reshape(len(frame), REGISTERS)
    bands = sketches[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
    sizes, tiles, band = frame["n_shingles"].to_numpy(), frame["tile"].to_numpy(), frame["band"].iloc[0]
    one_tile = tiles.min() == tiles.max() and frame["pair"].iloc[0].endswith(f"-{tiles[0]}-{tiles[0]}")
    for i in range(len(frame) - 1):
        later = np.arange(i + 1, len(frame))
        if not one_tile:
            later = later[tiles[later] != tiles[i]]
        if len(later):
            shared = ((bands[later] == bands[i]).all(2)) & (bands[i] > 0).any(1)
            later = later[shared.any(1) & (shared.argmax(1) == band)]
        if len(later):
            estimate, near = similar(i, sketches, sizes, later, threshold)
            if near.any():
                yield i, later[near], estimate[near]


def _confirmed(frame: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """The forest of links of a tile pair, confirmed on full sets."""
    frame = frame.drop_duplicates("rep", ignore_index=True)
    found = list(_own_pairs(frame, percent / 100))
    if not found:
        return
    sets = [np.frombuffer(s, np.uint64) for s in frame["shingles"]]
    rows = np.concatenate([np.full(len(j), i) for i, j, _ in found])
    others, estimates = np.concatenate([j for _, j, _ in found]), np.concatenate([e for _, _, e in found])
    forest, links = Forest(len(frame)), []
    for k in np.argsort(-estimates, kind="stable"):
        i, j = int(rows[k]), int(others[k])
        if forest.root(i) == forest.root(j):
            continue
        a, b = sorted((sets[i], sets[j]), key=len)
        at = np.minimum(np.searchsorted(b, a), len(b) - 1)
        both = int((b[at] == a).sum())
        if 100 * both >= percent * (len(a) + len(b) - both):
            forest.join(i, j)
            links.append((i, j))
    if links:
        ids = frame["rep"].to_numpy()
        yield pd.DataFrame({"a": ids[[i for i, _ in links]], "b": ids[[j for _, j in links]]})


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have ``100 * intersection >= percent * union``.

    Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    row has that id). Texts without words, or null, are linked with nothing, and
    so are rows with a null id. Rows that share an id count as one document.
    Other columns are ignored; an empty input gives an empty result. With 25
    bands of 5 registers a pair at 85 % shares no band with a chance of 4e-7, and
    at 80 % of 5e-5. With all registers filled, the estimate from the sketches
    drops a pair right at either threshold with a chance of at most 5e-8. So at
    most 5e-7 of such pairs are lost at 85 %, and 5e-5 at 80 %.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def sketched(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [shingle_set(t, width) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "n_shingles": [len(s) for s in sets],
                "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "sketch": [sketch(s).tobytes() if len(s) else b"" for s in sets],
            })

    sketches = stored(texts.mapInPandas(sketched, f"doc_id {id_type}, n_shingles long, set_key binary, sketch binary"), "near-dedup")
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "near-dedup",
    )

    registers = F.expr(f"substring(sketch, {2 * BAND_ROWS} * band + 1, {2 * BAND_ROWS})")
    bands = (
        classes.select("rep", "sketch", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
        .where(registers != F.lit(bytes(2 * BAND_ROWS))).select("rep", "band", F.xxhash64("band", registers).alias("bucket"))
    )
    sizes = stored(bands.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "near-dedup")
    shared = in_tiles(bands.join(sizes, "bucket"), "bucket", "size", "rep", TILE_ROWS)
    members = stored(shared.join(classes, "rep").select("rep", "band", "tile", "pair", "n_shingles", "sketch"), "near-dedup")

    def hopeful(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        rows = {x for i, j, _ in _own_pairs(frame, percent / 100) for x in (i, *j)}
        if rows:
            yield frame.iloc[sorted(rows)]

    columns = f"rep {id_type}, band int, tile int, pair string, n_shingles long, sketch binary"
    hopefuls = stored(in_groups(members, "pair", hopeful, columns), "near-dedup")

    def full_sets(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"rep": frame["doc_id"], "shingles": [shingle_set(t, width).tobytes() for t in frame["text"]]})

    wanted = stored(hopefuls.select(F.col("rep").alias("doc_id")).distinct(), "near-dedup")
    sets = rows_among(texts, wanted, "doc_id").mapInPandas(full_sets, f"rep {id_type}, shingles binary")
    links = in_groups(hopefuls.join(sets, "rep"), "pair", lambda frame: _confirmed(frame, percent), f"a {id_type}, b {id_type}")

    groups = components(stored(links, "near-dedup"))
    named = stored(
        classes.join(groups, classes["rep"] == groups["node"], "left").select("set_key", F.coalesce("component", "rep").alias("component_id")), "near-dedup"
    )
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return sketches.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``documents``, at 85 % of common shingles."""
    return near_duplicates(read_corpus(spark, folder, "documents"), percent=85)
