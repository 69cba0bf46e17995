"""Mix overlapping sources to target weights by min-cost flow.

Documents are aggregated by the set of sources they belong to. A flow routes the
words of each such pattern to source quotas. Reading a pattern's words once is
free, and each further pass costs more than the one before, so repeats are used
only where a quota can't be met without them. Whole documents are then picked in
seeded order until each pattern's share is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that are picked one by one, about; earlier ones in seeded order are taken by the bucket.
BUCKET_ROWS = 2000


def route(patterns: dict[tuple[str | None, ...], int], quotas: dict[str | None, float], passes: int) -> dict[tuple, dict]:
    """Words that each source takes from each pattern: a flow of least cost.

    ``patterns`` has the words of each set of sources. A pattern gives its words
    up to ``passes`` times, at cost 0, 1, 2, ... for each pass. The cheapest path
    is filled until no quota can be served further.
    """
    flow: dict[tuple, dict] = {p: dict.fromkeys(p, 0) for p in patterns}
    open_quota = {s: round(q) for s, q in quotas.items()}
    used = dict.fromkeys(patterns, 0)
    of_source: dict = {}
    for pattern in patterns:
        for source in pattern:
            of_source.setdefault(source, []).append(pattern)
    for level in range(passes):  # costs grow with the level, so levels fill in order
        progress = True
        while progress:
            progress = False
            for source in [s for s, q in open_quota.items() if q > 0]:
                # a path: source takes from a pattern; if that is full, another source there moves to another pattern
                came: dict = {source: None}
                queue, end = [source], None
                while queue and end is None:
                    at = queue.pop(0)
                    for pattern in of_source.get(at, []):
                        if used[pattern] < patterns[pattern] * (level + 1):
                            end = (at, pattern)
                            break
                        for other, words in flow[pattern].items():
                            if words > 0 and other not in came:
                                came[other] = (at, pattern)
                                queue.append(other)
                if end is None:
                    continue
                at, pattern = end
                amount = min(open_quota[source], patterns[pattern] * (level + 1) - used[pattern])
                step = at
                while came[step]:
                    amount = min(amount, flow[came[step][1]][step])
                    step = came[step][0]
                flow[pattern][at] += amount
                used[pattern] += amount
                while came[at]:
                    taker, moved = came[at]
                    flow[moved][at] -= amount
                    flow[moved][taker] += amount
                    at = taker
                open_quota[source] -= amount
                progress = True
    return flow


def weighted_targets(sizes: dict[str | None, int], share: float, most: float, weights: tuple[int, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Divide ``share`` of all words by weight; no source gets more than ``most`` times its size.

    Weights repeat over the sources by code point, null last. What a source
    can't take is divided again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return targets


def mix_sources(docs: DataFrame, share: float = 1.5, passes: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document is read, so that sources reach their target numbers of words.

    ``source_col`` holds a source or an array of sources; null is a source of its
    own. Returns for each input row ``doc_id``, ``size`` (words), ``source_size``
    and ``target`` (of its first source), ``taken`` (words read, repeats counted)
    and ``times``. Whole documents are taken, at most ``passes`` times each, and
    the last ones so that the rest of a target is smaller than any document left
    out. Order follows a hash of id and seed, so reruns agree. Rows with equal
    ids are ordered by size. Other columns are ignored; no rows give no rows.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    source = F.col(source_col)
    several = docs.schema[source_col].dataType.typeName() == "array"
    pattern = F.when(F.size(source) > 0, F.array_sort(F.array_distinct(source))).otherwise(F.array(F.lit(None).cast("string"))) if several else F.array(source)
    sized = stored(
        docs.select(F.col(id_col).alias("doc_id"), pattern.alias("pattern"), F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size")), "source-mix"
    )
    groups = {tuple(r["pattern"]): (r["words"], r["n"]) for r in sized.groupBy("pattern").agg(F.sum("size").alias("words"), F.count("*").alias("n")).collect()}
    sizes: dict[str | None, int] = {}
    for sources, (words, _) in groups.items():
        for s in sources:
            sizes[s] = sizes.get(s, 0) + words
    targets = weighted_targets(sizes, share, passes)
    flow = route({p: words for p, (words, _) in groups.items()}, targets, passes)

    plan = [
        (list(p), sizes[p[0]], float(targets[p[0]]), *divmod(sum(flow[p].values()), max(words, 1)), -(-n // BUCKET_ROWS)) for p, (words, n) in groups.items()
    ]
    plan_df = spark.createDataFrame(plan, "pattern array<string>, source_size long, target double, passes_full long, rest long, buckets long")
    # The plan has a row for each set of sources, which the driver has just held.
    one = sized.withColumn("key", F.to_json(F.struct("pattern"))).join(
        F.broadcast(plan_df.withColumn("key", F.to_json(F.struct("pattern"))).drop("pattern")), "key"
    ).withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod(F.xxhash64("order"), F.col("buckets")))

    filled = one.groupBy("key", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    ends: dict[str, tuple[int, int]] = {}  # the bucket in which a pattern's share ends, and the words still missing there
    for row in sorted(filled.collect(), key=lambda r: (r["key"], r["bucket"])):
        done = ends.get(row["key"], (-1, row["rest"]))
        if done[0] < 0:
            ends[row["key"]] = (-1, done[1] - row["words"]) if row["words"] <= done[1] else (row["bucket"], done[1])
    ends_df = F.broadcast(spark.createDataFrame([(k, *v) for k, v in ends.items()], "key string, end_bucket long, missing long"))
    placed = one.join(ends_df, "key")
    whole = F.when((F.col("end_bucket") < 0) | (F.col("bucket") < F.col("end_bucket")), 1).otherwise(0)
    columns = ["doc_id", "size", "source_size", "target", "passes_full"]

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        frame, left, extra = frame.sort_values(["order", "size"]), int(frame["missing"].iloc[0]), []
        for size in frame["size"]:
            extra.append(int(size <= left))
            left -= size * extra[-1]
        return frame[columns].assign(extra=extra)

    at_end = F.col("bucket") == F.col("end_bucket")
    last = placed.where(at_end).groupBy("key").applyInPandas(fill, f"doc_id {id_type}, size long, source_size long, target double, passes_full long, extra int")
    times = F.least(F.col("passes_full") + F.col("extra"), F.lit(passes))  # documents without words fit anywhere
    return placed.where(~at_end).select(*columns, whole.alias("extra")).union(last).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.cast("int").alias("times")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents``: 150 % of their words, each read twice at most."""
    return mix_sources(read_corpus(spark, folder, "documents")).drop("times")
