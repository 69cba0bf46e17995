"""Token counts by heap-and-linked-list byte-pair merging.

A piece starts as one symbol for each byte. The adjacent pair of lowest rank is
merged until none is left, and the count is the number of bytes minus the number
of merges. No list of token ids is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_bpe import CHUNK, ByteBpe, default_file, pieces
from marketlake.llm.common import read_corpus

#: Counts that a Python worker keeps, for chunks and for pieces.
KEPT_COUNTS = 1 << 19


def merged_count(piece: bytes, bpe: ByteBpe) -> int:
    """Number of tokens of one piece, in O(n log n) for a piece of n bytes."""
    find, symbols = bpe.merges.get, [bpe.first_ids[b] for b in piece]
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    symbols.append(-1)  # stands after the last one and never merges
    pairs = [find(a << 32 | b) for a, b in zip(symbols[:-2], symbols[1:-1], strict=True)]  # the merge that each symbol and the next one allow
    pairs += [None, None]
    heap = [(merge, i) for i, merge in enumerate(pairs) if merge]
    heapify(heap)
    while heap:
        merge, i = heappop(heap)
        if pairs[i] != merge:
            continue  # one of the two has merged otherwise
        left -= 1
        whole, j = merge & 0xFFFFFFFF, after[i]
        symbols[i], pairs[j], after[i] = whole, None, after[j]
        k = after[i]
        pairs[i] = found = find(whole << 32 | symbols[k]) if k < n else None
        if k < n:
            before[k] = i
        if found:
            heappush(heap, (found, i))
        k = before[i]
        if k >= 0:
            pairs[k] = found = find(symbols[k] << 32 | whole)
            if found:
                heappush(heap, (found, k))
    return left


class _Counts(dict):
    """Counts of texts, filled on first use and emptied when full."""

    def __init__(self, count) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, text: str) -> int:
        if len(self) >= KEPT_COUNTS:
            self.clear()
        self[text] = n = self.count(text)
        return n


def counter(bpe: ByteBpe):
    """A function that counts the tokens of a text; special strings in it count as one token."""

    def merged(piece: str) -> int:
        return merged_count(piece.encode("utf-8", "replace"), bpe)

    def of_chunk(chunk: str) -> int:
        parts = pieces(chunk)
        return merged(chunk) if len(parts) == 1 else sum(map(known.__getitem__, parts))

    known, chunks = _Counts(merged), _Counts(of_chunk)
    return lambda text: sum(1 if special else sum(map(chunks.__getitem__, CHUNK.findall(part))) for part, special in bpe.parts(text))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text with a byte-level BPE file (default: in ``TOKENIZER_DIR``).

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) for each input row. Null texts count as empty: 0 tokens.
    Null and repeated ids pass through. Other columns are ignored.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary or default_file()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(bpe.value)
        for frame in frames:
            yield frame[["doc_id", "n_bytes"]].assign(n_tokens=[count(text) for text in frame["text"]])

    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInPandas(
        run, f"doc_id {id_type}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return count_tokens(read_corpus(spark, folder, "documents"))
