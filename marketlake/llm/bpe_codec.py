"""BPE encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Merges near the end of the bytes read so far may still change when more bytes
come, but only within a distance that follows from the merge list. Tokens
further back are final and leave at once, so a piece of any length is encoded in
constant memory. Decoding feeds token bytes to a state machine that holds at
most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_bpe import CHUNK, ByteBpe, default_file, pieces
from marketlake.llm.common import read_corpus

#: Encoded chunks and pieces that a Python worker keeps, and the longest one kept (characters).
KEPT_CODES, KEPT_LENGTH = 1 << 17, 64
#: Token ids decoded at a time.
DECODED_IDS = 1 << 14


def sufficient_lookahead(bpe: ByteBpe) -> int:
    """Bytes from a token's start that settle whether it forms and stays.

    A merge (a, b) happens unless b first merges with what follows it, by an
    earlier rule (b, c). That depends in the same way on c. As each rule in such
    a chain is earlier than the one before, one pass in order of rank gives the
    longest reach of all chains.
    """
    reach = {i: 1 for i in bpe.first_ids}  # bytes that settle whether the symbol forms
    taken = dict.fromkeys(reach, 0)  # bytes that settle whether an earlier rule takes it first
    length = {i: len(b) for i, b in bpe.token_bytes.items()}
    for pair, merge in sorted(bpe.merges.items(), key=lambda m: m[1]):
        a, b, whole = pair >> 32, pair & 0xFFFFFFFF, merge & 0xFFFFFFFF
        reach[whole] = max(reach[a], length[a] + max(reach[b], taken.get(b, 0)))
        taken[a] = max(taken.get(a, 0), reach[whole])
    return max(reach.values())


def _merge(piece: bytes, bpe: ByteBpe) -> list[int]:
    """Merge a short stretch: the lowest and then leftmost pair, until no rule fits."""
    after, none = bpe.after, 1 << 64
    symbols = [*map(bpe.first_ids.__getitem__, piece), -1]
    pairs = [after[a].get(b, none) for a, b in pairwise(symbols)]
    while pairs and (merge := min(pairs)) < none:
        i = pairs.index(merge)
        symbols[i] = whole = merge & 0xFFFFFFFF
        del symbols[i + 1], pairs[i]
        pairs[i] = after[whole].get(symbols[i + 1], none)
        if i:
            pairs[i - 1] = after[symbols[i - 1]].get(whole, none)
    symbols.pop()
    return symbols


def encode_piece(stream: Iterable[bytes], bpe: ByteBpe, lookahead: int) -> Iterator[int]:
    """Yield the token ids of a piece that arrives in parts, each as soon as it is final."""
    held = b""
    for part in stream:
        held += part
        while len(held) > 2 * lookahead:
            window = held[: 2 * lookahead]
            done = 0
            for token in _merge(window, bpe):
                if done + lookahead > len(window):
                    break
                yield token
                done += len(bpe.token_bytes[token])
            held = held[done:]
    yield from _merge(held, bpe)


def decode_stream(ids: Iterable[int], bpe: ByteBpe) -> Iterator[str]:
    """Yield text for token ids, holding back only the bytes of an unfinished character."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for token in ids:
        yield machine.decode(bpe.token_bytes[token])
    yield machine.decode(b"", final=True)


class _Codes(dict):
    """Ids of short texts as packed bytes, filled on first use. When it is full, texts not used for long leave."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        codes = self.older.pop(text, None) or self.encode(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_CODES // 2:
                self.older = dict(self)
                self.clear()
            self[text] = codes
        return codes


def encoder(bpe: ByteBpe) -> Callable[[str], Iterator[bytes]]:
    """A function that yields a text's ids, packed as unsigned 32-bit integers, chunk by chunk."""
    lookahead = sufficient_lookahead(bpe)

    def parts(piece: str) -> Iterator[bytes]:
        return (piece[k : k + lookahead].encode("utf-8", "replace") for k in range(0, len(piece), lookahead))

    def coded(piece: str) -> bytes:
        whole = len(piece) <= lookahead // 2  # at most 4 bytes a character: all of it is in sight at once
        return array("I", _merge(piece.encode("utf-8", "replace"), bpe) if whole else encode_piece(parts(piece), bpe, lookahead)).tobytes()

    def of_chunk(chunk: str) -> bytes:
        found = pieces(chunk)
        return coded(chunk) if len(found) == 1 else b"".join(map(known.__getitem__, found))

    known, chunks = _Codes(coded), _Codes(of_chunk)

    def encode(text: str) -> Iterator[bytes]:
        for part, special in bpe.parts(text):
            if special:
                yield array("I", [bpe.special[part]]).tobytes()
            else:
                yield from map(chunks.__getitem__, CHUNK.findall(part))

    return encode


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again, with a byte-level BPE file (default: in ``TOKENIZER_DIR``).

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers),
    ``n_tokens`` and ``decoded_sha256`` (of the decoded text) for each input row.
    Special strings in a text become their own ids. Null texts count as empty.
    Null and repeated ids pass through. Other columns are ignored.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary or default_file()))
    id_type = docs.schema[id_col].dataType.simpleString()

    def decoded_hash(ids: array, token_bytes: Callable[[int], bytes]) -> str:
        machine, digest = codecs.getincrementaldecoder("utf-8")("replace"), hashlib.sha256()
        for at in range(0, len(ids), DECODED_IDS):
            digest.update(machine.decode(b"".join(map(token_bytes, ids[at : at + DECODED_IDS]))).encode())
        digest.update(machine.decode(b"", final=True).encode())
        return digest.hexdigest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, token_bytes = encoder(bpe.value), bpe.value.token_bytes.__getitem__
        for frame in frames:
            codes = [b"".join(encode(text)) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "ids": codes, "n_tokens": [len(c) // 4 for c in codes],
                "decoded_sha256": [decoded_hash(array("I", c), token_bytes) for c in codes],
            })

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(run, f"doc_id {id_type}, ids binary, n_tokens long, decoded_sha256 string")


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents``, with digests of their ids and of the decoded texts."""
    coded = encode_documents(read_corpus(spark, folder, "documents"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")
