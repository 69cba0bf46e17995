"""Token counts and ids against the tokenizer library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import bpe_codec
from marketlake.llm.bpe_codec import decode_stream, encode_documents, encode_piece, sufficient_lookahead
from marketlake.llm.byte_bpe import ByteBpe, default_file
from marketlake.llm.token_count import count_tokens


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    signs = ["ab \n'stredl\x1c\x85　²½éÃÂ1.,-=_😀", "aA", "ÃÂ", "=-*", " \t\n", [" the", "ing", "ation", "un", "hood", "<|endoftext|>", "'ll", " "]]
    made = ["".join(rng.choice(s) for _ in range(rng.choice([1, 8, 20, 400]))) for _ in range(300) for s in signs]
    return [None, "", "word " * 30_000, "xyzabc" * 5000, *made]


def test_counts_and_ids_match_the_library(documents, texts):
    library = Tokenizer.from_file(default_file())
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = documents(enumerate(texts))
    counts = {r["doc_id"]: r for r in count_tokens(docs).collect()}
    codes = {r["doc_id"]: r for r in encode_documents(docs).collect()}
    for i, expected in enumerate(ids):
        assert (counts[i]["n_tokens"], counts[i]["n_bytes"], counts[i]["over_limit"]) == (len(expected), len((texts[i] or "").encode()), len(expected) > 512)
        assert np.frombuffer(codes[i]["ids"], "<u4").tolist() == expected


def test_tokens_leave_before_the_piece_ends():
    bpe = ByteBpe(default_file())
    lookahead, read = sufficient_lookahead(bpe), []

    def parts():
        for _ in range(100):
            read.append(1)
            yield b"abcdefghij" * 10

    next(encode_piece(parts(), bpe, lookahead))
    assert len(read) < 5


def test_decoding_round_trip_and_broken_characters():
    bpe = ByteBpe(default_file())
    data = "né😀".encode()
    assert "".join(decode_stream([bpe.first_ids[b] for b in data], bpe)) == "né😀"
    assert "".join(decode_stream([bpe.first_ids[b] for b in data[:-1]], bpe)) == "né�"


def test_frequent_words_are_merged_once(monkeypatch):
    merged, merge = [], bpe_codec._merge
    monkeypatch.setattr(bpe_codec, "KEPT_CODES", 8)
    monkeypatch.setattr(bpe_codec, "_merge", lambda piece, bpe: merged.append(piece) or merge(piece, bpe))
    encode = bpe_codec.encoder(ByteBpe(default_file()))
    for k in range(100):
        list(encode(f" the rare{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10]}"))
    assert merged.count(b" the") == 1 and len(merged) == 101


def test_no_rows(documents):
    assert count_tokens(documents([])).count() == encode_documents(documents([])).count() == 0
