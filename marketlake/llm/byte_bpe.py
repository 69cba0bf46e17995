"""A byte-level BPE vocabulary, and the split of texts into pieces that merges never cross."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import regex

#: Unicode white space, as a character class.
SPACE = r"\t-\r \x85\xa0  -     　"
#: A word with the space before it, or a run of white space. Pieces lie within these chunks.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The published split of byte-level BPE: contractions, letters, numbers, other signs, white space.
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def pieces(chunk: str) -> list[str]:
    """The pieces of a chunk."""
    word = chunk[1:] if chunk[0] == " " else chunk
    return [chunk] if word.isalpha() else PIECE.findall(chunk)


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files: itself, or the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def default_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """Merges and ids of a ``tokenizers`` file whose model is byte-level BPE.

    Symbols are ids. ``merges`` maps ``left << 32 | right`` to ``rank << 32 | whole``. Every token is made by one merge, after its parts: the
    incremental encoder relies on it, so files that differ are refused.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, signs = content["model"], byte_signs()
        if model["type"] != "BPE" or content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or content["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        ids = model["vocab"]
        self.special: dict[str, int] = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes: dict[int, bytes] = {i: bytes(signs[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.first_ids: list[int] = [ids[c] for c, _ in sorted(signs.items(), key=lambda x: x[1])]
        self.merges: dict[int, int] = {}
        made = set(self.first_ids)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if whole in made or not made.issuperset(pair):
                raise ValueError(f"{path}: merge {rank} makes a token twice or before its parts")
            made.add(whole)
            self.merges[pair[0] << 32 | pair[1]] = rank << 32 | whole

    @cached_property
    def after(self) -> list[dict[int, int]]:
        """For each symbol, the merges with what may follow it; -1 follows the last one and never merges."""
        none: dict[int, int] = {}
        found = [none] * (max(self.token_bytes) + 1)
        for pair, merge in self.merges.items():
            left = pair >> 32
            if found[left] is none:
                found[left] = {}
            found[left][pair & 0xFFFFFFFF] = merge
        return found

    @cached_property
    def _special_split(self) -> regex.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """The text's stretches between special strings, and these strings; whether each is special."""
        if not any(s in text for s in self.special):
            yield text, False
            return
        for k, part in enumerate(self._special_split.split(text)):
            if part:
                yield part, k % 2 == 1
