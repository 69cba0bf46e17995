"""Language identification by words first, backing off to shorter character n-grams.

A known word is scored by its log frequency in each language. An unseen word is
scored by its longest n-grams that are known, with shorter ones tried only when
no longer one is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm.common import read_corpus, stored

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4
#: For each language, the classifier is fitted on about so many labelled documents, chosen by a hash.
FITTED_DOCUMENTS = 5000
#: Memory for the score vectors of words that a Python worker keeps, and the share of a kept word besides its vector.
KEPT_BYTES, WORD_BYTES = 32 << 20, 128
#: N-grams looked up at a time.
GRAMS_AT_ONCE = 1 << 16


def hashed(units: list[str]) -> np.ndarray:
    """The same 64-bit hashes as Spark's ``xxhash64``."""
    return np.fromiter((xxh64_intdigest(u.encode("utf-8", "replace"), 42) for u in units), np.uint64, len(units)).view(np.int64)


@dataclass(frozen=True)
class UnitScores:
    """For each unit, by the hash of its text, what it adds to the score of each language that has it.

    A language without the unit gets nothing, so memory grows with what was
    seen and not with the number of languages.
    """

    keys: np.ndarray
    starts: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> UnitScores:
        """From rows of ``key``, ``language`` (its number) and ``gain``; each task hands over its part as packed numbers."""
        kinds = {"key": np.int64, "language": np.int32, "gain": np.float32}

        def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            if found := list(frames):
                yield pd.DataFrame({c: [pd.concat(found)[c].to_numpy(kind).tobytes()] for c, kind in kinds.items()})

        parts = rows.mapInPandas(pack, "key binary, language binary, gain binary").collect()
        keys, languages, gains = (np.frombuffer(b"".join(r[c] for r in parts), kind) for c, kind in kinds.items())
        order = np.argsort(keys, kind="stable")
        distinct, starts = np.unique(keys[order], return_index=True)
        return cls(distinct, np.r_[starts, len(keys)], languages[order], gains[order])

    @classmethod
    def none(cls) -> UnitScores:
        return cls(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32))

    def add(self, units: list[str], rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Add each known unit's gains to its row of ``scores``; returns which units are known."""
        if not len(self.keys):
            return np.zeros(len(units), bool)
        wanted = hashed(units)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = self.keys[at] == wanted
        first, last = self.starts[at[known]], self.starts[at[known] + 1]
        sizes = last - first
        flat = np.repeat(last - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        np.add.at(scores, (np.repeat(rows[known], sizes), self.languages[flat]), self.gains[flat])
        return known


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the scores of all words and of all n-grams that the fitted documents hold."""

    languages: list[str]
    words: UnitScores
    grams: UnitScores

    def scores(self, words: list[str]) -> np.ndarray:
        """A row for each word: its log frequency by language, or the mean of its longest known n-grams."""
        scores = np.zeros((len(words), len(self.languages)), np.float32)
        left = np.flatnonzero(~self.words.add(words, np.arange(len(words)), scores))
        for n in range(LONGEST_GRAM, 0, -1):
            found = np.zeros(len(words), np.int64)
            for grams, owners in _grams(words, left, n):
                found += np.bincount(owners[self.grams.add(grams, owners, scores)], minlength=len(words))
            scores /= np.maximum(found, 1)[:, None]
            left = left[found[left] == 0]
        return scores


def _grams(words: list[str], rows: np.ndarray, n: int) -> Iterator[tuple[list[str], np.ndarray]]:
    """All n-grams of the chosen words, with the row of each one's word, a bounded number at a time."""
    grams, owners = [], []
    for row in rows.tolist():
        marked = f"<{words[row]}>"
        for at in range(len(marked) - n + 1):
            grams.append(marked[at : at + n])
            owners.append(row)
            if len(grams) >= GRAMS_AT_ONCE:
                yield grams, np.array(owners)
                grams, owners = [], []
    if grams:
        yield grams, np.array(owners)


def _gains(counts: DataFrame, languages: list[str]) -> UnitScores:
    """Smoothed log frequencies of units, over that of a unit which a language lacks.

    That one is the same in all languages. Otherwise one with few texts would
    claim the rare words of the others.
    """
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}  # a row for each language
    unseen = 0.5 / (max(totals.values()) + 1)
    about = counts.sparkSession.createDataFrame([(lang, k, float(totals.get(lang, 1))) for k, lang in enumerate(languages)], "lang string, language int, total double")
    gain = F.log(F.col("n") / F.col("total") / unseen + 1).cast("float")
    return UnitScores.of(counts.join(F.broadcast(about), "lang").select(F.xxhash64("unit").alias("key"), "language", gain.alias("gain")))


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from documents with a text and a language.

    All their rows are counted by language. About ``FITTED_DOCUMENTS`` are read
    for each, or all if it has fewer, so rare languages are learnt whatever the
    size of the others. Every word of these documents is known afterwards.
    Without labelled rows the model knows no language.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    parts = usable.groupBy(F.col(lang_col).alias("part_lang")).agg((F.lit(float(FITTED_DOCUMENTS)) / F.count("*")).alias("part"))
    place = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 53)) / float(1 << 53)
    chosen = usable.join(F.broadcast(parts), F.col(lang_col) == F.col("part_lang")).where(place < F.col("part"))  # a row for each language
    words = chosen.select(F.col(lang_col).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}+"), F.lit(0))).alias("unit"))
    words = stored(words.groupBy("lang", "unit").agg(F.count("*").alias("n")), "language-id")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], UnitScores.none(), UnitScores.none())
    marked = F.concat(F.lit("<"), "unit", F.lit(">"))

    def grams(n: int) -> Column:
        starts = F.when(F.length(marked) >= n, F.sequence(F.lit(1), F.length(marked) - n + 1))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.substring(marked, i, F.lit(n)))

    pieces = words.select("lang", "n", F.explode(F.concat(*(grams(n) for n in range(1, LONGEST_GRAM + 1)))).alias("unit"))
    pieces = stored(pieces.groupBy("lang", "unit").agg(F.sum("n").alias("n")), "language-id")
    return LanguageModel(languages, _gains(words, languages), _gains(pieces, languages))


class _Rows(dict):
    """Row numbers of words in a score table, filled text by text and emptied when full."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__()
        self.model, self.size = model, KEPT_BYTES // (WORD_BYTES + 4 * len(model.languages))
        self.table = np.zeros((self.size, len(model.languages)), np.float32)

    def total(self, words: list[str]) -> np.ndarray:
        """Summed scores of the words, a bounded number at a time."""
        total, step = np.zeros(len(self.model.languages)), self.size // 4
        for at in range(0, len(words), step):
            part = words[at : at + step]
            new = [w for w in dict.fromkeys(part) if w not in self]
            if len(self) + len(new) > self.size:
                self.clear()
                new = list(dict.fromkeys(part))
            if new:
                self.table[len(self) : len(self) + len(new)] = self.model.scores(new)
                self.update(zip(new, range(len(self), len(self) + len(new)), strict=True))
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(0, dtype=np.float64)
        return total


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score`` (the share of the predicted
    language, from 0 to 1) for each input row. Texts that are null or have no
    letter, and all texts if the model knows no language, get ``und`` and 0. Ties
    go to the first language by name. Null and repeated ids pass through. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FITTED_DOCUMENTS for each language
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, rows = shared.value.languages, _Rows(shared.value)
        for frame in frames:
            found = []
            for text in frame["text"]:
                words = WORD.findall(text.lower()) if text else []
                if not languages or not any(c.isalpha() for w in words for c in w):
                    found.append((UNKNOWN, 0.0))
                    continue
                total = rows.total(words)
                best = int(total.argmax())
                found.append((languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all ``documents``, having learnt from three quarters of them."""
    docs = read_corpus(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
