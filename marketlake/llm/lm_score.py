"""Score texts with a language model, beside a word-frequency model.

Word counts of all training texts are gathered first. They give the base score
and the corpus frequency of every subword. The attention model is fitted to a few
texts first, and then learns from every training text: tasks train copies of it
on their share of the texts, and the copies are averaged. Shares are
formed by hashes, so scores don't depend on how the table is partitioned. The
model then scores every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from marketlake.llm.attention import WINDOW, AttentionModel
from marketlake.llm.byte_bpe import PIECE, ByteBpe, default_file
from marketlake.llm.common import in_groups, read_corpus, stored, words_of

#: Frequent words whose counts all tasks hold; counts of others are joined.
HELD_WORDS = 50_000
#: Distinct words that a task counts before it hands them on, and whose subwords it keeps.
COUNTED_WORDS, KEPT_WORDS = 1 << 17, 1 << 18
#: Words of text, about, that the attention model starts from.
FIRST_WORDS = 600_000
#: The part of all training texts that it learns from afterwards, the words of a share, and the learning rate.
LEARNT_PART, SHARE_WORDS, SHARE_RATE = 1.0, 300_000, 0.002
#: Shares that one task learns from in turn. It adds up their weights, so that a set of weights is shuffled for each task only.
TASK_SHARES = 6
#: Pieces in which the weights of all shares are averaged.
PIECES = 64


def encoding(path: str) -> Encoding:
    """The merges of a byte-level BPE file, for fast encoding of single words."""
    bpe = ByteBpe(path)
    special = set(bpe.special.values())
    return Encoding(path, pat_str=PIECE.pattern, mergeable_ranks={b: i for i, b in bpe.token_bytes.items() if i not in special}, special_tokens={})


class Subwords(dict):
    """Packed subword numbers of words, filled a text at a time and emptied when full.

    ``numbers`` renames the tokenizer's ids; None keeps them.
    """

    def __init__(self, vocabulary: Encoding, numbers: np.ndarray | None = None) -> None:
        super().__init__()
        self.ids_of, self.numbers = vocabulary.encode_ordinary, numbers

    def _learn(self, words: list[bytes]) -> None:
        ids = [self.ids_of(" " + w.decode("utf-8", "replace")) for w in words]
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        packed, at = (flat if self.numbers is None else self.numbers[flat]).astype(np.uint32).tobytes(), 0
        for word, own in zip(words, ids, strict=True):
            self[word] = packed[at : (at := at + 4 * len(own))]

    def of(self, words: list[bytes]) -> list[bytes]:
        """The packed numbers of each word."""
        packed: list[bytes] = []
        for at in range(0, len(words), KEPT_WORDS):
            part = words[at : at + KEPT_WORDS]
            new = [w for w in dict.fromkeys(part) if w not in self]
            if len(self) + len(new) > KEPT_WORDS:
                self.clear()
                new = list(dict.fromkeys(part))
            if new:
                self._learn(new)
            packed += map(self.__getitem__, part)
        return packed

    def text(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(self.of(words)), np.uint32)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts; counts are summed in each task before they shuffle."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for frame in frames:
            for text in frame["text"]:
                held.update(words_of(text))
            if len(held) > COUNTED_WORDS:
                yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return texts.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _subword_counts(words: DataFrame, vocabulary: Encoding) -> np.ndarray:
    """How often each subword id occurs in the counted words. One row for each id reaches the driver."""
    size = vocabulary.n_vocab

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords, total = Subwords(vocabulary), np.zeros(size)
        for frame in frames:
            packed = subwords.of(frame["word"].tolist())
            total += np.bincount(np.frombuffer(b"".join(packed), np.uint32), np.repeat(frame["n"], [len(p) // 4 for p in packed]), size)
        yield pd.DataFrame({"id": np.flatnonzero(total), "n": total[total > 0].astype(np.int64)})

    counts = np.zeros(size)
    for row in words.mapInPandas(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def train_in_shares(model: AttentionModel, texts: DataFrame, vocabulary: Encoding, numbers: np.ndarray, rate: float | None, shares: int = 1) -> AttentionModel:
    """Train a copy of the model on each ``share`` of the texts, and average the copies by their numbers of windows.

    Shares are numbered from 0 to ``shares`` - 1. Without ``rate`` the model is
    fitted anew. Tasks average the copies of their own shares first, and Spark
    averages these in pieces, so the driver receives one set of weights.
    """
    start = texts.sparkSession.sparkContext.broadcast((model, vocabulary, numbers))

    def learn(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        model, vocabulary, numbers = start.value
        subwords, total, n = Subwords(vocabulary, numbers), 0, 0
        for share, rows in frame.groupby("share"):
            own = model.with_weights(model.packed())
            texts = [subwords.text(words_of(text)) for text in rows.sort_values(["place", "text"])["text"]]
            ids = np.concatenate([x for text in texts for x in ([0], text)] + [np.zeros(WINDOW + 1)]).astype(np.int64)
            windows = ids[: len(ids) // (WINDOW + 1) * (WINDOW + 1)].reshape(-1, WINDOW + 1)
            if rate is None:
                own.train(windows)
            else:
                own.train_on(windows, rate, int(share))
            total, n = total + len(windows) * own.packed().astype(float), n + len(windows)
        mean = (total / n).astype(np.float32)
        yield pd.DataFrame({"piece": range(PIECES), "task": frame["task"].iloc[0], "n": n, "weights": [x.tobytes() for x in np.array_split(mean, PIECES)]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        total: Counter[int] = Counter()
        for frame in frames:
            for piece, n, weights in zip(frame["piece"], frame["n"], frame["weights"], strict=True):
                sums[piece] = sums.get(piece, 0) + n * np.frombuffer(weights, np.float32).astype(float)
                total[piece] += n
        yield pd.DataFrame({"piece": list(sums), "weights": [(x / total[piece]).astype(np.float32).tobytes() for piece, x in sums.items()]})

    task = F.floor(F.col("share") / TASK_SHARES).cast("int").alias("task")
    placed = texts.select("share", task, F.xxhash64("text").alias("place"), F.coalesce("text", F.lit("")).alias("text"))
    copies = in_groups(placed, "task", learn, "piece int, task int, n long, weights binary", -(-shares // TASK_SHARES))
    # Sorted by task, so that sums are rounded alike in each run.
    means = copies.repartition("piece").sortWithinPartitions("piece", "task").mapInPandas(add, "piece int, weights binary").collect()
    return model.with_weights(np.concatenate([np.frombuffer(r["weights"], np.float32) for r in sorted(means, key=lambda r: r["piece"])])) if means else model


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the attention model and under word frequencies.

    Both learn from rows where ``held_out`` is false. Words are split at ASCII
    white space with A-Z in lower case, and each text has an end, which counts as
    a token. Returns for each input row ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``. Null texts count as empty. Null and repeated ids pass through.
    Other columns are ignored. Without training rows both models are uniform.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rules = encoding(vocabulary or default_file())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where(~F.col("held_out"))
    words = stored(count_words(training), "lm-score")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    seen, kinds = total + ends, distinct + (ends > 0)
    frequent = {bytes(r["word"]): r["n"] for r in words.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()}

    counts = _subword_counts(words, rules)
    order = np.argsort(-counts, kind="stable")
    numbers = np.empty(len(order) + 1, np.uint32)
    numbers[order] = np.arange(1, len(order) + 1)  # number 0 is the end of a text
    model = AttentionModel.start(np.r_[ends, counts[order]])

    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 53)) / float(1 << 53)
    first = training.where(place < FIRST_WORDS / max(total, 1)).withColumn("share", F.lit(0))
    model = train_in_shares(model, first, rules, numbers, None)
    shares = max(1, round(total * LEARNT_PART / SHARE_WORDS))
    others = training.where(place >= 1 - LEARNT_PART).withColumn("share", F.floor((1 - place) / LEARNT_PART * shares).cast("int"))
    model = train_in_shares(model, others, rules, numbers, SHARE_RATE, shares)
    shared = spark.sparkContext.broadcast((model, numbers, frequent, rules))  # bounded by the vocabulary and HELD_WORDS

    def term(n: float) -> float:
        return float(np.log10((n + 0.5) / (seen + 0.5 * (kinds + 1))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, numbers, frequent, rules = shared.value
        subwords, terms, end = Subwords(rules, numbers), {w: term(n) for w, n in frequent.items()}, term(ends)
        row = TaskContext.get().partitionId() << 40
        for frame in frames:
            split = [words_of(text) for text in frame["text"]]
            values = [np.array([*map(terms.get, words), end], float) for words in split]  # NaN for rare words
            ids = [subwords.text(words) for words in split]
            scores, starts = model.score(ids, 0) / np.log(10), np.cumsum([0, *(len(x) + 1 for x in ids[:-1])])
            yield pd.DataFrame({
                "row": np.arange(row, row + len(frame)), "doc_id": frame["doc_id"], "held_out": frame["held_out"], "n_tokens": [len(w) + 1 for w in split],
                "rare": [[words[k] for k in np.flatnonzero(np.isnan(found))] for words, found in zip(split, values, strict=True)],
                "base": [np.nansum(found) for found in values], "score": np.add.reduceat(scores, starts) if split else [],
            })
            row += len(frame)

    columns = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, rare array<binary>, base double, score double"
    scored = stored(texts.mapInPandas(run, columns), "lm-score")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    chance = (F.coalesce("n", F.lit(0)) + 0.5) / (seen + 0.5 * (kinds + 1))
    rare = rare.groupBy("row").agg(F.sum(F.log10(chance)).alias("rare_base"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown"))
    unknown = F.coalesce("unknown", F.lit(0)) + F.lit(0 if ends else 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - unknown).alias("n_known"), F.lit(seen).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``, having learnt from four fifths of them."""
    return score_texts(read_corpus(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
