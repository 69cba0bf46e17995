"""A small causal self-attention language model in numpy.

One attention layer reads a window of subword ids and predicts the next one: first
its class, then its output within the class, so that only a few of all outputs are
computed. Frequent ids have an output of their own. The others share outputs by
frequency band, and within a band the corpus counts give the probability.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Ids in a window, and how many new ones each further window scores; the rest are context.
WINDOW, STRIDE = 32, 28
WIDTH, OWN_OUTPUTS, BANDS = 24, 992, 32
#: Classes of outputs, and outputs of a class; together as many as there are outputs.
CLASSES, MEMBERS = 32, 32
#: Most steps and most readings of each window in the first training.
STEPS, READINGS, BATCH, RATE = 1200, 8, 64, 0.02
#: Windows scored at a time: few enough for the processor's cache.
SCORED = 128


def _exp(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exp of each row, and its sum. Rows are shifted, in place, only if exp would leave the range of numbers."""
    for _ in range(2):
        with np.errstate(over="ignore"):
            found = np.exp(x)
        total = found @ np.ones(x.shape[-1], x.dtype)  # much faster than a sum over short rows
        if total.min() > 1e-30 and total.max() < 1e30:
            break
        x -= x.max(-1, keepdims=True)
    return found, total


def softmax(x: np.ndarray) -> np.ndarray:
    found, total = _exp(x)
    found *= (1 / total)[:, None]
    return found


def _log_share(outputs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row at its chosen place."""
    total = _exp(outputs)[1]
    return outputs[np.arange(len(chosen)), chosen] - np.log(total)


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of numbers from 0; small types sort in one pass."""
    return np.argsort(keys.astype(np.min_scalar_type(keys.max())), kind="stable")


@dataclass
class AttentionModel:
    """Weights, and for each id (numbered by falling frequency) its output and its log share of it."""

    weights: dict[str, np.ndarray]
    output: np.ndarray
    log_share: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 0) -> AttentionModel:
        """An untrained model for ids with these counts, highest first."""
        ranks, rng = np.arange(len(counts)), np.random.default_rng(seed)
        own = min(OWN_OUTPUTS, len(counts))
        band = np.floor(BANDS * np.log(np.maximum(ranks, own) / own) / max(np.log(len(counts) / own), 1e-9)).astype(int)
        output = np.where(ranks < own, ranks, own + np.minimum(band, BANDS - 1))
        mass = counts + 0.5
        totals = np.bincount(output, mass, OWN_OUTPUTS + BANDS)

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        members = totals.reshape(CLASSES, MEMBERS)
        weights = {
            "embed": random(len(counts), WIDTH) * np.float32(np.sqrt(len(counts) / WIDTH)), "place": random(WINDOW, WIDTH), "look": random(WIDTH, 3 * WIDTH),
            "class": random(2 * WIDTH, CLASSES) / 10, "class_bias": np.log((members.sum(1) + 1e-3) / totals.sum()).astype(np.float32),
            "member": random(CLASSES, 2 * WIDTH, MEMBERS) / 10, "member_bias": np.log((members + 1e-3) / (members.sum(1)[:, None] + 1e-3)).astype(np.float32),
        }
        return cls(weights, output, np.log(mass / totals[output]))

    def _read(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the model knows at each place: the id there, and what attention gathers from those before it."""
        w = self.weights
        x = w["embed"].take(ids, 0)
        placed = x + w["place"][: ids.shape[1]]
        q, k, v = np.split(placed @ w["look"], 3, -1)
        attention = q @ k.transpose(0, 2, 1) / np.float32(np.sqrt(WIDTH))
        attention += np.triu(np.full(attention.shape[1:], -1e9, np.float32), 1)
        attention = softmax(attention.reshape(-1, ids.shape[1])).reshape(attention.shape)
        return placed, q, k, v, attention, np.concatenate([x, attention @ v], -1).reshape(-1, 2 * WIDTH)

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Class of each target; an order that sorts targets by class, their members in that order, and the part of each class that occurs."""
        kind, member = np.divmod(self.output[targets].ravel(), MEMBERS)
        order, ends = _order(kind), np.cumsum(np.bincount(kind, minlength=CLASSES))
        return kind, order, member[order], [(c, slice(start, end)) for c, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if end > start]

    def _members(self, read: np.ndarray, classes: list[tuple[int, slice]]) -> np.ndarray:
        """Outputs within the classes, for rows sorted by class."""
        outputs = np.empty((len(read), MEMBERS), np.float32)
        for c, rows in classes:
            np.matmul(read[rows], self.weights["member"][c], out=outputs[rows])
            outputs[rows] += self.weights["member_bias"][c]
        return outputs

    def log_probabilities(self, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log probability of each target after the ids up to its place."""
        w, read = self.weights, self._read(ids)[-1]
        kind, order, member, classes = self._by_class(targets)
        found = _log_share(read @ w["class"] + w["class_bias"], kind)
        found[order] += _log_share(self._members(read[order], classes), member)
        return found.reshape(targets.shape) + self.log_share[targets]

    def _gradients(self, ids: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The ids that occur, and the gradients of all weights; for the inputs, only those of these ids."""
        w = self.weights
        placed, q, k, v, attention, read = self._read(ids)
        kind, order, member, classes = self._by_class(targets)

        def missed(outputs: np.ndarray, right: np.ndarray) -> np.ndarray:
            shares = softmax(outputs)
            shares[np.arange(len(right)), right] -= 1
            shares *= np.float32(1 / targets.size)
            return shares

        d_class = missed(read @ w["class"] + w["class_bias"], kind)
        d_read, d_member, d_bias = d_class @ w["class"].T, np.zeros_like(w["member"]), np.zeros_like(w["member_bias"])
        by_class, d_sorted, back = read.take(order, 0), np.empty_like(read), np.empty_like(order)
        d_out = missed(self._members(by_class, classes), member)
        for c, rows in classes:
            np.matmul(d_out[rows], w["member"][c].T, out=d_sorted[rows])
            np.matmul(by_class[rows].T, d_out[rows], out=d_member[c])
        d_bias[[c for c, _ in classes]] = np.add.reduceat(d_out, [rows.start for _, rows in classes])
        back[order] = np.arange(len(order))
        d_read += d_sorted.take(back, 0)
        d_x, d_mixed = np.split(d_read.reshape(*ids.shape, -1), 2, -1)
        d_scores = d_mixed @ v.transpose(0, 2, 1)
        # Each row's sum of attention times its gradient, from the shorter rows that attention gathered.
        d_scores -= ((d_read[:, WIDTH:] * read[:, WIDTH:]) @ np.ones(WIDTH, np.float32)).reshape(*ids.shape, 1)
        d_scores *= attention
        d_scores *= np.float32(1 / np.sqrt(WIDTH))
        d_look = np.concatenate([d_scores @ k, d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_mixed], -1)
        d_placed = d_look @ w["look"].T
        by_id = _order(ids.ravel())
        used = ids.ravel()[by_id]
        first = np.flatnonzero(np.diff(used, prepend=-1))
        used, d_embed = used[first], np.add.reduceat((d_placed + d_x).reshape(-1, WIDTH).take(by_id, 0), first)
        return used, {
            "embed": d_embed, "place": d_placed.sum(0), "look": placed.reshape(-1, WIDTH).T @ d_look.reshape(-1, 3 * WIDTH),
            "class": read.T @ d_class, "class_bias": d_class.sum(0), "member": d_member, "member_bias": d_bias,
        }

    def _fit(self, batches: Iterable[tuple[np.ndarray, float]]) -> None:
        """Take a step by Adam for each batch of windows, at its rate."""
        mean, square = ({n: np.zeros_like(x) for n, x in self.weights.items()} for _ in range(2))
        for step, (batch, rate) in enumerate(batches, 1):
            rate = float(rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
            used, gradients = self._gradients(batch[:, :-1], batch[:, 1:])
            for name, gradient in gradients.items():
                rows = used if name == "embed" else slice(None)
                m, s = mean[name][rows], square[name][rows]
                m += 0.1 * (gradient - m)
                s += 0.01 * (gradient * gradient - s)
                mean[name][rows], square[name][rows] = m, s
                self.weights[name][rows] -= rate * m / (np.sqrt(s) + 1e-8)

    def train(self, windows: np.ndarray, seed: int = 0) -> None:
        """Fit new weights to windows of ``WINDOW + 1`` ids, drawn at random."""
        steps, rng = min(STEPS, -(-READINGS * len(windows) // BATCH)), np.random.default_rng(seed)
        self._fit((windows[rng.integers(0, len(windows), BATCH)], RATE * (1 - step / (steps + 1))) for step in range(1, steps + 1))

    def train_on(self, windows: np.ndarray, rate: float, seed: int = 0) -> None:
        """Go on with every window once, in mixed order, at a falling rate."""
        parts = np.array_split(np.random.default_rng(seed).permutation(windows), max(1, -(-len(windows) // BATCH)))
        self._fit((part, rate * (1 - k / len(parts))) for k, part in enumerate(parts) if len(part))

    def packed(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([x.ravel() for x in self.weights.values()])

    def with_weights(self, packed: np.ndarray) -> AttentionModel:
        """The same model with other weights, given in one row."""
        cuts = np.cumsum([x.size for x in self.weights.values()])[:-1]
        parts = np.split(packed.astype(np.float32), cuts)
        return AttentionModel({n: part.reshape(x.shape) for (n, x), part in zip(self.weights.items(), parts, strict=True)}, self.output, self.log_share)

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log probability of each id of all texts in turn, with the end after each text.

        Windows overlap: every id is scored once, all but the first ones of a
        text after at least ``WINDOW - STRIDE`` others. Windows of many texts are
        scored together, padded with ends.
        """
        joined = np.concatenate([part for ids in texts for part in ([end], ids)] + [np.full(WINDOW + 1, end)]).astype(np.int64)
        starts, spans, fresh, at = [], [], [], 0
        for ids in texts:
            n = len(ids) + 1  # targets: the ids and the end
            first = np.arange(0, max(n - (WINDOW - STRIDE), 1), STRIDE)
            starts.append(at + first)
            spans.append(np.minimum(n - first, WINDOW))
            fresh.append(np.where(first > 0, WINDOW - STRIDE, 0))
            at += n
        start, span, new = map(np.concatenate, (starts, spans, fresh))
        found, place = np.empty(at), np.arange(WINDOW)
        for k in range(0, len(start), SCORED):
            part = slice(k, k + SCORED)
            rows = start[part, None] + place
            scored = (place >= new[part, None]) & (place < span[part, None])
            rows = np.minimum(rows, len(joined) - 2)
            found[rows[scored]] = self.log_probabilities(joined[rows], joined[rows + 1])[scored]
        return found
