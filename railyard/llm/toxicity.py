"""Toxicity scores by a bidirectional gated recurrent network over windows of words.

Each word enters the network through word inputs (a trained embedding and how
strongly the word itself marks toxic texts) and character inputs (how strongly
its byte n-grams do, on average and at most), so that unseen forms of a stem are
recognised.  Two gated recurrent layers read a window in both directions, an
attention layer pools their states, and a linear unit scores the window.  A text
is scored by its worst window; all overlapping windows of the whole text count.

Only texts are labelled, not windows.  Training therefore alternates between
finding the worst windows of each text and fitting the network to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.hashing import Texts, Words, slices

#: Words in a window, and words from one window's start to the next one's.
WINDOW, STRIDE = 16, 12
HIDDEN, EMBEDDED = 8, 4
WORD_BITS, GRAM_BITS, GRAMS = 16, 16, (3, 5)
#: Windows that go through the network at once.
CHUNK = 4096


@dataclass
class ToxicityModel:
    """Network weights, the label statistics behind the inputs, and the calibration of the final score."""

    net: dict[str, np.ndarray]
    word_marks: np.ndarray
    gram_marks: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def scores(self, texts: Texts) -> np.ndarray:
        """One probability per text; a text without words is scored as one empty window."""
        inputs, buckets, bounds = self.inputs(texts)
        at, owner = windows(bounds)
        z = self.window_logits(inputs, buckets, at)
        worst = np.maximum.reduceat(z, np.searchsorted(owner, np.arange(len(texts))))
        return 1 / (1 + np.exp(-(self.scale * worst + self.shift)))

    def inputs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word its statistics and embedding row (with one row of padding at the end), and each text's words."""
        prefix = texts.prefix()
        words = texts.words(prefix)
        out = np.zeros((len(words.hashes) + 1, 4), np.float32)
        buckets = np.zeros(len(words.hashes) + 1, np.int64)
        if len(words.hashes):
            buckets[:-1] = words.hashes >> np.uint64(64 - WORD_BITS)
            out[:-1, 0] = self.word_marks[buckets[:-1]]
            mean, most = gram_statistics(texts, prefix, words, self.gram_marks)
            out[:-1, 1], out[:-1, 2], out[:-1, 3] = mean, most, 1
        return out, buckets, words.bounds

    def window_logits(self, inputs: np.ndarray, buckets: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.concatenate([forward(self.net, *self.batch(inputs, buckets, at[i : i + CHUNK]))[0] for i in range(0, len(at), CHUNK)])

    def batch(self, inputs: np.ndarray, buckets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = np.concatenate([inputs[at.T], self.net["embedding"][buckets[at.T]]], axis=2)
        return x, x[:, :, 3] > 0


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window (padding: the last row) and the text that each belongs to.

    Windows start every ``STRIDE`` words; the last one ends with the text.
    """
    sizes = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = np.minimum(nth * STRIDE, np.maximum(sizes - WINDOW, 0)[owner])
    at = start[:, None] + np.arange(WINDOW)
    return np.where(at < sizes[owner][:, None], at + bounds[:-1][owner][:, None], bounds[-1]), owner


def gram_statistics(texts: Texts, prefix: np.ndarray, words: Words, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and largest mark of the byte n-grams inside each word; 0 for words shorter than these."""
    mean, most = np.zeros(len(words.starts), np.float32), np.zeros(len(words.starts), np.float32)
    for n in GRAMS:
        long = np.flatnonzero(words.ends - words.starts >= n)
        if not len(long):
            continue
        values = marks[texts.ngrams(n, prefix, GRAM_BITS)]
        ends = words.ends[long] - n + 1
        edges = np.stack([words.starts[long], ends], 1).ravel()
        edges = edges[:-1] if edges[-1] >= len(values) else edges
        mean[long] += np.add.reduceat(values, edges)[::2] / (ends - words.starts[long]) / len(GRAMS)
        most[long] = np.maximum(most[long], np.maximum.reduceat(values, edges)[::2])
    return mean, most


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(net: dict, x: np.ndarray, real: np.ndarray):
    """Logit of each window, and what :func:`backward` needs.  ``x`` is time x window x input."""
    steps, size = real.shape
    h, states = HIDDEN, np.zeros((steps, size, 2 * HIDDEN), np.float32)
    kept = []
    for side, order in ((0, range(steps)), (1, range(steps - 1, -1, -1))):
        u, b = net[f"recurrent{side}"], net[f"bias{side}"]
        fed = x @ net[f"input{side}"] + b
        state = np.zeros((size, h), np.float32)
        trail = {}
        for t in order:
            own = state @ u
            gates = _sigmoid(fed[t, :, : 2 * h] + own[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            fresh = np.tanh(fed[t, :, 2 * h :] + reset * own[:, 2 * h :])
            trail[t] = (state, own, update, reset, fresh)
            state = state + update * (fresh - state) * real[t][:, None]
            states[t, :, side * h : (side + 1) * h] = state
        kept.append(trail)
    weight = np.where(real, states @ net["attention"], -1e9)
    weight = np.exp(weight - weight.max(0)) * real
    weight /= np.maximum(weight.sum(0), 1e-9)
    pooled = (weight[:, :, None] * states).sum(0)
    return pooled @ net["out"] + net["out_bias"], (states, weight, pooled, kept)


def backward(net: dict, x: np.ndarray, real: np.ndarray, held: tuple, error: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the weights and of ``x``, given the loss's derivative by each logit."""
    states, weight, pooled, kept = held
    steps, h = len(x), HIDDEN
    grad = {"out": pooled.T @ error, "out_bias": error.sum()}
    by_pool = error[:, None] * net["out"]
    by_weight = (states * by_pool).sum(2)
    by_score = weight * (by_weight - (weight * by_weight).sum(0))
    grad["attention"] = np.einsum("tb,tbh->h", by_score, states)
    by_states = weight[:, :, None] * by_pool + by_score[:, :, None] * net["attention"]
    by_x = np.zeros_like(x)
    for side, order in ((0, range(steps - 1, -1, -1)), (1, range(steps))):
        u = net[f"recurrent{side}"]
        by_fed, by_u = np.zeros((*real.shape, 3 * h), np.float32), np.zeros_like(u)
        carry = np.zeros((real.shape[1], h), np.float32)
        for t in order:
            before, own, update, reset, fresh = kept[side][t]
            total = carry + by_states[t, :, side * h : (side + 1) * h]
            moved = np.where(real[t][:, None], total, 0)
            by_fresh = moved * update * (1 - fresh**2)
            by_gates = np.concatenate([moved * (fresh - before) * update * (1 - update),
                                       by_fresh * own[:, 2 * h :] * reset * (1 - reset)], 1)
            by_fed[t] = np.concatenate([by_gates, by_fresh], 1)
            by_own = np.concatenate([by_gates, by_fresh * reset], 1)
            by_u += before.T @ by_own
            carry = total - moved * update + by_own @ u.T
        grad |= {f"recurrent{side}": by_u, f"bias{side}": by_fed.sum((0, 1)),
                 f"input{side}": np.einsum("tbi,tbh->ih", x, by_fed, optimize=True)}
        by_x += by_fed @ net[f"input{side}"].T
    return grad, by_x


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    def w(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    net = {"embedding": w(1 << WORD_BITS, EMBEDDED) * 0.1, "attention": w(2 * HIDDEN), "out": w(2 * HIDDEN), "out_bias": np.float32(0)}
    for side in (0, 1):
        net |= {f"input{side}": w(4 + EMBEDDED, 3 * HIDDEN), f"recurrent{side}": w(HIDDEN, 3 * HIDDEN), f"bias{side}": np.zeros(3 * HIDDEN, np.float32)}
    return net


def _texts_with(buckets: np.ndarray, owner: np.ndarray, label: np.ndarray, size: int) -> np.ndarray:
    """How many toxic texts, and how many texts at all, hold each bucket."""
    seen = np.sort(owner * size + buckets)
    seen = seen[np.diff(seen, prepend=-1) > 0]
    return np.stack([np.bincount(seen % size, label[seen // size], size), np.bincount(seen % size, minlength=size)])


def _marks(counts: np.ndarray, share: float) -> np.ndarray:
    """How far each count of toxic texts exceeds the expected one, in standard deviations over 4."""
    toxic, all_ = counts
    expected = all_ * share
    z = (toxic - expected) / np.sqrt(expected * (1 - share) + 0.5)
    return (np.clip(z, -4, 12) / 4 * (all_ > 2)).astype(np.float32)


def _parts(texts: list[str], size: int = 200) -> list[Texts]:
    """Few texts at a time, since their hashes take many times their own space."""
    return [Texts.of(texts[i : i + size]) for i in range(0, len(texts), size)]


def train(sample: pd.DataFrame, rounds: int = 6, steps: int = 150, rate: float = 0.01, seed: int = 1) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` (0 or 1) rows; every sixth text only calibrates the score.

    With fewer than ``100`` toxic texts all serve for training and the score stays as it is.
    """
    rng = np.random.default_rng(seed)
    label = sample["label"].to_numpy(dtype=np.float32)
    held = (np.arange(len(sample)) % 6 == 5) & (label.sum() >= 100)
    fit, y = _parts(list(sample["text"][~held])), label[~held]
    word_counts, gram_counts, start = np.zeros((2, 1 << WORD_BITS)), np.zeros((2, 1 << GRAM_BITS)), 0
    for texts in fit:
        own, prefix = y[start : start + len(texts)], texts.prefix()
        start += len(texts)
        words = texts.words(prefix)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        word_counts += _texts_with((words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), owner, own, 1 << WORD_BITS)
        owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
        grams = [texts.ngrams(n, prefix, GRAM_BITS) for n in GRAMS]
        gram_counts += _texts_with(np.concatenate(grams), np.concatenate([owner[: len(g)] for g in grams]), own, 1 << GRAM_BITS)
    share = float(y.mean()) if len(y) else 0.0
    model = ToxicityModel(new_network(rng), _marks(word_counts, share), _marks(gram_counts, share))
    if not 0 < share < 1:
        return model
    # The padding row of each part goes; one is added behind the last word of all.
    parts = [model.inputs(texts) for texts in fit]
    inputs = np.concatenate([*[p[0][:-1] for p in parts], np.zeros((1, 4), np.float32)])
    buckets = np.concatenate([*[p[1][:-1] for p in parts], [0]])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))])
    del parts
    at, owner = windows(bounds)
    z = inputs[at][:, :, 0].max(1) + inputs[at][:, :, 2].max(1)
    first = {k: np.zeros_like(v) for k, v in model.net.items()}
    second = {k: np.zeros_like(v) for k, v in model.net.items()}
    n = 0
    for _ in range(rounds):
        order = np.lexsort((-z, owner))
        place = np.arange(len(order)) - np.searchsorted(owner, owner[order])
        # A toxic text vouches for its worst window only; a clean text for all, of which the worst teach most.
        worst = order[np.where(y[owner[order]] > 0, place < 1, place < 3)]
        groups = [worst[y[owner[worst]] == c] for c in (0, 1)]
        for _ in range(steps):
            part = np.concatenate([rng.choice(g, 96) for g in groups])
            x, real = model.batch(inputs, buckets, at[part])
            logit, state = forward(model.net, x, real)
            error = ((_sigmoid(logit) - y[owner[part]]) / len(part)).astype(np.float32)
            grad, by_x = backward(model.net, x, real, state, error)
            grad["embedding"] = np.zeros_like(model.net["embedding"])
            np.add.at(grad["embedding"], buckets[at[part].T], by_x[:, :, 4:] * real[:, :, None])
            n += 1
            for k, g in grad.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                move = first[k] / (1 - 0.9**n) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-6)
                # Late steps are small, and embeddings fade unless many texts agree on them.
                now = rate * (1 - n / (rounds * steps + 1))
                model.net[k] = (model.net[k] * (1 - 0.3 * now * (k == "embedding")) - now * move).astype(np.float32)
        z = model.window_logits(inputs, buckets, at)
    _calibrate(model, sample, held, label)
    return model


def _calibrate(model: ToxicityModel, sample: pd.DataFrame, held: np.ndarray, label: np.ndarray) -> None:
    """Fit scale and shift of the final logit to the texts held back from training."""
    if len(set(label[held])) < 2:
        return
    p = np.concatenate([model.scores(texts) for texts in _parts(list(sample["text"][held]))])
    p = np.clip(p, 1e-6, 1 - 1e-6)
    z = np.log(p / (1 - p))
    best = np.inf
    for scale in (0.3, 0.5, 0.7, 1.0, 1.4):
        for shift in np.arange(-5, 5.1, 0.5):
            q = 1 / (1 + np.exp(-(scale * z + shift)))
            loss = -np.mean(np.where(label[held] > 0, np.log(q + 1e-9), np.log(1 - q + 1e-9)))
            if loss < best:
                best, model.scale, model.shift = loss, scale, shift


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every row; null texts are scored as empty ones."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(model.scores(texts).astype(float))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
