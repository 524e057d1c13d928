"""Text quality scores by a factorisation machine.

A text's features are its hashed words, statistics of its structure and its
declared length.  Statistics and length are cut into bins, each a feature of its
own.  Every feature has a weight and a short vector; the score adds the weights
and all pairwise products of vectors.  With ``s`` the sum of the vectors and ``q``
the sum of their squares, all pairs together are ``(s * s - q) / 2``, so a text is
scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.hashing import Texts, slices

BITS, WIDTH, BINS = 15, 6, 16
#: Byte classes whose share of a text is a statistic: letters, digits, symbols, stops, capitals, line ends.
_CLASSES = [
    [i for i in range(256) if chr(i).isascii() and chr(i).isalpha() or i >= 128],
    list(b"0123456789"), list(b"#*$%&|<>{}[]~^=\\_@"), list(b".,;:!?"), list(range(65, 91)), [10],
]


def structure(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Statistics of each text's structure, its words' buckets, and the bounds of its words."""
    words = texts.words()
    sizes, counts = np.diff(texts.offsets), np.diff(words.bounds)
    columns = []
    for members in _CLASSES:
        total = np.zeros(len(texts.data) + 1, np.int32)
        np.cumsum(np.isin(np.arange(256), members)[texts.data], out=total[1:])
        columns.append((total[texts.offsets[1:]] - total[texts.offsets[:-1]]) / np.maximum(sizes, 1))
    _, distinct = words.shingle_sets(1)
    same = np.zeros(len(words.hashes) + 1)
    np.cumsum(words.hashes[1:] == words.hashes[:-1], out=same[1:-1])
    same[-1] = same[-2] if len(same) > 1 else 0
    repeats = same[np.maximum(words.bounds[1:] - 1, words.bounds[:-1])] - same[words.bounds[:-1]]
    columns += [sizes / np.maximum(counts, 1), np.diff(distinct) / np.maximum(counts, 1), repeats / np.maximum(counts, 1),
                counts.astype(float)]
    return np.stack(columns, 1), (words.hashes >> np.uint64(64 - BITS)).astype(np.int64), words.bounds


@dataclass
class QualityModel:
    """Feature weights and vectors (one table), and the bin edges of the statistics."""

    table: np.ndarray
    bias: float
    edges: np.ndarray

    def features(self, texts: Texts, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the table for the words and, one per statistic, for the bins; the words' bounds and values.

        ``lengths`` holds the declared length of each text, or NaN where there is none.
        """
        stats, buckets, bounds = structure(texts)
        stats = np.column_stack([stats, lengths])
        bins = np.stack([np.searchsorted(e, stats[:, i], side="right") for i, e in enumerate(self.edges)], 1)
        bins[:, -1] = np.where(np.isnan(lengths), BINS, bins[:, -1])
        rows = (1 << BITS) + np.arange(bins.shape[1]) * (BINS + 1) + bins
        return buckets, rows, bounds, 1 / np.sqrt(np.maximum(np.diff(bounds), 1))

    def logits(self, texts: Texts, lengths: np.ndarray) -> np.ndarray:
        buckets, rows, bounds, value = self.features(texts, lengths)
        out = np.full(len(texts), self.bias) + self.table[rows, 0].sum(1)
        some = np.flatnonzero(np.diff(bounds))
        for k in range(WIDTH + 1):
            column = np.ascontiguousarray(self.table[:, k])
            word = column[buckets]
            total, squares = np.zeros(len(texts)), np.zeros(len(texts))
            if len(some):
                total[some] = np.add.reduceat(word, bounds[some]) * value[some]
                squares[some] = np.add.reduceat(word * word, bounds[some]) * value[some] ** 2
            if k == 0:
                out += total
            else:
                bin_ = column[rows]
                out += ((total + bin_.sum(1)) ** 2 - squares - (bin_**2).sum(1)) / 2
        return out


def train(sample: pd.DataFrame, epochs: int = 6, rate: float = 0.05, seed: int = 1) -> QualityModel:
    """Fit a model on the columns ``text``, ``label`` (0 or 1) and ``n_chars`` by adaptive gradient descent."""
    rng = np.random.default_rng(seed)
    lengths = sample["n_chars"].to_numpy(dtype=float)
    # Few texts at a time, since their hashes take many times their own space.
    starts = range(0, max(len(sample), 1), 200)
    parts = [(Texts.of(list(sample["text"][i : i + 200])), lengths[i : i + 200]) for i in starts]
    stats = np.column_stack([np.concatenate([structure(texts)[0] for texts, _ in parts]), lengths])
    known = np.where(np.isnan(stats), 0, stats)
    edges = np.quantile(known, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T if len(sample) else np.zeros((stats.shape[1], BINS - 1))
    size = (1 << BITS) + stats.shape[1] * (BINS + 1)
    table = rng.normal(0, 0.02, (size, WIDTH + 1)).astype(np.float32)
    table[:, 0] = 0
    model = QualityModel(table, 0.0, edges)
    buckets, rows, bounds, value = zip(*(model.features(*part) for part in parts))
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for b in bounds]))])
    buckets, rows, value = np.concatenate(buckets), np.concatenate(rows), np.concatenate(value)
    y = sample["label"].to_numpy(dtype=float)
    # Both labels weigh the same, whatever their shares in the sample.
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if len(y) else y
    past = np.full(table.shape, 1e-4, np.float32)
    epochs = max(epochs, 20_000 // max(len(y), 1))  # a small sample is seen more often
    for _ in range(epochs if 0 < y.sum() < len(y) else 0):
        order = rng.permutation(len(y))
        for lo in range(0, len(order), 64):
            part = order[lo : lo + 64]
            ids = np.concatenate([np.r_[buckets[bounds[i] : bounds[i + 1]], rows[i]] for i in part])
            counts = np.diff(bounds)[part]
            x = np.concatenate([np.r_[np.full(n, value[i]), np.ones(rows.shape[1])] for i, n in zip(part, counts)])[:, None]
            owner = np.repeat(np.arange(len(part)), counts + rows.shape[1])
            starts = np.searchsorted(owner, np.arange(len(part)))
            fed = table[ids] * x
            total = np.add.reduceat(fed, starts)
            squares = np.add.reduceat(fed * fed, starts)
            z = model.bias + total[:, 0] + ((total**2 - squares)[:, 1:]).sum(1) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[part]) * weight[part] / len(part)
            by = (total[owner] - fed) * x
            by[:, :1] = x
            used, at = np.unique(ids, return_inverse=True)
            by *= error[owner][:, None]
            grad = np.stack([np.bincount(at, by[:, k], len(used)) for k in range(WIDTH + 1)], 1) + 1e-5 * table[used]
            past[used] += grad**2
            table[used] -= rate * grad / np.sqrt(past[used])
            model.bias -= rate * error.sum()
    return model


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
          length_col: str = "n_chars") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every row; null texts are scored as empty ones."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                lengths = part.column("length").to_numpy(zero_copy_only=False)
                p = 1 / (1 + np.exp(-np.clip(model.logits(texts, lengths), -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(p)], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(length_col).cast("double").alias("length"))
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
