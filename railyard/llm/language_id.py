"""Language identification by averaged subword embeddings and a linear softmax.

Every 2-, 3- and 4-byte run of a text is a subword.  Its hash picks one row of an
embedding table; a text is the mean of its rows, and a linear softmax gives one
probability per language.  Table and softmax are trained together by stochastic
gradient descent on spans of many lengths, so that short texts work too.  Texts
held back from training calibrate the softmax temperature, so that a probability
says how often such a prediction is right; one that is more likely wrong than
right is rejected.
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

BITS, WIDTH, SIZES = 15, 16, (2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: Texts) -> np.ndarray:
        """One row per text: a calibrated probability for each language; 0 if the model knows none."""
        if self.languages == [UNKNOWN]:
            return np.zeros((len(texts), 1))
        return _softmax(self.logits(texts) / self.temperature)

    def logits(self, texts: Texts) -> np.ndarray:
        # The softmax is linear, so the mean of the projected rows equals the projected mean.
        return _means(texts, self.table @ self.weights) + self.bias


def train(sample: pd.DataFrame, spans: int = 4, steps: int = 400, rate: float = 0.6, seed: int = 1) -> LanguageModel:
    """Fit a model on ``text`` and ``label`` rows; every fifth text calibrates it.

    Without any row the model knows no language, and accepts no text.
    """
    if sample.empty:
        return LanguageModel([UNKNOWN], np.zeros((1 << BITS, WIDTH), np.float32), np.zeros((WIDTH, 1), np.float32), np.zeros(1, np.float32))
    rng = np.random.default_rng(seed)
    languages = sorted(sample["label"].unique())
    target = sample["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int)
    held = np.arange(len(sample)) % 5 == 4
    texts = [t.encode() for t in sample["text"]]
    pieces, labels = [], []
    for i in np.flatnonzero(~held):
        for _ in range(spans):
            size = int(2 ** rng.uniform(4, 9))
            at = int(rng.integers(0, max(1, len(texts[i]) - size + 1)))
            pieces.append(texts[i][at : at + size])
            labels.append(target[i])
    k = max(1, len(languages))
    model = LanguageModel(languages, rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32), np.zeros((WIDTH, k), np.float32), np.zeros(k, np.float32))
    model.weights += rng.normal(0, 0.1, model.weights.shape).astype(np.float32)
    labels = np.array(labels, dtype=int)
    for step in range(steps):
        part = rng.integers(0, len(pieces), 64)
        ids, owner, counts = _subwords(_joined([pieces[i] for i in part]))
        share = 1 / np.maximum(counts, 1)
        mean = np.stack([np.bincount(owner, model.table[ids, d], len(part)) for d in range(WIDTH)], 1) * share[:, None]
        error = _softmax(mean @ model.weights + model.bias)
        error[np.arange(len(part)), labels[part]] -= 1
        now = rate * (1 - step / steps) / len(part)
        back = (error @ model.weights.T) * share[:, None]
        model.weights -= (now * mean.T @ error).astype(np.float32)
        model.bias -= (now * error.sum(0)).astype(np.float32)
        # The mean spreads a text's gradient over all its subwords; the factor undoes that.
        np.subtract.at(model.table, ids, (50 * now * back)[owner].astype(np.float32))
    if held.any():
        _calibrate(model, Texts.of(list(sample["text"][held])), target[held])
    return model


def _calibrate(model: LanguageModel, texts: Texts, target: np.ndarray) -> None:
    z = model.logits(texts)
    rows = np.arange(len(target))
    loss = {t: -np.log(_softmax(z / t)[rows, target] + 1e-9).mean() for t in (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)}
    model.temperature = min(loss, key=loss.get)


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
            min_probability: float = 0.5) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (its probability) and ``accepted`` for every row.

    Null texts and texts without a letter get ``und``, score 0, and are not accepted,
    nor is a prediction whose probability is below ``min_probability``.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                p = model.probabilities(texts)
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                best = p.max(1) * letters
                names = np.where(letters, np.array(model.languages, dtype=object)[p.argmax(1)], UNKNOWN)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names, pa.string()), pa.array(best.astype(float)),
                     pa.array(letters & (best >= min_probability))], names=["id", "lang_pred", "score", "accepted"])

    found = rows.mapInArrow(score, f"id {kind}, lang_pred string, score double, accepted boolean")
    return found.withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_probability: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of the model's languages by :func:`predict`'s rule."""
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text_col):
                yield part.filter(pa.array(model.probabilities(texts).max(1) >= min_probability))

    return docs.where(letters).mapInArrow(keep, docs.schema)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _joined(pieces: list[bytes]) -> Texts:
    return Texts(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in pieces])]))


def _subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of each subword, and the subwords of each text."""
    prefix = texts.prefix()
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    ids, owners = [], []
    for n in SIZES:
        grams = texts.ngrams(n, prefix, BITS)
        inside = owner[: len(grams)] == owner[n - 1 :] if len(grams) else np.zeros(0, bool)
        ids.append(grams[inside])
        owners.append(owner[: len(grams)][inside])
    owner = np.concatenate(owners)
    return np.concatenate(ids), owner, np.bincount(owner, minlength=len(texts))


def _means(texts: Texts, table: np.ndarray) -> np.ndarray:
    """Mean embedding of each text's subwords; zeros for a text without any."""
    out, prefix = np.zeros((len(texts), table.shape[1])), texts.prefix()
    sizes = np.diff(texts.offsets)
    some = np.flatnonzero(sizes)
    starts = texts.offsets[some]
    columns = np.ascontiguousarray(table.T)
    for n in SIZES:
        grams = texts.ngrams(n, prefix, BITS)
        across = [texts.offsets[1:] - k for k in range(1, n)]  # runs that reach into the next text
        across = np.concatenate([at[at >= texts.offsets[:-1]] for at in across])
        for d, column in enumerate(columns):
            values = np.zeros(len(texts.data), np.float32)
            values[: len(grams)] = column[grams]
            values[across] = 0
            if len(some):
                out[some, d] += np.add.reduceat(values, starts)
    counts = sum(np.maximum(sizes - n + 1, 0) for n in SIZES)
    return out / np.maximum(counts, 1)[:, None]
