"""Vectorised hashing of the words, word runs and byte n-grams of many texts at once.

A batch of texts is one UTF-8 byte buffer with offsets, as Arrow stores it.
A prefix sum of a polynomial over the bytes gives the 64-bit hash of any byte
range by one subtraction, so no Python object is made per word.  Batches are
cut by size between texts, so memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_P = 0x9E3779B97F4A7C15 | 1
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_RUN = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165], dtype=np.uint64)
#: A 64-bit value for each byte value, the same in every process.
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: White space between words: space, tab, newline, vertical tab, form feed, carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: ASCII letters 1, common punctuation marks 2, all others 4.
_KINDS = np.full(256, 4, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[list(b'.,;:!?()"')] = 2
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0..n-1 and those of its inverse modulo 2**64."""
    if not _powers or len(_powers["p"]) < n:
        size = max(n, SLICE_BYTES + 1)
        for key, base in (("p", _P), ("inv", pow(_P, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["p"][:n], _powers["inv"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Texts as one byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` (null texts are empty)."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: list[str | None]) -> "Texts":
        return Texts.from_arrow(pa.array(texts, pa.string()))

    @staticmethod
    def from_arrow(column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        return Texts(raw[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix(self, exact: bool = False) -> np.ndarray:
        """Prefix sums of the polynomial over the bytes, A-Z lower-cased unless ``exact``."""
        power, _ = _power(len(self.data))
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[self.data if exact else _LOWER[self.data]] * power, out=out[1:])
        return out

    def ranges(self, prefix: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The 64-bit hash of each byte range."""
        _, inverse = _power(len(self.data) + 1)
        return mix((prefix[starts + lengths] - prefix[starts]) * inverse[starts] + lengths.astype(np.uint64))

    def words(self, prefix: np.ndarray | None = None, apart: bool = False) -> "Words":
        """All words in order: runs without white space, compared with A-Z lower-cased.

        With ``apart``, a word also ends where an ASCII letter meets a punctuation mark.
        """
        prefix = self.prefix() if prefix is None else prefix
        n = len(self.data)
        solid = ~_SPACE[self.data]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = solid[:-1], solid[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before[edges], after[edges - 1] = False, False
        if apart:
            kind = _KINDS[self.data]
            cuts = np.flatnonzero(kind[1:] + kind[:-1] == 3) + 1
            before[cuts], after[cuts - 1] = False, False
        starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
        _, inverse = _power(n + 1)
        values = (prefix[ends] - prefix[starts]) * inverse[starts]
        return Words(mix(values + (ends - starts).astype(np.uint64)), starts, ends, np.searchsorted(starts, self.offsets))

    def ngrams(self, n: int, prefix: np.ndarray, bits: int) -> np.ndarray:
        """A ``bits``-bit hash of the ``n`` bytes from each position on; the last ``n - 1`` positions are left out."""
        if len(self.data) < n:
            return np.zeros(0, np.int64)
        _, inverse = _power(len(self.data))
        values = (prefix[n:] - prefix[:-n]) * inverse[: len(self.data) - n + 1]
        values += np.uint64(n)
        values *= _M1
        values >>= np.uint64(64 - bits)
        return values.view(np.int64)


@dataclass
class Words:
    """Hashes and byte ranges of the words of many texts; text ``i`` owns ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def shingle_sets(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct hashes of ``n``-word shingles of each text, flat, with bounds.

        A text with fewer than ``n`` words, but at least one, has one shingle:
        its whole word sequence.  A text without words has none.
        """
        counts = np.diff(self.bounds)
        total = len(self.hashes)
        runs = np.zeros(total, np.uint64)
        for k in range(min(n, total)):
            runs[: total - k] += self.hashes[k:] * _RUN[k]
        per_text = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
        owner = np.repeat(np.arange(len(counts)), per_text)
        first = np.repeat(self.bounds[:-1], per_text)
        at = first + np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        values = runs[at] if total else runs
        for i in np.flatnonzero((counts > 0) & (counts < n)):
            lo, hi = self.bounds[i], self.bounds[i + 1]
            whole = (self.hashes[lo:hi] * _RUN[: hi - lo]).sum(dtype=np.uint64) + np.uint64(hi - lo)
            values[np.searchsorted(owner, i)] = whole
        values = mix(values)
        order = np.lexsort((values, owner))
        values, owner = values[order], owner[order]
        keep = np.ones(len(values), bool)
        keep[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        values, owner = values[keep], owner[keep]
        return values, np.searchsorted(owner, np.arange(len(counts) + 1))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch between rows into parts of about ``limit`` text bytes, each with its texts."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            piece = batch.slice(lo, hi - lo)
            yield piece, Texts.from_arrow(piece.column(column))
