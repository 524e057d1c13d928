"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes.

A suffix is smaller or larger than the one behind it.  Where a smaller one follows a
larger one, a leftmost-smaller substring begins.  These substrings are sorted and named,
and the string of names, less than half as long, is sorted the same way.  Their order then
induces that of all other suffixes in two linear sweeps.

A sweep visits the array in order, and each visited suffix puts the one before it into its
bucket.  Everything up to the first empty place can be visited at once, so a sweep is a
few vectorised steps instead of one step per suffix.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; the text's last value must be 0 and occur nowhere else."""
    size = len(text)
    if size < 3:
        return np.arange(size)[::-1].copy()
    # Small values sort in linear time.
    text = text.astype(np.min_scalar_type(int(text.max())), copy=False)
    # Each value's kind follows from the next different value.
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change + 1] > text[change], True)
    smaller = np.repeat(rises, np.diff(np.concatenate([[-1], change, [size - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(size, bool)
    is_leftmost[leftmost] = True
    order = _induce(text, smaller, leftmost)
    order = order[is_leftmost[order]]
    names = _names(text, leftmost, order)
    rank = np.empty(size, np.int32)
    rank[order] = names
    reduced = rank[leftmost]
    if names[-1] + 1 < len(leftmost):
        order = leftmost[suffix_array(reduced)]
    return _induce(text, smaller, order)


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Equal numbers for equal leftmost-smaller substrings, in their order."""
    length = np.zeros(len(text), np.int64)
    length[leftmost] = np.diff(np.append(leftmost, len(text) - 1)) + 1
    here, there = order[1:], order[:-1]
    same = length[here] == length[there]
    open_, step = np.flatnonzero(same), 0
    while len(open_):
        equal = text[here[open_] + step] == text[there[open_] + step]
        same[open_[~equal]] = False
        step += 1
        open_ = open_[equal & (length[here[open_]] > step)]
    return np.concatenate([[0], np.cumsum(~same)])


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from the given order of the leftmost-smaller ones."""
    size = len(text)
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    larger = np.bincount(text[~smaller], minlength=len(counts))
    out = np.full(size, -1, np.int32)
    places, rows = _deal(text[leftmost], ends - np.bincount(text[leftmost], minlength=len(counts)))
    out[places] = leftmost[rows]
    empty = np.zeros(size + 1, bool)
    starts = ends - counts
    _mark(empty, starts, larger)
    _sweep(text, ~smaller, out, empty, starts)
    # The second sweep sorts the smaller suffixes anew, from the largest down.
    _mark(empty, starts + larger, counts - larger)
    held = np.flatnonzero(empty[:size])
    out[held] = -1
    out[0], empty[0] = size - 1, False
    back = out[::-1]
    flipped = np.append(empty[:size][::-1], False)
    _sweep(text, smaller, back, flipped, size - ends)
    return out


def _mark(flags: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
    """Set the flags of ``counts[i]`` places from ``starts[i]`` on, for every i."""
    steps = np.zeros(len(flags), np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + counts, -1)
    flags[:] = np.cumsum(steps) > 0


def _deal(values: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places for rows that go, in order, to the next free places of their values' buckets, and the rows."""
    rows = values.argsort(kind="stable")
    ordered = values[rows]
    count = len(ordered)
    change = np.ones(count + 1, bool)
    np.not_equal(ordered[1:], ordered[:-1], out=change[1:count])
    edges = change.nonzero()[0]
    first, runs = edges[:-1], edges[1:] - edges[:-1]
    buckets = ordered[first]
    places = np.arange(count) + (free[buckets] - first).repeat(runs)
    free[buckets] += runs
    return places, rows


def _sweep(text: np.ndarray, wanted: np.ndarray, out: np.ndarray, empty: np.ndarray, free: np.ndarray) -> None:
    """Visit ``out`` in order; each suffix puts the one before it, if wanted, into that one's bucket."""
    size, at = len(out), 0
    free = free.copy()
    while at < size:
        stop, span = at, 64
        while stop < size:
            gap = int(empty[stop : stop + span].argmax())
            if empty[stop + gap]:
                stop += gap
                break
            stop, span = min(stop + span, size), span * 4
        before = out[at:stop]
        before = before[before > 0] - 1
        before = before[wanted[before]]
        at = stop
        if not len(before):
            continue
        places, rows = _deal(text[before], free)
        out[places] = before[rows]
        empty[places] = False


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the suffix sorted just before its own, and the bytes both have in common.

    ``text`` holds bytes.  Values are kept by text position: where the bytes before both
    suffixes are equal too, the value is one less than that of the position before, so
    only the other positions are compared, eight bytes at a time.
    """
    size = len(text)
    before = np.empty(size, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    fresh = np.ones(size, bool)
    fresh[1:] = (before[1:] == 0) | (text[:-1] != text[before[1:] - 1])
    fresh[order[0]] = True
    if order[0] + 1 < size:
        fresh[order[0] + 1] = True
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    wide = np.ndarray((size + 8,), "<u8", padded, 0, (1,))
    at = np.flatnonzero(fresh)
    common = np.zeros(size, np.int64)
    open_ = at[at != order[0]]
    while len(open_):
        ahead, behind = open_ + common[open_], before[open_] + common[open_]
        inside = np.minimum(size - ahead, size - behind)
        differ = wide[np.minimum(ahead, size)] ^ wide[np.minimum(behind, size)]
        low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3
        equal = np.minimum(np.where(differ == 0, 8, low), inside)
        common[open_] += equal
        open_ = open_[equal == 8]
    last = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    return before, common[last] - (np.arange(size) - last)
