"""Passages that occur more than once, found with suffix arrays and cut out of the texts.

A window is a string of ``width`` bytes inside one text.  A byte goes if a window over it
also starts anywhere else.

1. The smallest hash among the short strings in a window marks it.  Neighbouring windows
   mostly share their mark, and together they make one stretch of text.  Equal windows
   have equal marks, so only stretches with the same mark can hold equal windows.
2. Marks that occur once are dropped.  Equal stretches are counted and kept once.
3. The stretches are dealt to shards by their marks.  A window reaches over half of its
   remaining bytes on one side of its mark, so a stretch that shares neither side with
   another one is done.  Each shard sorts all suffixes of the others by induced sorting,
   and common prefixes of at least ``width`` bytes show the windows that occur again.
4. A mark whose stretches would fill more than a shard is split: its stretches are treated
   as texts of their own, with marks of twice the length.  Marks as long as a window belong
   to equal windows only, so this ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.hashing import Texts, mix, slices
from railyard.llm.storage import stored
from railyard.llm.suffix_arrays import common_prefixes, suffix_array

#: Bytes of a mark at first, and windows that are marked at a time.
MARK_BYTES, STEP = 32, 1 << 16
_PLACE = np.uint64((1 << 20) - 1)
KEY = ["text_a", "text_b"]


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 200,
                           shard_bytes: int = 4_000_000) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary: the bytes left) of every row.

    A byte is removed if it lies in a string of ``width`` UTF-8 bytes that also starts
    elsewhere, in the same text or another.  Strings never cross texts, may overlap, and
    are judged on the input.  Null texts are empty.  Repeated rows count as texts of their
    own, so both lose what they share.  A suffix array holds about ``shard_bytes`` bytes.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumns({"text_a": F.xxhash64("id"), "text_b": F.xxhash64("text", "id")})
    found = repeated_windows(rows.select(*KEY, "text"), width, shard_bytes)
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.join(found, KEY, "left").select("id", "text", "ranges").mapInArrow(
        _cutter(width), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def repeated_windows(texts: DataFrame, width: int, shard_bytes: int, mark_bytes: int = MARK_BYTES) -> DataFrame:
    """``text_a``, ``text_b`` and ``ranges`` (``first``, ``last``): starts of all windows that occur more than once.

    ``texts`` has a two-part key and a binary ``text``.  Rows with equal keys hold equal
    texts and count as several.  Texts without such windows have no row.
    """
    mark_bytes = min(mark_bytes, width)
    marks = stored(texts.mapInArrow(_marker(width, mark_bytes),
                                    "text_a long, text_b long, start long, windows int, ahead int, mark long, stretch long"), "marks")
    # One row for each distinct stretch, with one place where it stands.
    stretches = stored(marks.groupBy("mark", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY, "start", "windows", "ahead")).alias("at")), "stretches")
    again = stretches.groupBy("mark").agg(F.sum("copies").alias("n"), F.sum(F.col("at.windows") + width).alias("bytes"))
    again = again.where("n > 1").select("mark", (F.col("bytes") > shard_bytes).alias("heavy"))
    places = stretches.join(again, "mark").groupBy("at.text_a", "at.text_b").agg(
        F.collect_list(F.struct("at.start", "at.windows", "at.ahead", "mark", "stretch", "copies", "heavy")).alias("places"))
    held = stored(texts.join(places, KEY).mapInArrow(
        _stretch_texts(width), "mark long, stretch long, ahead int, copies long, heavy boolean, text binary"), "stretch-texts")
    light = held.where("not heavy")
    size, heavy = held.agg(F.sum(F.when(~F.col("heavy"), F.length("text"))), F.max("heavy")).first()
    shards = light.repartition(1 + (size or 0) // shard_bytes, "mark").sortWithinPartitions("mark")
    schema = "mark long, stretch long, ranges array<struct<first: long, last: long>>"
    found = shards.mapInArrow(_shard_sorter(width, mark_bytes, shard_bytes), schema)
    if heavy:
        split = held.where("heavy")
        finer = repeated_windows(split.select(F.col("mark").alias("text_a"), F.col("stretch").alias("text_b"), "text"),
                                 width, shard_bytes, 2 * mark_bytes)
        whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.length("text") - width).cast("long").alias("last")))
        found = found.unionByName(finer.withColumnsRenamed({"text_a": "mark", "text_b": "stretch"})).unionByName(
            split.where("copies > 1").select("mark", "stretch", whole.alias("ranges")))
    found = stored(found, "repeated-stretches")
    moved = F.transform("ranges", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    return marks.join(found, ["mark", "stretch"]).groupBy(*KEY).agg(F.flatten(F.collect_list(moved)).alias("ranges"))


def _marker(width: int, mark_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                for lo in range(0, len(texts.data), STEP):
                    start, windows, ahead, mark, stretch = mark_windows(texts, lo, lo + STEP, width, mark_bytes)
                    owner = np.searchsorted(texts.offsets, start, side="right") - 1
                    keys = [rows.column(k).take(pa.array(owner)) for k in KEY]
                    yield pa.RecordBatch.from_arrays(
                        [*keys, pa.array(start - texts.offsets[owner]), pa.array(windows, pa.int32()), pa.array(ahead, pa.int32()), pa.array(mark), pa.array(stretch)],
                        names=[*KEY, "start", "windows", "ahead", "mark", "stretch"])

    return run


def mark_windows(texts: Texts, lo: int, hi: int, width: int, mark_bytes: int) -> tuple[np.ndarray, ...]:
    """Start, windows, bytes ahead of the mark, mark and hash of each stretch of windows from ``lo`` to ``hi``."""
    part = Texts(texts.data[lo : hi + width - 1], np.array([0, min(hi + width - 1, len(texts.data)) - lo]))
    count = len(part.data) - width + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 5
    # Windows that would cross into the next text are left out.
    edges = texts.offsets[np.searchsorted(texts.offsets, lo, side="right") : np.searchsorted(texts.offsets, hi + width)] - lo
    crossing = np.zeros(count + 1, np.int64)
    np.add.at(crossing, np.clip(edges - width + 1, 0, count), 1)
    np.add.at(crossing, np.clip(edges, 0, count), -1)
    inside = np.cumsum(crossing[:-1]) == 0
    prefix = part.prefix(exact=True)
    hashes = part.ngrams(mark_bytes, prefix, 64).view(np.uint64)
    # Of equal hashes the first counts, wherever the window stands.
    least, reach, span = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), width - mark_bytes + 1, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:count], least[reach - span :][:count])
    chosen = (least & _PLACE).view(np.int64)
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (chosen[1:] != chosen[:-1])
    start = np.flatnonzero(first)
    windows = np.flatnonzero(last) - start + 1
    return (start + lo, windows, chosen[start] - start, hashes[chosen[start]].view(np.int64),
            part.ranges(prefix, start, windows + width - 1).view(np.int64))


def _stretch_texts(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in slices(batch, "text"):
                places = rows.column("places")
                owner = np.repeat(np.arange(len(places)), np.diff(places.offsets.to_numpy()))
                flat = places.flatten()
                texts, at = rows.column("text"), -1
                out = []
                for row, start, windows in zip(owner.tolist(), flat.field("start").to_pylist(), flat.field("windows").to_pylist()):
                    if row != at:
                        text, at = texts[row].as_buffer(), row
                    out.append(text[start : start + windows + width - 1])
                names = ["mark", "stretch", "ahead", "copies", "heavy"]
                for lo in range(0, len(out), 10_000):
                    part = flat.slice(lo, 10_000)
                    yield pa.RecordBatch.from_arrays([*(part.field(n) for n in names), pa.array([b.to_pybytes() for b in out[lo : lo + 10_000]], pa.binary())],
                                                     names=[*names, "text"])

    return run


def _shard_sorter(width: int, mark_bytes: int, shard_bytes: int):
    """Sort the suffixes of whole marks, about ``shard_bytes`` at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for rows, _ in slices(batch, "text"):
                marks = rows.column("mark").to_numpy()
                cut = int(np.searchsorted(marks, marks[-1]))
                ended = held and held[-1].column("mark")[-1].as_py() != marks[0]
                if size >= shard_bytes and (cut or ended):
                    if cut:
                        held.append(rows.slice(0, cut))
                    yield _shared_ranges(held, width, mark_bytes)
                    held, size, rows = [], 0, rows.slice(cut)
                held.append(rows)
                size += rows.column("text").nbytes
        if held:
            yield _shared_ranges(held, width, mark_bytes)

    return run


def _shared_ranges(held: list[pa.RecordBatch], width: int, mark_bytes: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).combine_chunks()
    texts = table["text"].combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    plain = Texts.from_arrow(texts)
    offsets, sizes = plain.offsets, np.diff(plain.offsets)
    again = np.repeat(table["copies"].to_numpy() > 1, sizes)
    some = share_a_side(plain, table["ahead"].to_numpy(), width, mark_bytes)
    again[np.repeat(some, sizes)] |= shared_windows(Texts.from_arrow(texts.filter(pa.array(some))), width)
    # A text's last width - 1 bytes start no window.
    starts_window = np.ones(len(again), bool)
    tail = offsets[1:, None] - np.arange(1, width)[None, :]
    starts_window[tail[tail >= 0]] = False
    again &= starts_window
    edges = np.diff(np.concatenate([[0], again.view(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    owner = np.searchsorted(offsets, first, side="right") - 1
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    ranges = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(first - offsets[owner]), pa.array(last - offsets[owner])], names=["first", "last"]))
    some = pa.array(np.diff(bounds) > 0)
    return pa.RecordBatch.from_arrays([table["mark"].combine_chunks().filter(some), table["stretch"].combine_chunks().filter(some), ranges.filter(some)],
                                      names=["mark", "stretch", "ranges"])


def share_a_side(texts: Texts, ahead: np.ndarray, width: int, mark_bytes: int) -> np.ndarray:
    """True for stretches with the same bytes as another one on one side of their mark, over half of a window's rest."""
    prefix, starts = texts.prefix(exact=True), texts.offsets[:-1]
    half = (width - mark_bytes + 1) // 2
    out = np.zeros(len(texts), bool)
    for long, shift in ((ahead >= half, half), (np.diff(texts.offsets) - ahead >= mark_bytes + half, 0)):
        rows = np.flatnonzero(long)
        side = texts.ranges(prefix, (starts + ahead)[rows] - shift, np.full(len(rows), mark_bytes + half))
        _, code, count = np.unique(side, return_inverse=True, return_counts=True)
        out[rows[count[code] > 1]] = True
    return out


def shared_windows(texts: Texts, width: int) -> np.ndarray:
    """For each byte of all texts in a row, if the window from there on also starts elsewhere."""
    size, count = len(texts.data), len(texts)
    if not size:
        return np.zeros(0, bool)
    # UTF-8 has no byte above 244: 2 is added to each, 1 ends each text and 0 ends them all.
    joined = np.ones(size + count + 1, np.uint8)
    place = np.arange(size) + np.repeat(np.arange(count), np.diff(texts.offsets))
    joined[place], joined[-1] = texts.data + 2, 0
    before, common = common_prefixes(joined, suffix_array(joined))
    far = np.flatnonzero(common >= width)
    again = np.zeros(len(joined), bool)
    again[far] = again[before[far]] = True
    return again[place]


def _cutter(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in slices(batch, "text", 1 << 22):
                texts, ranges = rows.column("text"), rows.column("ranges")
                removed, spans, kept = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), {}
                for i in np.flatnonzero(ranges.is_valid().to_numpy(zero_copy_only=False)).tolist():
                    found = ranges[i].values
                    lo, hi = merged(found.field("first").to_numpy(), found.field("last").to_numpy() + width)
                    text = texts[i].as_buffer()
                    removed[i], spans[i] = (hi - lo).sum(), len(lo)
                    gaps = zip([0, *hi.tolist()], [*lo.tolist(), len(text)])
                    kept[i] = b"".join(text[a:b].to_pybytes() for a, b in gaps)
                if kept:
                    changed = np.zeros(len(rows), bool)
                    changed[list(kept)] = True
                    left = pc.replace_with_mask(texts, pa.array(changed), pa.array(list(kept.values()), texts.type))
                else:
                    left = texts
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(removed), pa.array(spans), left],
                    names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def merged(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching ranges as one; the rest as they are, in order."""
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], np.maximum.accumulate(hi[order])
    apart = np.append(True, lo[1:] > hi[:-1])
    return lo[apart], hi[np.append(apart[1:], True)]
