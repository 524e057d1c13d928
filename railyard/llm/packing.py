"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become token ids, each ended by an end id, and only those longer than a
sequence are cut.  Packing is hierarchical:

1. Every task packs its own pieces best-fit: the longest first, each into the
   fullest bin that still has room.
2. Nearly full bins are final sequences.  Underfull bins become items themselves,
   which fewer tasks pack again, together with those of other tasks.
3. That repeats until one small task holds all that is left, or until a round
   saves next to nothing because the remaining items don't fit each other.

A task packs a bounded number of items at a time, and an item carries the list of
its pieces, so no round needs a join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.hashing import slices
from railyard.llm.storage import stored

#: Items that are packed together; a round has one task for about so many.
ITEMS = 100_000


def tokenized_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit) of every document.

    A document is its text's token ids without special tokens, then ``end_id``; null
    texts count as empty.  It is cut every ``capacity`` ids, so only the last piece may
    be shorter.  ``tokenizer`` is a tokenizers JSON file whose tokens never span white
    space, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    ``keep`` names columns of ``docs`` that its pieces carry along.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(path)
        for batch in batches:
            for part, texts in slices(batch, "text", 1 << 20):
                ids, bounds = known.encode(texts, end_id)
                sizes = np.diff(bounds)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[owner] - start, capacity)
                # Pieces lie one after the other, so their ends cut the whole batch's bytes.
                cuts = pa.array(4 * np.concatenate([[0], np.cumsum(length)]), pa.int64())
                data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, cuts.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), data.cast(pa.binary()), *[part.column(c).take(pa.array(owner)) for c in keep]],
                    names=["id", "piece", "start", "length", "ids", *keep])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *keep)
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary{kept}").withColumnRenamed("id", id_col)


@cache
def _word_ids(path: str) -> "_WordIds":
    """One cache for all tasks of a worker process."""
    return _WordIds(path)


class _WordIds:
    """Token ids of words, each distinct word encoded once; starts anew after ``limit`` words."""

    def __init__(self, path: str, limit: int = 2_000_000) -> None:
        from tokenizers import Tokenizer

        # One thread: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.clear()

    def clear(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text followed by ``end_id``, and their bounds."""
        # Letters and punctuation are always tokens apart, which leaves fewer distinct words.
        words = texts.words(apart=True)
        if len(self.places) > self.limit:
            self.clear()
        # Special tokens are matched before lower-casing, so words that may hold one are told apart by case.
        hashes = words.hashes.copy()
        marks = np.flatnonzero((texts.data[:-1] == ord("<")) & (texts.data[1:] == ord("|")))
        for i in set(np.searchsorted(words.starts, marks, side="right") - 1):
            hashes[i] = hash(texts.data[words.starts[i] : words.ends[i]].tobytes()) & (2**64 - 1)
        distinct, first, code = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            raw = texts.data.tobytes()
            strings = [raw[words.starts[j] : words.ends[j]].decode("utf-8", "replace") for j in first[new]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
            self.places = np.insert(self.places, at[new], np.arange(len(new)) + len(self.places))
            self.known = np.insert(self.known, at[new], distinct[new])
            at = np.searchsorted(self.known, distinct)
            self.ids = np.concatenate([self.ids, np.array(list(chain.from_iterable(found)), np.uint32)])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in found])])
        place = self.places[at][code]
        sizes = self.bounds[place + 1] - self.bounds[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        # Each text's end id moves the ids of later texts by one.
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        bounds = total[words.bounds] + np.arange(len(texts) + 1)
        out = np.full(int(bounds[-1]), end_id, np.uint32)
        step = np.arange(total[-1]) - np.repeat(total[:-1], sizes)
        out[np.repeat(total[:-1] + text, sizes) + step] = self.ids[np.repeat(self.bounds[place], sizes) + step]
        return out, bounds


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the fullest bin with room for it."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0  # bit r is set while some bin has r ids of room
    bins = np.empty(len(sizes), np.int64)
    count = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = open_ >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
        else:
            left, at, count = capacity, count, count + 1
        bins[i] = at
        left -= size
        if left:
            room[left].append(at)
            open_ |= 1 << left
    return bins


def packed_pieces(pieces: DataFrame, capacity: int = 2048, order_by: str | None = None) -> DataFrame:
    """``pieces``, as :func:`tokenized_pieces` gives them, with ``sequence_id`` and ``offset``.

    Each row gets a number of its own when it is written, so that repeated and null ids stay apart.
    With ``order_by``, a column of ``pieces``, sequences are numbered in its order, each by where
    its longest piece stands.
    """
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = pack(numbered, capacity, "_row").select("_row", "sequence_id", "offset")
    if order_by is None:
        return numbered.join(placed, "_row").drop("_row")
    stands = placed.join(numbered.select("_row", "length", F.struct(order_by, "piece", "_row").alias("at")), "_row")
    first = stands.groupBy("sequence_id").agg(F.max(F.struct("length", "at")).alias("longest"))
    numbers = stored(first.orderBy("longest.at").select("sequence_id", F.monotonically_increasing_id().alias("_number")), "sequences")
    placed = placed.join(numbers, "sequence_id").select("_row", F.col("_number").alias("sequence_id"), "offset")
    return numbered.join(placed, "_row").drop("_row")


def pack(pieces: DataFrame, capacity: int = 2048, id_col: str = "doc_id", nearly_full: float = 0.99) -> DataFrame:
    """``id_col``, ``piece``, ``length``, ``sequence_id`` and ``offset`` of every piece, in few full sequences.

    ``pieces`` has ``id_col``, ``piece`` and ``length`` (1 to ``capacity``); equal rows
    are packed each on their own.  Pieces of a sequence lie gapless from offset 0.
    """
    spark = pieces.sparkSession
    kind = pieces.schema[id_col].dataType.simpleString()
    member = f"struct<id: {kind}, piece: int, length: bigint, offset: bigint>"
    schema = f"sequence_id long, fill long, members array<{member}>"
    full = int(nearly_full * capacity)
    items = pieces.select(
        F.lit(0).cast("long").alias("sequence_id"), F.col("length").cast("long").alias("fill"),
        F.array(F.struct(F.col(id_col).alias("id"), F.col("piece").cast("int").alias("piece"),
                         F.col("length").cast("long").alias("length"), F.lit(0).cast("long").alias("offset"))).alias("members"),
    )
    done, last, round_ = None, None, 0
    while True:
        bins = stored(items.mapInArrow(_packer(capacity, round_), schema), f"packed-{round_}")
        left = bins.where(F.col("fill") < full).count()
        tasks = -(-left // ITEMS)
        if left == 0 or last is not None and (last[1] == 1 or left > 0.98 * last[0]):
            done = bins if done is None else done.unionByName(bins)
            break
        final = bins.where(F.col("fill") >= full)
        done = final if done is None else done.unionByName(final)
        items, last, round_ = bins.where(F.col("fill") < full).repartition(tasks), (left, tasks), round_ + 1
    return done.select("sequence_id", F.explode("members").alias("m")).select(
        F.col("m.id").alias(id_col), "m.piece", "m.length", "sequence_id", "m.offset")


def _packer(capacity: int, round_: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A sequence's number holds its round, its task and its place there.
        number = (round_ << 56) + (TaskContext.get().partitionId() << 32)
        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= ITEMS:
                packed = _merge(held, capacity, number)
                number += packed.num_rows
                yield from packed.to_batches(max_chunksize=5000)
                held, count = [], 0
        if count:
            yield from _merge(held, capacity, number).to_batches(max_chunksize=5000)

    return run


def _merge(held: list[pa.RecordBatch], capacity: int, number: int) -> pa.Table:
    """Pack items, each a list of pieces, into bins with the lists of all their pieces."""
    table = pa.Table.from_batches(held).combine_chunks()
    sizes, lists = table["fill"].to_numpy(), table["members"].combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    fills = np.bincount(bins, sizes).astype(np.int64)
    before = np.cumsum(sizes[order]) - sizes[order]
    base = before - np.repeat(np.cumsum(fills) - fills, np.bincount(bins))
    starts = lists.offsets.to_numpy()[:-1].astype(np.int64) - lists.offsets[0].as_py()
    counts = np.diff(lists.offsets.to_numpy())[order]
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    flat = lists.flatten().take(pa.array(np.repeat(starts[order], counts) + step))
    offset = flat.field("offset").to_numpy() + np.repeat(base, counts)
    members = pa.StructArray.from_arrays([flat.field("id"), flat.field("piece"), flat.field("length"), pa.array(offset)],
                                         names=["id", "piece", "length", "offset"])
    cuts = np.concatenate([[0], np.cumsum(np.bincount(bins[order], np.diff(lists.offsets.to_numpy())[order]))]).astype(np.int32)
    return pa.table([pa.array(number + np.arange(len(fills))), pa.array(fills), pa.ListArray.from_arrays(pa.array(cuts), members)],
                    names=["sequence_id", "fill", "members"])
