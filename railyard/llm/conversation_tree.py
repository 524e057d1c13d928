"""The tree of conversation openings: which turns conversations share from their start, and what sharing saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by their
turns, so the members of a node stand together.  Each task packs its stretch of them into
double-array tries: turns get dense numbers, the child of node ``s`` by turn ``t`` lies at
``BASE[s] + t``, and ``CHECK`` there names ``s``.  Visiting the trie from its leaves up
gives the totals of all nodes.

Only nodes on the first or last path of a trie may have members in the next one.  Those
two paths go on, with the totals gathered so far, and are sorted and packed again, until a
single trie holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored

#: The least number of paths in a trie, however long they are, so that every round leaves far fewer.
TRIE_PATHS = 64
TURN_BYTES = 16
TOTALS = ("n_convs", "first", "n_children", "n_leaves", "saved_tokens")
_NONE = np.iinfo(np.int64).max
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (``turn``, a digest of role and text; ``words``) of every conversation in ``turns``.

    Turns are ordered by ``turn``, null first, and equal ones by their digest.  A null role
    or text is empty.  Rows with a null ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["digest"].alias("turn"), t["words"].alias("words"))).alias("turns"))


def opening_tree(sequences: DataFrame, trie_turns: int = 200_000) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on, as :func:`turn_sequences` gives them.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` that of its parent;
    ``depth`` counts turns and ``n_convs`` members.  ``n_leaves`` counts the nodes without
    children in the subtree.  ``saved_tokens`` adds up, over the subtree, the words of each
    node's last turn for every member but one.  ``ends_sha256`` is the SHA-256 of the
    members that end here, ascending and comma-joined.  A conversation without turns is a
    member of the root alone.  A table without conversations has no nodes.

    A trie holds about ``trie_turns`` turns.  A conversation's digests, 16 bytes a turn,
    must fit one row.
    """
    path = F.unhex(F.array_join(F.transform("turns.turn", lambda t: F.hex(t)), ""))
    # Copies become one row per block of ids, so that many copies make few rows and no long list.
    copies = sequences.select(path.alias("path"), F.col("turns.words").alias("words"), "conv_id").groupBy(
        "path", F.floor(F.col("conv_id") / 4096).alias("block")).agg(
        F.first("words").alias("words"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first"),
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    paths = stored(copies, "conversation-paths")
    schema = (f"node binary, parent binary, {_NODE}, path binary, words array<int>, ends array<string>, "
              + ", ".join(f"{t} array<long>" for t in (f"path_{t}" for t in TOTALS)))
    done, start = None, True
    while True:
        turns, count = paths.agg(F.coalesce(F.sum(F.length("path") / TURN_BYTES + 1), F.lit(0)), F.count(F.lit(1))).first()
        tasks = max(1, min(int(turns // trie_turns), count // TRIE_PATHS))
        last = tasks == 1
        dealt = paths.coalesce(1) if last else paths.repartitionByRange(tasks, "path")
        dealt = dealt.sortWithinPartitions("path", *(["block"] if start else []))
        built = stored(dealt.mapInArrow(_builder(start, last, trie_turns), schema), "conversation-nodes")
        nodes = built.where("path is null").select("node", "parent", *[c.split()[0] for c in _NODE.split(", ")])
        done = nodes if done is None else done.unionByName(nodes)
        if last:
            break
        paths, start = built.where("path is not null").select("path", "words", "ends", *[f"path_{t}" for t in TOTALS]), False
    columns = [c.split()[0] for c in _NODE.split(", ")]
    if start:
        return done.select(columns)
    # Nodes whose parent was still open when they were done find it among the nodes of later rounds.
    open_ = done.where("parent is not null").drop("parent_conv_id", "node")
    parents = done.where("node is not null").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return done.where("parent is null").select(columns).unionByName(open_.join(parents, "parent").select(columns))


class DoubleArray:
    """A double-array trie of sorted distinct paths; ``slots`` has the node of every path at every depth."""

    def __init__(self, turns: np.ndarray, lengths: np.ndarray) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self.free = 1
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.slots = np.zeros(self.starts[-1], np.int64)
        self.levels = [np.zeros(1, np.int64)]
        first_turn = self.starts[:-1] - np.arange(len(lengths))
        active, depth = np.flatnonzero(lengths > 0), 1
        while len(active):
            state, turn = self.slots[self.starts[active] + depth - 1], turns[first_turn[active] + depth - 1]
            # Paths are sorted, so those with the same node and turn stand together.
            new = np.ones(len(active), bool)
            new[1:] = (state[1:] != state[:-1]) | (turn[1:] != turn[:-1])
            self._add_children(state[new], turn[new])
            slot = self.base[state] + turn
            self.slots[self.starts[active] + depth] = slot
            self.levels.append(slot[new])
            active, depth = active[lengths[active] > depth], depth + 1

    def _add_children(self, parents: np.ndarray, turns: np.ndarray) -> None:
        edges = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1], [True]]))
        counts = np.diff(edges)
        for lo in edges[:-1][counts > 1]:
            hi = lo + counts[np.searchsorted(edges, lo)]
            self._place(parents[lo], np.sort(turns[lo:hi]))
        only = edges[:-1][counts == 1]
        self._reserve(self.free + 2 * len(only) + int((self.check[self.free :] >= 0).sum()))
        room = np.flatnonzero(self.check[self.free :] < 0)[: len(only)] + self.free
        self.base[parents[only]], self.check[room] = room - turns[only], parents[only]
        self._advance()

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Find a base that puts all turns into free places: among the first gaps, or else behind all places."""
        gaps = np.flatnonzero(self.check[self.free : self.free + 256] < 0) + self.free - turns[0]
        gaps = gaps[gaps + turns[-1] < len(self.check)]
        fits = np.flatnonzero((self.check[gaps[:, None] + turns] < 0).all(axis=1)) if len(gaps) * len(turns) < 100_000 else []
        if len(fits):
            base = gaps[fits[0]]
        else:
            base = int(np.flatnonzero(self.check >= 0)[-1]) + 1 - turns[0]
            self._reserve(int(base + turns[-1]) + 1)
        self.base[parent], self.check[base + turns] = base, parent
        self._advance()

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _advance(self) -> None:
        while self.free < len(self.check) and self.check[self.free] >= 0:
            ahead = self.check[self.free : self.free + 1024] < 0
            self.free += int(ahead.argmax()) if ahead.any() else len(ahead)


def _builder(start: bool, last: bool, trie_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for path in _copies(batches) if start else _carried(batches):
            if turns >= trie_turns and len(held) >= TRIE_PATHS and not last:
                yield from _nodes(held, last, start)
                held, turns = [], 0
            # Paths that two tries had in common come once from each.
            if held and held[-1][0] == path[0]:
                held[-1] = _added(held[-1], path)
            else:
                held.append(path)
                turns += len(path[1]) + 1
        if held:
            yield from _nodes(held, last, start)

    return run


def _copies(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Distinct paths as (path, words, totals per depth, digests of ends per depth); blocks of copies are joined."""
    held = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("path", "words", "n_convs", "first", "ids")]
        for path, words, count, first, ids in zip(*columns):
            if held and held[0] == path:
                held[2], held[3] = held[2] + count, min(held[3], first)
                held[4].update(b"," + ids.encode())
            else:
                if held:
                    yield _ended(*held)
                held = [path, words, count, first, hashlib.sha256(ids.encode())]
    if held:
        yield _ended(*held)


def _ended(path: bytes, words: list[int], count: int, first: int, ids) -> tuple:
    totals = np.zeros((len(TOTALS), len(words) + 1), np.int64)
    totals[1] = _NONE
    totals[:2, -1] = count, first
    return path, words, totals, [None] * len(words) + [ids.hexdigest()]


def _carried(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["path"], row["words"], np.array([row[f"path_{t}"] for t in TOTALS], np.int64), row["ends"]


def _added(a: tuple, b: tuple) -> tuple:
    totals = a[2] + b[2]
    totals[1] = np.minimum(a[2][1], b[2][1])
    return a[0], a[1], totals, [x or y for x, y in zip(a[3], b[3])]


def _nodes(held: list[tuple], last: bool, start: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one trie and, unless it is the last, its two outer paths with the totals of open nodes."""
    lengths = np.array([len(p[1]) for p in held])
    digests = np.frombuffer(b"".join(p[0] for p in held), f"V{TURN_BYTES}")
    _, turns = np.unique(digests.view("<u8").reshape(-1, 2), axis=0, return_inverse=True) if len(digests) else (None, np.zeros(0, np.int64))
    trie = DoubleArray(turns.reshape(-1), lengths)
    size = len(trie.check)
    totals = np.zeros((len(TOTALS), size), np.int64)
    totals[1] = _NONE
    flat = np.concatenate([p[2] for p in held], axis=1)
    for i in (0, 2, 3, 4):
        np.add.at(totals[i], trie.slots, flat[i])
    np.minimum.at(totals[1], trie.slots, flat[1])
    words = np.zeros(size, np.int64)
    words[trie.slots] = np.concatenate([np.concatenate([[0], p[1]]) for p in held])
    ends = {s: e for s, e in zip(trie.slots.tolist(), (e for p in held for e in p[3])) if e}
    outer = [trie.slots[trie.starts[i] : trie.starts[i + 1]] for i in (0, len(held) - 1)]
    open_ = np.zeros(size, bool)
    if not last:
        open_[np.concatenate(outer)] = True
    for level in trie.levels[:0:-1]:
        level = level[~open_[level]]
        parent = trie.check[level]
        totals[3, level] += totals[2, level] == 0
        totals[4, level] += (totals[0, level] - 1) * words[level]
        for i, value in ((0, totals[0, level]), (2, 1), (3, totals[3, level]), (4, totals[4, level])):
            np.add.at(totals[i], parent, value)
        np.minimum.at(totals[1], parent, totals[1, level])
    if last:
        totals[3, 0] += totals[2, 0] == 0
    # Nodes that other tries may ask for, or whose parents are open, are named by the digest of their turns.
    names = {}
    if not (start and last):
        every = [trie.slots[a:b] for a, b in zip(trie.starts, trie.starts[1:])]
        for path, slots in zip((held[0], held[-1]), outer) if start else zip(held, every):
            digest = hashlib.sha256()
            for depth, slot in enumerate(slots.tolist()):
                if depth:
                    digest.update(path[0][TURN_BYTES * (depth - 1) : TURN_BYTES * depth])
                if slot not in names:
                    names[slot] = digest.digest()
    empty = hashlib.sha256(b"").hexdigest()
    for depth, level in enumerate(trie.levels):
        level = level[~open_[level]]
        parent = trie.check[level]
        waits = open_[parent] & (depth > 0)
        for lo in range(0, len(level), 10_000):
            some = slice(lo, lo + 10_000)
            at, above, wait = level[some], parent[some], waits[some]
            yield _batch(len(at), {
                "node": pa.array([None if start else names[s] for s in at.tolist()], pa.binary()),
                "parent": pa.array([names[s] if w else None for s, w in zip(above.tolist(), wait.tolist())], pa.binary()),
                "conv_id": pa.array(totals[1, at]), "depth": pa.array(np.full(len(at), depth)),
                "parent_conv_id": pa.array(totals[1, above], mask=wait | (depth == 0)), "n_convs": pa.array(totals[0, at]),
                "n_children": pa.array(totals[2, at]), "n_leaves": pa.array(totals[3, at]), "saved_tokens": pa.array(totals[4, at]),
                "ends_sha256": pa.array([ends.get(s, empty) for s in at.tolist()], pa.string())})
    if not last:
        # A node on both paths hands its totals on once.
        seen = np.isin(outer[1], outer[0])
        for path, slots, again in ((held[0], outer[0], np.zeros(len(outer[0]), bool)), (held[-1], outer[1], seen)):
            if again.all():
                continue
            rest = np.where(again, 0, totals[:, slots])
            rest[1] = np.where(again, _NONE, totals[1, slots])
            yield _batch(1, {
                "path": pa.array([path[0]], pa.binary()), "words": pa.array([path[1]], pa.list_(pa.int32())),
                "ends": pa.array([[None if a else ends.get(s) for s, a in zip(slots.tolist(), again)]], pa.list_(pa.string())),
                **{f"path_{t}": pa.array([row], pa.list_(pa.int64())) for t, row in zip(TOTALS, rest)}})


_LONGS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_TYPES = ({"node": pa.binary(), "parent": pa.binary()} | dict.fromkeys(_LONGS, pa.int64())
          | {"ends_sha256": pa.string(), "path": pa.binary(), "words": pa.list_(pa.int32()), "ends": pa.list_(pa.string())}
          | {f"path_{t}": pa.list_(pa.int64()) for t in TOTALS})


def _batch(rows: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(rows, t)) for n, t in _TYPES.items()], names=list(_TYPES))
