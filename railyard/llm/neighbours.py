"""Nearest neighbours by largest inner product, with an adaptive scan of dimensions.

A random rotation spreads every inner product evenly over the dimensions.  Vectors are
dealt to lists by the centre of the nearest direction, and a query scans the lists of its
nearest centres.  It reads candidates by blocks of columns: after each block, a test on
the partial product abandons those that can hardly come closer than the neighbours found
so far.  The test allows for the lengths of both vectors, so long vectors don't blunt it.
Survivors are scored exactly.

Lists are cut into blocks of bounded size, and so are the queries of a list, so a
list that holds a large share of all vectors is shared between many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.storage import stored

#: Columns read between two tests, and how many standard deviations a test allows for chance.
COLUMNS, DEVIATIONS = 16, 3.5
#: Vectors in a list, on average; vectors and queries that meet in one group; queries that are scanned together.
LIST_VECTORS, BLOCK_VECTORS, BLOCK_QUERIES, TOGETHER = 4000, 8000, 2000, 256


@dataclass
class Index:
    """Directions of the lists' centres in rotated space, and the rotation."""

    centres: np.ndarray
    rotation: np.ndarray

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.rotation

    def nearest(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Numbers of the ``count`` centres in the nearest directions from each row, nearest first."""
        return np.argsort(-directions(rows) @ self.centres.T, axis=1, kind="stable")[:, :count]


def directions(rows: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled by their largest part first, so that no square is out of range."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)
    return rows / np.maximum(np.sqrt((rows**2).sum(1, keepdims=True)), np.finfo(float).tiny)


def fit(sample: np.ndarray, lists: int, seed: int = 1, rounds: int = 8) -> Index:
    """Centres by k-means on the directions of a sample of the vectors."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    rows = directions(sample @ rotation)
    index = Index(rows[rng.permutation(len(rows))[:lists]], rotation)
    for _ in range(rounds):
        own = np.concatenate([index.nearest(rows[i : i + 4096], 1)[:, 0] for i in range(0, len(rows), 4096)])
        total = np.zeros_like(index.centres)
        np.add.at(total, own, rows)
        index.centres = np.where(np.abs(total).sum(1, keepdims=True) > 0, directions(total), index.centres)
    return index


def valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector can be compared: no nulls, finite, not zero."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       sample_rows: int = 20_000, probe_share: float = 0.9) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    The score is the inner product in double precision; ties go to the smaller id, and a
    query is never its own neighbour.  All valid vectors are indexed.  Only the centres
    are fitted on a sample of at most ``sample_rows`` vectors.  A query scans the lists of
    the nearest ``probe_share`` of all centres, and further ones until these hold more than
    ``k`` vectors; with a share of 1 only the tests on partial products can miss a
    neighbour.  Vectors of another dimension than most of the sample take no part.  Of
    repeated query ids only the smallest vector is asked for; repeated rows of
    ``vectors`` are neighbours of their own.
    """
    spark = vectors.sparkSession
    base, asked = valid_vectors(vectors, id_col, vector_col), valid_vectors(queries, id_col, vector_col)
    asked = asked.groupBy("id").agg(F.min("vector").alias("vector"))
    kind = base.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, vec_id {kind}, score double"
    sample = base.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()["vector"]
    if sample.empty:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    width = int(sample.map(len).mode()[0])
    base, asked = base.where(F.size("vector") == width), asked.where(F.size("vector") == width)
    rows = np.stack([v for v in sample if len(v) == width])
    lists = int(np.clip(base.count() // LIST_VECTORS, 1, min(1024, len(rows))))
    index = fit(rows, lists)
    dealt = stored(base.mapInArrow(_dealer(index, 1), f"id {kind}, vector array<double>, list int"), "vector-lists")
    # One number per list, whatever the count of vectors.
    sizes = np.zeros(lists, np.int64)
    for row in dealt.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    probes = stored(asked.mapInArrow(_dealer(index, max(1, math.ceil(probe_share * lists)), sizes, k + 1),
                                     f"id {kind}, vector array<double>, list int"), "query-lists")
    load = np.zeros(lists, np.int64)
    for row in probes.groupBy("list").count().collect():
        load[row["list"]] = row["count"]
    rows, columns = (F.element_at(F.lit((-(-np.maximum(n, 1) // size)).tolist()), F.col("list") + 1)
                     for n, size in ((sizes, BLOCK_VECTORS), (load, BLOCK_QUERIES)))

    def grid(side: DataFrame, own: str, other: str, parts, against) -> DataFrame:
        return side.withColumn(own, F.pmod(F.xxhash64("id"), parts)).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), against - 1)))

    keys = ["list", "row", "column"]
    left = grid(dealt, "row", "column", rows, columns.cast("long")).groupBy(*keys)
    right = grid(probes, "column", "row", columns, rows.cast("long")).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_scanner(index, k), schema)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _dealer(index: Index, probes: int, sizes: np.ndarray | None = None, least: int = 0):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = index.rotated(_matrix(batch.column("vector")))
            if sizes is None:
                owner, lists = np.arange(len(rows)), index.nearest(rows, 1)[:, 0]
            else:
                order = index.nearest(rows, len(index.centres))
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                owner, place = np.nonzero((np.arange(order.shape[1]) < probes) | (before < least))
                lists = order[owner, place]
            for lo in range(0, len(owner), 10_000):
                part = pa.array(owner[lo : lo + 10_000])
                yield pa.RecordBatch.from_arrays([batch.column("id").take(part), batch.column("vector").take(part),
                                                  pa.array(lists[lo : lo + 10_000], pa.int32())], names=["id", "vector", "list"])

    return run


def _scanner(index: Index, k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if vectors.num_rows and queries.num_rows:
            ids, exact = vectors["id"].to_numpy(), _matrix(vectors["vector"])
            rows = ColumnBlocks(index.rotated(exact))
            asked, names = _matrix(queries["vector"]), queries["id"].to_numpy()
            for lo in range(0, len(asked), TOGETHER):
                some = asked[lo : lo + TOGETHER]
                owner, near = rows.scan(index.rotated(some), k + 1)
                other = ids[near] != names[lo + owner]
                owner, near = owner[other], near[other]
                score = np.concatenate([(exact[near[i : i + 50_000]] * some[owner[i : i + 50_000]]).sum(1) for i in range(0, len(near), 50_000)] or [[]])
                order = np.lexsort((ids[near], -score, owner))
                owner, near, score = owner[order], near[order], score[order]
                top = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
                out.append((names[lo + owner[top]], ids[near[top]], score[top]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        types = [vectors.schema.field("id").type] * 2 + [pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    return run


class ColumnBlocks:
    """Rotated vectors cut into blocks of columns."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows, self.width = rows, rows.shape[1]
        self.lengths = np.sqrt((rows**2).sum(1))

    def scan(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row that may be among the query's ``k`` nearest, ties included; sorted by query."""
        count = len(self.rows)
        if count <= 4 * k:
            return np.repeat(np.arange(len(queries)), count), np.tile(np.arange(count), len(queries))
        # The first block ranks the rows; the full products of the best set the bound to beat.
        partial = queries[:, :COLUMNS] @ self.rows[:, :COLUMNS].T
        first = np.argpartition(-partial, 4 * k - 1, axis=1)[:, : 4 * k]
        best = np.stack([self.rows[f] @ q for f, q in zip(first, queries)])
        bound = np.partition(best, 3 * k, axis=1)[:, 3 * k, None]
        spread = np.sqrt((queries**2).sum(1))[:, None] * self.lengths
        alive = np.arange(count)
        for seen in [*range(COLUMNS, self.width, COLUMNS), self.width]:
            if seen > COLUMNS:
                at = slice(seen - COLUMNS if seen < self.width else (self.width - 1) // COLUMNS * COLUMNS, seen)
                partial += queries[:, at] @ self.rows[alive, at].T
            # A product of at least the bound has this share of it in the columns seen, give or take chance.
            share = seen / self.width
            chance = DEVIATIONS * np.sqrt(share * (1 - share) / self.width) + 1e-12
            partial[partial < bound * share - chance * spread] = -np.inf
            wanted = (partial > -np.inf).any(axis=0)
            alive, partial, spread = alive[wanted], partial[:, wanted], spread[:, wanted]
        owner, place = np.nonzero(partial > -np.inf)
        return owner, alive[place]
