"""Near-duplicate documents by bottom-k sketches of their word shingles.

1. One hash function orders all shingles.  Each text keeps the ``RETAINED``
   smallest hashes of its shingle set; two sets with a Jaccard similarity of 0.8
   share none of them with a probability of about 0.2 ** 8 = 3e-6.
2. Texts with equal sets form one class, and one member stands for it.
3. An inverted list per retained hash and size band holds the classes that may
   be similar.  Sets whose sizes differ by more than the similarity allows never
   share a band.  Lists with equal members are kept once.
4. Long lists first lose the members that can't be similar to any other: a
   shingle that only one text has is in no intersection, so a text with many of
   them has no partner, whatever passage it shares with others.
5. Inside a list, the overlap of the union's smallest hashes estimates the
   similarity and filters; the full sets then confirm each link exactly.  A list
   gives the edges of a spanning forest, never all of its pairs.
6. Long lists are cut into blocks, each with the list's most central member.
   Members that come to share its component need not meet one another; the few
   others then meet every block.
7. Connected components over all edges label the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.hashing import Texts, mix, slices
from railyard.llm.storage import stored
from railyard.operators.graph import component_links
from railyard.operators.skew import salted_join

#: Hashes kept for the inverted lists.
RETAINED = 8
#: Smallest hashes of each set that estimate a union's similarity inside a list.
SKETCH = 64
#: Classes and shingles that one block of a long list holds on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 700, 500_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Label every document with its group of near duplicates.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word
    shingles (A-Z lower-cased, split at white space) is at least ``percent`` %.
    Returns ``id_col``, ``n_shingles`` (size of the set), ``component_id`` (smallest
    id reachable over links) and ``kept`` (true for that document).

    A shorter text has one shingle, its whole word sequence.  Null texts and texts
    without words have an empty set and are linked with nothing.  A row with a null
    id takes the component of equal texts, if there is one, and is kept otherwise.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = stored(
        docs.mapInArrow(_sketcher(words), f"id {id_type}, n_shingles long, set_a long, set_b long, retained array<long>"),
        "sketches",
    )
    classes = stored(
        sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"),
             F.first("retained").alias("retained")),
        "set-classes",
    )
    lists = stored(_shared_lists(classes, percent), "shared-hash-lists")
    members = stored(_possible_members(docs, lists, words, percent), "possible-members")

    def links(groups: DataFrame) -> DataFrame:
        return (
            groups.join(docs, "id").repartition("list").sortWithinPartitions("list", "id")
            .mapInArrow(_linker(words, percent), f"a {id_type}, b {id_type}").distinct()
        )

    near = component_links(stored(links(_blocks(members)), "links-inside-blocks"))
    across = links(stored(_unsettled(members, near), "unsettled-members"))
    links_found = stored(near.select(F.col("node").alias("a"), F.col("component_id").alias("b")).unionByName(across), "near-duplicate-links")
    components = component_links(links_found)
    labels = (
        classes.join(components.withColumnRenamed("node", "id"), "id", "left")
        .where("copies > 1 or component_id is not null")
        .select("set_a", "set_b", F.coalesce("component_id", "id").alias("component_id"))
    )
    return salted_join(sketches.drop("retained"), labels, ["set_a", "set_b"], ["id"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.col("component_id").isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without the near duplicates of another row: one document of each group stays."""
    labels = near_duplicates(docs, id_col, text_col, words, percent)
    dropped = labels.where("not kept").select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")


def _block_count(texts: str, shingles: str) -> Column:
    return F.ceil(F.greatest(F.col(texts) / BLOCK_TEXTS, F.col(shingles) / BLOCK_SHINGLES)).cast("int")


def _own_block(id_col: str, blocks: str, salt: int = 2) -> Column:
    return F.pmod(F.xxhash64(id_col, F.lit(salt)), F.col(blocks)).cast("int")


def _shared_lists(classes: DataFrame, percent: int) -> DataFrame:
    """``list``, ``id``, ``set_a`` and ``n`` of the classes in each inverted list, its ``smallest`` set and ``blocks``."""
    entries = classes.select("id", "set_a", "n", F.explode("retained").alias("hash"))
    shared = entries.groupBy("hash").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("hash")
    # Similar sets have sizes within the factor 100 / percent, so they meet in the band of the larger one.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent + 1e-9))).cast("int")
    entries = salted_join(entries, shared, ["hash"], ["id"], "left_semi").select(
        "id", "set_a", "n", "hash", F.explode(F.array(band, band + 1)).alias("band")
    ).select("id", "set_a", "n", F.xxhash64("hash", "band").alias("list"))
    lists = entries.groupBy("list").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"), F.min("n").alias("smallest"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members_a"),
        F.sum(F.xxhash64("id", F.lit(1)).cast("decimal(20,0)")).alias("members_b"),
    ).where("size > 1")
    lists = lists.groupBy("size", "shingles", "smallest", "members_a", "members_b").agg(F.min("list").alias("list")).select(
        "list", "smallest", _block_count("size", "shingles").alias("blocks")
    )
    return salted_join(entries, lists, ["list"], ["id"])


def _possible_members(docs: DataFrame, lists: DataFrame, words: int, percent: int) -> DataFrame:
    """``list``, ``id``, ``n``, ``blocks`` and ``centre``: long lists without the members that can't have a partner.

    Two sets of ``n`` and ``m`` shingles need ``percent * (n + m) / (100 + percent)`` common ones.
    A set has at most those in common that some other text of a long list has too.  The centre is
    the member with the smallest part of shingles of its own.
    """
    long = lists.where("blocks > 1")
    wanted = stored(long.select("id").distinct(), "ids-of-long-lists")
    owners = docs.join(wanted, "id", "left_semi").mapInArrow(_owners(words), "shingle long, set_a long")
    alone = (
        owners.groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last")).where("set_a = last")
        .groupBy("set_a").agg(F.count(F.lit(1)).alias("alone"))
    )
    partner = F.greatest("smallest", F.ceil(F.col("n") * percent / 100))
    possible = stored(
        long.join(alone, "set_a", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
        .where((100 + percent) * (F.col("n") - F.col("alone")) >= percent * (F.col("n") + partner))
        .select("list", "id", "n", "alone"),
        "members-with-partners",
    )
    sizes = possible.groupBy("list").agg(
        F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"),
        F.min_by("id", F.struct(F.col("alone") / F.col("n"), "id")).alias("centre"),
    ).where("size > 1").select("list", "centre", _block_count("size", "shingles").alias("blocks"))
    columns = ["list", "id", "n", "blocks", "centre"]
    short = lists.where("blocks = 1").withColumn("centre", F.lit(None).cast(lists.schema["id"].dataType))
    return salted_join(possible, sizes, ["list"], ["id"]).select(*columns).unionByName(short.select(*columns))


def _blocks(members: DataFrame) -> DataFrame:
    """``list`` and ``id``: each list's blocks, with the centre of a long list in every one of them."""
    own = members.select("id", F.xxhash64("list", _own_block("id", "blocks")).alias("list"))
    centres = members.where("blocks > 1 and id = centre").select(
        "id", "list", _own_block("id", "blocks").alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    ).where("block != own")
    return own.unionByName(centres.select("id", F.xxhash64("list", "block").alias("list")))


def _unsettled(members: DataFrame, near: DataFrame) -> DataFrame:
    """``list`` and ``id``: groups in which the members outside their centre's component meet all others of the list."""
    roots = near.select(F.col("node").alias("id"), "component_id")
    long = members.where("blocks > 1").join(roots, "id", "left").withColumn("root", F.coalesce("component_id", "id"))
    centres = long.where("id = centre").select("list", F.col("root").alias("settled"))
    long = salted_join(long, centres, ["list"], ["id"]).select("list", "id", "n", "blocks", (F.col("root") != F.col("settled")).alias("open"))
    sizes = long.where("open").groupBy("list").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"))
    long = salted_join(long, sizes.select("list", _block_count("size", "shingles").alias("open_blocks")), ["list"], ["id"])

    def upto(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    every = long.select("id", "list", upto("open_blocks").alias("x"), _own_block("id", "blocks").alias("y"))
    open_ = long.where("open").select("id", "list", _own_block("id", "open_blocks", 3).alias("x"), upto("blocks").alias("y"))
    return every.unionByName(open_).select("id", F.xxhash64("list", "x", "y").alias("list")).distinct()


def _checksums(values: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    """One value for each set, whatever the order of its members."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(salt)), out=total[1:])
    return (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)


def _owners(words: int):
    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, "text"):
                values, bounds = texts.words().shingle_sets(words)
                sets = np.repeat(_checksums(values, bounds, 1), np.diff(bounds))
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(sets)], names=["shingle", "set_a"])

    return owners


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in slices(batch, "text"):
                values, bounds = texts.words().shingle_sets(words)
                counts = np.diff(bounds)
                sums = [_checksums(values, bounds, salt) for salt in (1, 2)]
                kept = np.minimum(counts, RETAINED)
                ends = np.cumsum(kept)
                at = np.repeat(bounds[:-1] - (ends - kept), kept) + np.arange(ends[-1] if len(ends) else 0)
                retained = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(values[at].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), pa.array(counts, pa.int64()), pa.array(sums[0]), pa.array(sums[1]), retained],
                    names=["id", "n_shingles", "set_a", "set_b", "retained"])

    return sketch


def _linker(words: int, percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists, ids, texts in _whole_lists(batches):
            values, bounds = texts.words().shingle_sets(words)
            cuts = [0, *(np.flatnonzero(np.diff(lists)) + 1), len(lists)]
            a, b = [], []
            for lo, hi in zip(cuts, cuts[1:]):
                sets = [values[bounds[i] : bounds[i + 1]] for i in range(lo, hi)]
                for i, root in enumerate(link_sets(sets, percent)):
                    if i != root:
                        a.append(lo + i)
                        b.append(lo + root)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a, pa.int64())), ids.take(pa.array(b, pa.int64()))], names=["a", "b"])

    return link


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array, Texts]]:
    """Rows sorted by list, regrouped so that no list is cut; a part holds little more than one batch and one list."""
    held: list[pa.RecordBatch] = []

    def part(rows: list[pa.RecordBatch]):
        table = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        return table.column("list").to_numpy(), table.column("id"), Texts.from_arrow(table.column("text"))

    for batch in batches:
        for rows, _ in slices(batch, "text"):
            lists = rows.column("list").to_numpy()
            cut = int(np.searchsorted(lists, lists[-1]))
            if held and (cut or held[-1].column("list")[-1].as_py() != lists[0]):
                if cut:
                    held.append(rows.slice(0, cut))
                yield part(held)
                held = []
            elif cut:
                yield part([rows.slice(0, cut)])
            held.append(rows.slice(cut))
    if held:
        yield part(held)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each sorted set of hashes, the first member of its component under exact Jaccard links."""
    roots = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        if common and 100 * common >= percent * (sizes.sum() - common):
            roots[1] = 0
        return roots
    # Of the union's smallest hashes, a similar pair shares about `percent` %; five eighths of that is far below by chance.
    shared = _overlaps([s[:SKETCH] for s in sets])
    least = np.minimum(SKETCH, np.maximum(sizes[:, None], sizes[None, :])) * (percent / 160)
    likely = shared >= least
    np.fill_diagonal(likely, False)
    some = np.flatnonzero(likely.any(axis=1))
    if not len(some):
        return roots
    common = _overlaps([sets[i] for i in some])
    linked = (100 * common >= percent * (sizes[some][:, None] + sizes[some][None, :] - common)) & (common > 0)
    open_ = np.ones(len(some), bool)
    for i in range(len(some)):
        if open_[i]:
            reached = np.zeros(len(some), bool)
            reached[i] = True
            front = reached
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            open_ &= ~reached
            roots[some[reached]] = some[i]
    return roots


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of 0/1 matrices over the hashes that occur twice."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(flat, return_inverse=True, return_counts=True)
    column = np.cumsum(count > 1) - 1
    again = count[code] > 1
    owner, code = owner[again], column[code[again]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for lo in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        part = slice(*np.searchsorted(code, [lo, lo + columns]))
        block = np.zeros((len(sets), columns), np.float32)
        block[owner[part], code[part] - lo] = 1
        out += block @ block.T
    return out.astype(np.int64)
