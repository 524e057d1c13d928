"""Mixing sources in an order that follows target weights closely from the first row on.

Each source's texts are cut into blocks of equal size.  Like a periodic task with a
fair share of one processor, a source of weight ``w`` may run its block ``k`` from
slot ``floor(k / w)`` on and must have run it before slot ``ceil((k + 1) / w)``.
Running the released block with the earliest deadline meets every deadline, so at any
slot a source is less than one block away from its share.

With weights in whole parts of a period, the schedule repeats.  It is computed once
for one period, and every block reads its slot from there.  When a source has no
blocks left, its slots stay empty and the others keep their proportions.  All of this
is DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.storage import stored


def flattened_weights(docs: DataFrame, source_col: str = "source", text_col: str = "text", power: float = 0.7) -> DataFrame:
    """``source`` and ``weight``: each source's characters to the ``power``, which lifts small sources."""
    chars = F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1)
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(chars, F.lit(power)).alias("weight"))


def schedule(weights: DataFrame, period: int = 1000) -> DataFrame:
    """``source``, ``turn``, ``slot``, and the ``turns`` and ``slots`` of a period, by earliest deadline first.

    Every source gets at least one turn.  The whole period is one row's work: its size
    depends on ``period`` and on the number of sources, never on the rows to be mixed.
    """
    turns = F.greatest(F.lit(1), F.round(F.col("weight") / F.sum("weight").over(Window.partitionBy()) * period)).cast("long")
    shares = weights.select("source", turns.alias("turns"))
    one = shares.agg(
        F.array_sort(F.collect_list(F.struct("source", "turns"))).alias("sources"), F.sum("turns").alias("slots")
    ).where("slots > 0")
    state = "struct<run: array<bigint>, order: array<struct<deadline: bigint, source: int, turn: bigint>>>"

    def step(slots: Column, sources: Column):
        def run(state: Column, slot: Column) -> Column:
            waiting = F.transform(sources, lambda s, i: F.struct(
                F.floor(state["run"][i] * slots / s["turns"]).alias("release"),
                F.ceil((state["run"][i] + 1) * slots / s["turns"]).cast("long").alias("deadline"),
                i.cast("int").alias("source"), state["run"][i].alias("turn")))
            first = F.array_min(F.transform(F.filter(waiting, lambda w: w["release"] <= slot),
                                            lambda w: F.struct(w["deadline"], w["source"], w["turn"])))
            # The one-element array gives the chosen block a name, so that it is found once per slot.
            return F.transform(F.array(first), lambda b: F.struct(
                F.transform(state["run"], lambda n, i: F.when(i == b["source"], n + 1).otherwise(n)).alias("run"),
                F.concat(state["order"], F.array(b)).alias("order")).cast(state_type))[0]

        state_type = state
        return run

    start = F.struct(F.transform("sources", lambda s: F.lit(0).cast("long")).alias("run"),
                     F.array().cast("array<struct<deadline: bigint, source: int, turn: bigint>>").alias("order")).cast(state)
    order = F.aggregate(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1), start, step(F.col("slots"), F.col("sources")),
                        lambda s: s["order"])
    return one.select("slots", "sources", F.posexplode(order).alias("slot", "block")).select(
        F.col("sources")[F.col("block.source")]["source"].alias("source"), F.col("block.turn").alias("turn"),
        F.col("slot").cast("long").alias("slot"), F.col("sources")[F.col("block.source")]["turns"].alias("turns"), "slots")


def mixed_positions(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
                    text_col: str = "text", block_chars: int = 100_000, period: int = 1000, parts: int = 1024) -> DataFrame:
    """``id_col``, ``source``, ``block`` (within the source), ``slot`` and ``start`` of every row.

    Sorted by ``slot`` and ``start``, the rows mix the sources to ``weights`` (columns
    ``source`` and ``weight``; by default :func:`flattened_weights`), measured in
    characters.  ``start`` counts the source's characters before the row.  A text that
    is longer than a block takes up the slots of several.  Null texts have no length,
    and a null source is a source like any other.  A source without a weight gets the least
    one given.  No row is dropped or repeated.
    """
    known = flattened_weights(docs, source_col, text_col)
    if weights is None:
        weights = known
    else:
        # Sources that the weights leave out are placed too, with the least weight of all.
        least = weights.agg(F.coalesce(F.min("weight"), F.lit(1.0)).alias("least"))
        given = weights.select(F.col("source").alias("of"), "weight")
        weights = known.select("source").join(given, F.col("source").eqNullSafe(F.col("of")), "left").join(F.broadcast(least), how="cross").select(
            "source", F.coalesce("weight", "least").alias("weight"))
    hashed = F.xxhash64(id_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), hashed.alias("hash"),
                       F.pmod(hashed, F.lit(parts)).alias("part"),
                       (F.coalesce(F.length(text_col), F.lit(0)) + 1).cast("long").alias("size"))
    # Two levels of running sums: over the parts of a source, then inside each part.
    totals = rows.groupBy("source", "part").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("of"), F.col("part").alias("nth"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "part").orderBy("hash", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("nth")))
        .select("id", "source", (F.col("base") + F.col("inside")).alias("start"))
        .withColumn("block", F.floor(F.col("start") / block_chars))
    )
    plan = schedule(weights, period)
    turns = plan.groupBy(F.col("source").alias("of")).agg(F.first("turns").alias("turns"), F.first("slots").alias("slots"),
                                                          F.sort_array(F.collect_list("slot")).alias("at"))
    # The plan has one entry for each slot of a period, whatever the number of rows.
    return placed.join(F.broadcast(turns), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "source", "block",
        (F.floor(F.col("block") / F.col("turns")) * F.col("slots") + F.col("at")[F.pmod("block", "turns").cast("int")]).alias("slot"),
        "start")


def mixed(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source_col: str = "source",
          text_col: str = "text", partitions: int | None = None, place_col: str | None = None, **options: int) -> DataFrame:
    """All rows and columns of ``docs``, sorted over the partitions so that reading in order mixes the sources.

    Stored rows aren't read back in order.  ``place_col`` names a column to add, a number that
    grows along the mix, by which later steps can follow it.
    """
    # Rows are numbered as they are written, so that repeated and null ids stay apart.
    row, columns = "_mixing_row", docs.columns
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    places = mixed_positions(numbered, weights, row, source_col, text_col, **options).select(
        row, F.col("slot").alias("_mixing_slot"), F.col("start").alias("_mixing_start"))
    count = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["_mixing_slot", "_mixing_start"]
    ordered = numbered.join(places, row).repartitionByRange(count, *order).sortWithinPartitions(*order).select(*columns)
    return ordered.withColumn(place_col, F.monotonically_increasing_id()) if place_col else ordered
