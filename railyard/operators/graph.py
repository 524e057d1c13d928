"""Connected components of the stop network.

Stops are nodes; consecutive stops of any journey are joined by an undirected
edge, so a stop id served by two lines links their networks.  Components are
found with the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped ``min`` and a join over the edge table, no component is ever gathered
into one task, and the rounds converge to stars centred on each component's
smallest node in O(log^2 n) rounds.  Every round's edge table is checkpointed
to the shared checkpoint folder, so lineage stays short and a lost executor
recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.skew import salted_join
from railyard.sources.tables import scratch_root


def _canonical(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Edges as (u, v) with u > v, self-loops and repeats removed."""
    return (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    mins = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    linked = salted_join(both.where(F.col("y") > F.col("x")), mins, ["x"], spread_by=["y"])
    return linked.select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("u").agg(F.min("v").alias("m"))
    to_min = (
        salted_join(e, mins, ["u"], spread_by=["v"])
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )
    return to_min.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has one edge, to a root: a node that has no edge to a smaller one."""
    several = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("u")
    inner = e.select(F.col("v").alias("u")).distinct().join(e.select("u").distinct(), "u", "left_semi")
    return several.unionByName(inner).limit(1).count() == 0


def component_links(edges: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 200) -> DataFrame:
    """``node`` and ``component_id`` (smallest node of its component) of every node that isn't the smallest."""
    scratch_root(edges.sparkSession)
    e = _canonical(edges, a, b).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(edges: DataFrame, nodes: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 200) -> DataFrame:
    """``node``, ``component_id`` (smallest node of its component) and ``component_size``.

    ``nodes`` has a ``node`` column listing every node, including those without
    edges, which form components of their own.
    """
    e = component_links(edges, a, b, max_rounds)
    labels = nodes.select("node").distinct().join(e.select("node", F.col("component_id").alias("root")), "node", "left")
    labelled = labels.select("node", F.coalesce("root", "node").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("node", "component_id", "component_size")
