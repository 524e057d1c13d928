"""The timetable: stop times joined to stop points within their line.

The published timetable has one row per distinct 8-tuple
``stop_point_id, journey_id, arrival_time, departure_time, stop_point_name,
longitude, latitude, rer_line`` across all saved snapshots (history kept: a stop
renamed between snapshots gives one row per name).

Both join inputs are deduplicated before the join, with map-side partial
aggregation, so ``k`` copies of a snapshot never turn into ``k * k`` joined rows.
The join key includes ``rer_line``: a stop listed only under another line drops.
No broadcast is forced: adaptive execution broadcasts the stop-point side only
when its measured size is under the broadcast threshold, and otherwise keeps a
sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators import feeds
from railyard.operators.ordering import number_rows
from railyard.operators.skew import salted_join
from railyard.schemas import TIMETABLE_COLUMNS

TIME_KEY = ["rer_line", "journey_id", "stop_point_id", "arrival_time", "departure_time"]
POINT_KEY = ["rer_line", "stop_point_id", "stop_point_name", "longitude", "latitude"]
JOIN_KEY = ["rer_line", "stop_point_id"]


def _matchable(df: DataFrame) -> DataFrame:
    return df.where(F.col("stop_point_id").isNotNull() & F.col("rer_line").isNotNull())


def timetable_from(times: DataFrame, points: DataFrame) -> DataFrame:
    """Join flattened stop times to flattened stop points within their line (distinct rows)."""
    t = _matchable(times).select(*TIME_KEY).distinct()
    p = _matchable(points).select(*POINT_KEY).distinct()
    return t.join(p, JOIN_KEY, "inner").select(*TIMETABLE_COLUMNS)


def build_timetable(snapshots: DataFrame) -> DataFrame:
    """Published timetable over every saved snapshot."""
    return timetable_from(feeds.stop_times(snapshots), feeds.stop_points(snapshots))


def join_stop_points(snapshots: DataFrame) -> DataFrame:
    """Timetable rows with ``n_pairs``: how many (stop-time row, stop-point row) pairs give each row.

    Each side is first counted per distinct tuple, so the product of the two
    counts is the number of pairs the plain join would have produced.
    """
    t = (
        _matchable(feeds.stop_times(snapshots))
        .groupBy(*TIME_KEY)
        .agg(F.count(F.lit(1)).alias("_nt"))
    )
    p = (
        _matchable(feeds.stop_points(snapshots))
        .groupBy(*POINT_KEY)
        .agg(F.count(F.lit(1)).alias("_np"))
    )
    joined = t.join(p, JOIN_KEY, "inner")
    return joined.select(*TIMETABLE_COLUMNS, (F.col("_nt") * F.col("_np")).alias("n_pairs"))


def _newest(saved_at: str, path: str, pos: str) -> Column:
    """Ordering struct: newest file first by saved_at then path, then first position in the file."""
    return F.struct(F.col(saved_at), F.col(path), (-F.col(pos)).alias("_neg_pos"))


def latest_stop_times(snapshots: DataFrame) -> DataFrame:
    """Stop times of the newest file holding each (rer_line, journey_id), with ``stop_seq``.

    The journeys are dealt to as many tasks as their files, so a task's share stays
    the same however many are saved.  Later steps by journey need no other shuffle.
    """
    js = feeds.journeys_together(snapshots)
    newest = js.groupBy("rer_line", "journey_id").agg(
        F.max_by("stop_times", _newest("saved_at", "path", "journey_pos")).alias("stop_times")
    )
    return newest.select(
        "rer_line",
        "journey_id",
        F.posexplode("stop_times").alias("stop_seq", "st"),
    ).select(
        "rer_line",
        "journey_id",
        F.col("stop_seq").cast("int").alias("stop_seq"),
        F.col("st.stop_point.id").alias("stop_point_id"),
        F.col("st.arrival_time").alias("arrival_time"),
        F.col("st.departure_time").alias("departure_time"),
    )


def latest_stop_points(snapshots: DataFrame) -> DataFrame:
    """Name and coordinates from the newest stop-points file of the line listing each stop."""
    sp = _matchable(feeds.stop_points(snapshots))
    newest = sp.groupBy("rer_line", "stop_point_id").agg(
        F.max_by(
            F.struct("stop_point_name", "longitude", "latitude"),
            _newest("saved_at", "path", "pos"),
        ).alias("p")
    )
    return newest.select("rer_line", "stop_point_id", "p.*")


LATEST_COLUMNS = [
    "rer_line",
    "journey_id",
    "stop_seq",
    "stop_point_id",
    "arrival_time",
    "departure_time",
    "stop_point_name",
    "longitude",
    "latitude",
]


def latest_timetable(snapshots: DataFrame) -> DataFrame:
    """Timetable from the newest snapshot of each journey and of each stop point.

    One row per (rer_line, journey_id, stop_seq); unmatched and null stop ids drop.
    """
    times = _matchable(latest_stop_times(snapshots))
    points = latest_stop_points(snapshots)
    # One stop may hold a large share of all stop times; its rows are shared between tasks.
    return salted_join(times, points, JOIN_KEY, ["journey_id", "stop_seq"], merge=False).select(*LATEST_COLUMNS)


def dedup_timetable(rows: DataFrame) -> DataFrame:
    """Collapse whole-row repeats, counting copies; nulls compare equal."""
    return rows.groupBy(*TIMETABLE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


EXPORT_ORDER = ["journey_id", "departure_time"] + [
    c for c in TIMETABLE_COLUMNS if c not in ("journey_id", "departure_time")
]


def export_order() -> list[Column]:
    """Export order: journey, departure time as text, then every other column; nulls first."""
    return [F.col(c).asc_nulls_first() for c in EXPORT_ORDER]


def sort_timetable(timetable: DataFrame) -> DataFrame:
    """Number rows in export order (``sort_no`` from 1)."""
    numbered = number_rows(timetable.select(*TIMETABLE_COLUMNS), export_order(), "sort_no")
    return numbered.select("sort_no", *TIMETABLE_COLUMNS)


def preview_rows(timetable: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of each line in export order, numbered ``row_no``.

    The ``row_number() <= n`` filter lets Spark keep at most ``n`` rows per line
    in each partition before the shuffle, so a busy line does not land whole in
    one task.
    """
    w = Window.partitionBy("rer_line").orderBy(*export_order())
    ranked = timetable.withColumn("row_no", F.row_number().over(w)).where(F.col("row_no") <= n)
    return ranked.select("rer_line", F.col("row_no").cast("int").alias("row_no"), *TIMETABLE_COLUMNS[:-1])


def union_timetables(sources: dict[str, DataFrame] | list[tuple[str, DataFrame]]) -> DataFrame:
    """Stack timetables by column name, tagging each row with its source; duplicates kept."""
    items = list(sources.items()) if isinstance(sources, dict) else list(sources)
    if not items:
        raise ValueError("union_timetables needs at least one timetable")
    tagged = [df.select(F.lit(name).alias("source"), *TIMETABLE_COLUMNS) for name, df in items]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def select_watchlist(timetable: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of the watched journeys, matched by id alone and labelled with the watchlist's line.

    One output row per (watchlist row, matching timetable row).
    """
    picks = watchlist.select("journey_id", "rer_line")
    rows = timetable.drop("rer_line").join(picks, "journey_id", "inner")
    return rows.select(*TIMETABLE_COLUMNS)


def filter_journey(timetable: DataFrame, journey_id: str) -> DataFrame:
    """Rows of one journey, matched exactly."""
    return timetable.where(F.col("journey_id") == F.lit(journey_id))
