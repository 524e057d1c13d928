"""Journey paths and positions built from the latest timetable.

A journey is keyed by ``(rer_line, journey_id)``.  Every per-journey step is a
window partitioned by that key: a journey has tens of stops, so each window
group is small, and the shuffle spreads journeys over all tasks even when one
line holds most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import clock, display
from railyard.functions.messages import is_decimal, to_decimal

JOURNEY = ["rer_line", "journey_id"]

PATH_COLUMNS = [
    "rer_line",
    "journey_id",
    "stop_no",
    "n_stops",
    "stop_point_id",
    "stop_point_name",
    "arrival_time",
    "departure_time",
    "longitude",
    "latitude",
]


def number_stations(latest: DataFrame) -> DataFrame:
    """Number each journey's stops from 1 by ``stop_seq`` (every row counts)."""
    w = Window.partitionBy(*JOURNEY).orderBy("stop_seq")
    return latest.select(*JOURNEY, "stop_seq", F.row_number().over(w).cast("int").alias("stop_no"))


def journey_paths(latest: DataFrame) -> DataFrame:
    """One row per journey stop with numeric coordinates, numbered in travel order.

    Rows whose coordinates are not decimal numbers are dropped first; ``stop_no``
    follows ``stop_seq`` and ``n_stops`` counts the journey's remaining rows.
    """
    ok = latest.where(is_decimal(F.col("longitude")) & is_decimal(F.col("latitude")))
    ordered = Window.partitionBy(*JOURNEY).orderBy("stop_seq")
    whole = Window.partitionBy(*JOURNEY)
    return ok.select(
        *JOURNEY,
        F.row_number().over(ordered).cast("int").alias("stop_no"),
        F.count(F.lit(1)).over(whole).cast("int").alias("n_stops"),
        "stop_point_id",
        "stop_point_name",
        "arrival_time",
        "departure_time",
        to_decimal(F.col("longitude")).alias("longitude"),
        to_decimal(F.col("latitude")).alias("latitude"),
    )


def current_positions(paths: DataFrame) -> DataFrame:
    """Last stop of every journey with at least two stops, as its current position."""
    last = paths.where((F.col("n_stops") >= 2) & (F.col("stop_no") == F.col("n_stops")))
    return last.select(
        *JOURNEY,
        (F.col("n_stops") - 1).cast("int").alias("current_index"),
        "stop_point_name",
        "longitude",
        "latitude",
    )


def journeys_by_line(paths: DataFrame, prefix: str = display.NETWORK_PREFIX) -> DataFrame:
    """Journey and path-row counts per line, with its legend label."""
    per_journey = paths.groupBy(*JOURNEY).agg(F.count(F.lit(1)).alias("_rows"))
    per_line = per_journey.groupBy("rer_line").agg(
        F.count(F.lit(1)).alias("n_journeys"), F.sum("_rows").alias("n_stop_rows")
    )
    return per_line.select(
        "rer_line",
        display.legend_label(F.col("rer_line"), prefix).alias("label"),
        "n_journeys",
        F.col("n_stop_rows").cast("long").alias("n_stop_rows"),
    )


def longest_journey(paths: DataFrame) -> DataFrame:
    """Largest stop count of any journey (the number of replay steps) and the journey count."""
    per_journey = paths.groupBy(*JOURNEY).agg(F.max("n_stops").alias("n"))
    return per_journey.agg(
        F.max("n").cast("int").alias("max_length"),
        F.count(F.lit(1)).alias("n_journeys"),
    )


def journey_progress(paths: DataFrame, steps: int) -> DataFrame:
    """Each journey's position at animation steps 1..``steps``.

    At step ``k`` a journey of ``n`` stops is at index ``min(k, n - 1)`` and has
    covered ``index + 1`` stops; it stays at its last stop after the end.
    """
    journeys = paths.groupBy(*JOURNEY).agg(F.max("n_stops").alias("n"))
    expanded = journeys.select(*JOURNEY, "n", F.explode(F.sequence(F.lit(1), F.lit(int(steps)))).alias("step"))
    idx = F.least(F.col("step"), F.col("n") - 1)
    return expanded.select(
        *JOURNEY,
        F.col("step").cast("int").alias("step"),
        idx.cast("int").alias("current_index"),
        (idx + 1).cast("int").alias("travelled"),
    )


def recover_stop_order(rows: DataFrame) -> DataFrame:
    """Travel order of each journey's rows from clock times alone.

    A journey whose departures spread over more than 12 hours crossed midnight:
    its times before noon move to the next day.  Rows are then ordered by
    departure (nulls last), arrival (nulls first), stop id, stop name and coordinates.
    Adds ``order_no`` (from 1), ``dep_s`` and ``arr_s`` (unwrapped seconds).
    """
    whole = Window.partitionBy(*JOURNEY)
    dep = clock.seconds(F.col("departure_time"))
    arr = clock.seconds(F.col("arrival_time"))
    with_t = rows.withColumns({"_dep": dep, "_arr": arr})
    spread = with_t.withColumns(
        {"_tmin": F.min("_dep").over(whole), "_tmax": F.max("_dep").over(whole)}
    )
    unwrapped = spread.withColumns(
        {
            "dep_s": clock.unwrap(F.col("_dep"), F.col("_tmin"), F.col("_tmax")).cast("int"),
            "arr_s": clock.unwrap(F.col("_arr"), F.col("_tmin"), F.col("_tmax")).cast("int"),
        }
    )
    ordered = Window.partitionBy(*JOURNEY).orderBy(
        F.col("dep_s").asc_nulls_last(),
        F.col("arr_s").asc_nulls_first(),
        F.col("stop_point_id").asc_nulls_first(),
        F.col("stop_point_name").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("longitude", "latitude") if c in rows.columns],
    )
    return unwrapped.withColumn("order_no", F.row_number().over(ordered).cast("int")).drop(
        "_dep", "_arr", "_tmin", "_tmax"
    )


def make_points(paths: DataFrame) -> DataFrame:
    """Each path stop's point (lon, lat) and its drawing order (lat, lon)."""
    lon, lat = F.col("longitude"), F.col("latitude")
    return paths.select(
        *JOURNEY,
        "stop_no",
        display.point(lon, lat).alias("point"),
        display.draw_point(lon, lat).alias("draw"),
    )
