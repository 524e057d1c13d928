"""Timing analytics over the latest timetable and journey paths.

Clock arithmetic wraps at midnight (see :mod:`railyard.functions.clock`).
Counting jobs aggregate with map-side partial aggregation before their
shuffle; per-line rankings filter ``row_number() <= k``, which Spark evaluates
partially before the shuffle so that a busy line never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import clock
from railyard.operators import feeds
from railyard.operators.skew import salted_join
from railyard.operators.timetable import latest_stop_times

JOURNEY = ["rer_line", "journey_id"]

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def service_date(journey_id):
    """Service date: the third ``:``-part of a journey id, null when it is not ``yyyy-MM-dd``."""
    parts = F.split(journey_id, ":")
    return F.when(F.size(parts) >= 3, clock.iso_date(F.get(parts, 2)))


def dwell_times(latest: DataFrame) -> DataFrame:
    """Time each train stands at each stop: departure minus arrival, across midnight."""
    dwell = clock.forward_difference(clock.seconds(F.col("departure_time")), clock.seconds(F.col("arrival_time")))
    return latest.select(*JOURNEY, "stop_seq", "stop_point_id", dwell.cast("int").alias("dwell_s"))


def segment_times(paths: DataFrame) -> DataFrame:
    """Running time between each pair of consecutive stops of every journey."""
    w = Window.partitionBy(*JOURNEY).orderBy("stop_no")
    nxt = paths.select(
        *JOURNEY,
        "stop_no",
        F.col("stop_point_id").alias("from_stop"),
        F.lead("stop_point_id").over(w).alias("to_stop"),
        F.col("departure_time").alias("_dep"),
        F.lead("arrival_time").over(w).alias("_next_arr"),
        F.lead("stop_no").over(w).alias("_next_no"),
    )
    run = clock.forward_difference(clock.seconds(F.col("_next_arr")), clock.seconds(F.col("_dep")))
    return nxt.where(F.col("_next_no").isNotNull()).select(
        *JOURNEY, "stop_no", "from_stop", "to_stop", run.cast("int").alias("run_s")
    )


def journey_durations(paths: DataFrame) -> DataFrame:
    """First departure to last arrival of every journey with two or more stops."""
    multi = paths.where(F.col("n_stops") >= 2)
    ends = multi.groupBy(*JOURNEY).agg(
        F.min_by("departure_time", "stop_no").alias("first_departure"),
        F.max_by(F.coalesce("arrival_time", "departure_time"), "stop_no").alias("last_arrival"),
    )
    duration = clock.forward_difference(
        clock.seconds(F.col("last_arrival")), clock.seconds(F.col("first_departure"))
    )
    return ends.select(
        *JOURNEY,
        "first_departure",
        "last_arrival",
        duration.cast("int").alias("duration_s"),
        (F.col("last_arrival") < F.col("first_departure")).alias("crosses_midnight"),
    )


def departures_by_hour(latest: DataFrame) -> DataFrame:
    """Departures per stop of each line and hour of the day (service dates pooled)."""
    h = clock.hour(F.col("departure_time"))
    rows = latest.select("rer_line", "stop_point_id", h.alias("hour")).where(
        F.col("hour").isNotNull() & (F.col("hour") <= 23)
    )
    return rows.groupBy("rer_line", "stop_point_id", "hour").agg(F.count(F.lit(1)).alias("n_departures"))


def departure_totals(latest: DataFrame) -> DataFrame:
    """Departures and distinct trains by line, stop and hour, with the totals of every combination of the three.

    A column that a total doesn't tell apart is null.  Each train's departures are added
    up first, so that the eight levels are computed from fewer rows.
    """
    keys = ["rer_line", "stop_point_id", "hour"]
    # Grouped by journey, they stay in the partitions that the latest timetable deals journeys to.
    rows = latest.select(*keys[:2], "journey_id", clock.hour(F.col("departure_time")).alias("hour"))
    trains = rows.where(F.col("hour").isNotNull() & (F.col("hour") <= 23)).groupBy(*keys, "journey_id").agg(F.count(F.lit(1)).alias("n"))
    return trains.withColumn("train", F.struct(*JOURNEY)).cube(*keys).agg(F.sum("n").alias("n_departures"), F.count_distinct("train").alias("n_journeys"))


def headways(latest: DataFrame) -> DataFrame:
    """Gap between consecutive departures at each stop of each line on each service date."""
    rows = latest.select(
        "rer_line",
        "stop_point_id",
        service_date(F.col("journey_id")).alias("service_date"),
        "journey_id",
        clock.service_seconds(F.col("departure_time")).alias("service_s"),
    ).where(F.col("service_date").isNotNull() & F.col("service_s").isNotNull())
    w = Window.partitionBy("rer_line", "stop_point_id", "service_date").orderBy("service_s", "journey_id")
    return rows.select(
        "rer_line",
        "stop_point_id",
        "service_date",
        "journey_id",
        F.col("service_s").cast("int").alias("service_s"),
        (F.col("service_s") - F.lag("service_s").over(w)).cast("int").alias("headway_s"),
    )


def busiest_stops(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stops with most departures on each line (ties by stop id)."""
    counts = latest.groupBy("rer_line", "stop_point_id").agg(F.count(F.lit(1)).alias("n_departures"))
    w = Window.partitionBy("rer_line").orderBy(F.col("n_departures").desc(), F.col("stop_point_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("rer_line", F.col("rank").cast("int").alias("rank"), "stop_point_id", "n_departures")


def unmatched_stop_times(snapshots: DataFrame) -> DataFrame:
    """Per line: stop times of the newest journey files, and why the timetable join drops some.

    Each stop id's set of lines (from every stop-points file) is one small row
    per stop; one left join against it classifies every stop time.
    """
    times = latest_stop_times(snapshots)
    lines_of_stop = (
        feeds.stop_points(snapshots)
        .where(F.col("stop_point_id").isNotNull())
        .groupBy("stop_point_id")
        .agg(F.collect_set("rer_line").alias("_lines"))
    )
    # Null ids and busy stops are shared between tasks.
    classified = salted_join(times, lines_of_stop, ["stop_point_id"], ["journey_id", "stop_seq"], "left", merge=False).select(
        "rer_line",
        F.col("stop_point_id").isNull().alias("_null"),
        (F.col("stop_point_id").isNotNull() & F.col("_lines").isNull()).alias("_unknown"),
        (F.col("_lines").isNotNull() & ~F.array_contains(F.col("_lines"), F.col("rer_line"))).alias("_other"),
    )
    per_line = classified.groupBy("rer_line").agg(
        F.count(F.lit(1)).alias("n_stop_times"),
        F.count(F.when(F.col("_null"), 1)).alias("n_null_id"),
        F.count(F.when(F.col("_other"), 1)).alias("n_other_line"),
        F.count(F.when(F.col("_unknown"), 1)).alias("n_unknown"),
    )
    return per_line.select(
        "rer_line",
        "n_stop_times",
        "n_null_id",
        "n_other_line",
        "n_unknown",
        (F.col("n_stop_times") - F.col("n_null_id") - F.col("n_other_line") - F.col("n_unknown")).alias("n_kept"),
    )


def line_service_span(latest: DataFrame) -> DataFrame:
    """First departure, last arrival (service seconds) and journey count per line and service date."""
    rows = latest.select(
        "rer_line",
        service_date(F.col("journey_id")).alias("service_date"),
        "journey_id",
        clock.service_seconds(F.col("departure_time")).alias("dep"),
        clock.service_seconds(F.col("arrival_time")).alias("arr"),
    ).where(F.col("service_date").isNotNull())
    per_journey = rows.groupBy("rer_line", "service_date", "journey_id").agg(
        F.min("dep").alias("dep"), F.max("arr").alias("arr")
    )
    return per_journey.groupBy("rer_line", "service_date").agg(
        F.count(F.lit(1)).alias("n_journeys"),
        F.min("dep").cast("int").alias("first_departure_s"),
        F.max("arr").cast("int").alias("last_arrival_s"),
    )


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM):
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def path_lengths(paths: DataFrame) -> DataFrame:
    """Length of each journey path along its stops, in kilometres (0 for one stop)."""
    w = Window.partitionBy(*JOURNEY).orderBy("stop_no")
    legs = paths.select(
        *JOURNEY,
        "n_stops",
        haversine_km(
            F.lag("longitude").over(w), F.lag("latitude").over(w), F.col("longitude"), F.col("latitude")
        ).alias("_km"),
    )
    return legs.groupBy(*JOURNEY).agg(
        F.max("n_stops").cast("int").alias("n_stops"),
        F.coalesce(F.sum("_km"), F.lit(0.0)).alias("length_km"),
    )


def segment_time_quantiles(segments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of running times per line, from mergeable quantile sketches.

    ``percentile_approx`` keeps a bounded sketch per line and partition and
    merges them after the shuffle; its rank error is ``n / accuracy``.
    """
    ok = segments.where(F.col("run_s").isNotNull())
    q = ok.groupBy("rer_line").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.percentile_approx("run_s", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "rer_line",
        "n_segments",
        F.get("_q", 0).cast("int").alias("p50_s"),
        F.get("_q", 1).cast("int").alias("p90_s"),
    )


def journey_delays(snapshots: DataFrame) -> DataFrame:
    """Signed change of departure at each stop time between its oldest and newest snapshot.

    Only stop times whose departure differs between snapshots appear.  The
    change is wrapped into (-12 h, +12 h], so a departure moved from ``235800``
    to ``000300`` counts as five minutes late, not 23 hours 55 minutes early.
    """
    st = feeds.stop_times(snapshots)
    order = F.struct("saved_at", "path")
    per_stop = st.groupBy("rer_line", "journey_id", "stop_seq").agg(
        F.min_by("departure_time", order).alias("first_departure"),
        F.max_by("departure_time", order).alias("last_departure"),
        F.min_by("stop_point_id", order).alias("stop_point_id"),
    )
    moved = per_stop.where(~F.col("first_departure").eqNullSafe(F.col("last_departure")))
    d = clock.seconds(F.col("last_departure")) - clock.seconds(F.col("first_departure"))
    wrapped = F.when(d > clock.HALF_DAY_S, d - clock.DAY_S).when(d <= -clock.HALF_DAY_S, d + clock.DAY_S).otherwise(d)
    return moved.select(
        "rer_line",
        "journey_id",
        "stop_seq",
        "stop_point_id",
        "first_departure",
        "last_departure",
        wrapped.cast("int").alias("delay_s"),
    )
