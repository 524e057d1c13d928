"""Changing trains: trains that stand at a stop together, and stops within walking distance.

Both joins compare rows that are close, in time or in space.  Rows are dealt to small
buckets of time or cells of space, and only those in the same or a neighbouring one meet,
so a busy stop or a dense town is never compared with itself as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import clock
from railyard.functions.messages import is_decimal, to_decimal
from railyard.operators import feeds
from railyard.operators.analytics import EARTH_RADIUS_KM, JOURNEY, haversine_km
from railyard.operators.movement import timed_stops


def meeting_trains(paths: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Pairs of stays of two different trains at one stop that share at least a moment.

    A stay lies in every bucket of ``bucket_s`` seconds that it touches.  A pair is found
    in the bucket in which the later train arrives, so it comes once.  Times count from
    midnight of the service date, so trains of two dates can meet after midnight.  Stops
    without an id or a time, and journeys without a valid service date, are left out.
    """
    stays = timed_stops(paths, least_stops=1).where(F.col("service_date").isNotNull() & F.col("stop_point_id").isNotNull())
    midnight = F.unix_date("service_date").cast("long") * clock.DAY_S
    stays = stays.select("stop_point_id", F.struct(*JOURNEY).alias("train"), "stop_no",
                         (midnight + F.col("arr_s")).alias("arr"), (midnight + F.col("dep_s")).alias("dep"))

    def bucket(time):
        return F.floor(time / bucket_s)

    held = stays.withColumn("bucket", F.explode(F.sequence(bucket(F.col("arr")), bucket(F.col("dep")))))
    one, two = (held.select("stop_point_id", "bucket", *[F.col(c).alias(f"{c}_{i}") for c in ("train", "stop_no", "arr", "dep")]) for i in (1, 2))
    later = F.greatest("arr_1", "arr_2")
    together = F.least("dep_1", "dep_2") - later
    pairs = one.join(two, ["stop_point_id", "bucket"]).where(
        (F.col("train_1") < F.col("train_2")) & (together >= 0) & (F.col("bucket") == bucket(later)))
    return pairs.select(
        "stop_point_id", "train_1.rer_line", "train_1.journey_id", "stop_no_1", "train_2.rer_line", "train_2.journey_id", "stop_no_2",
        together.cast("int").alias("together_s"),
    ).toDF("stop_point_id", "rer_line_1", "journey_id_1", "stop_no_1", "rer_line_2", "journey_id_2", "stop_no_2", "together_s")


def stop_positions(snapshots: DataFrame) -> DataFrame:
    """``stop_point_id``, ``area``, ``longitude`` and ``latitude`` of every stop, from the newest file that lists it.

    The id tells the area; it is null for ids of another form.  Stops whose newest
    position is not a place on earth are left out.
    """
    listed = feeds.stop_points(snapshots).where(F.col("stop_point_id").isNotNull())
    newest = listed.groupBy("stop_point_id").agg(
        F.max_by(F.struct("longitude", "latitude"), F.struct("saved_at", "path", -F.col("pos"))).alias("at"))
    lon, lat = F.col("at.longitude"), F.col("at.latitude")
    area = F.nullif(F.regexp_extract("stop_point_id", feeds.STOP_POINT_FORM, 1), F.lit(""))
    placed = newest.where(is_decimal(lon) & is_decimal(lat)).select(
        "stop_point_id", area.alias("area"), to_decimal(lon).alias("longitude"), to_decimal(lat).alias("latitude"))
    return placed.where((F.abs("longitude") <= 180) & (F.abs("latitude") <= 90))


def walking_transfers(stops: DataFrame, metres: float = 500.0) -> DataFrame:
    """Pairs of ``stops`` in different areas that are at most ``metres`` apart, each once.

    Stops are placed in a grid of cubes as wide as the distance, through which the earth's
    surface runs.  Two stops in reach lie in the same or neighbouring cubes, also at the
    poles and where longitudes jump from 180 to -180.
    """
    lon, lat = F.radians("longitude"), F.radians("latitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    # A little wider than the distance, against rounding.
    cells = stops.withColumns({a: F.floor(v * (EARTH_RADIUS_KM * 1000) / (metres * 1.001 + 0.001)) for a, v in axes.items()})
    near = cells
    for axis in axes:
        near = near.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    columns = ["stop_point_id", "area", "longitude", "latitude"]
    a, b = (df.select(*axes, *[F.col(c).alias(f"{c}_{side}") for c in columns]) for df, side in ((near, "a"), (cells, "b")))
    distance = haversine_km(F.col("longitude_a"), F.col("latitude_a"), F.col("longitude_b"), F.col("latitude_b")) * 1000
    apart = F.coalesce(F.col("area_a") != F.col("area_b"), F.lit(True))
    pairs = a.join(b, list(axes)).where((F.col("stop_point_id_a") < F.col("stop_point_id_b")) & apart)
    return pairs.select(F.col("stop_point_id_a").alias("stop_a"), F.col("stop_point_id_b").alias("stop_b"),
                        distance.alias("distance_m")).where(F.col("distance_m") <= metres)
