"""Map features: the data behind a journey map, as GeoJSON text.

Per journey: one ``station`` Point per stop, a ``path`` LineString over all its
stops, and once two stops are covered a ``progress`` LineString over the stops
covered so far and a ``position`` Point at the current stop.  Each journey's
points are gathered into one ordered array (a journey has tens of stops), and
the features are cut from that array with ``slice`` and ``element_at``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions import display

JOURNEY = ["rer_line", "journey_id"]
FEATURE_COLUMNS = ["rer_line", "journey_id", "kind", "seq", "label", "color", "geometry"]


def feature_labels(paths: DataFrame, prefix: str = display.NETWORK_PREFIX) -> DataFrame:
    """Station, path, progress and position labels of every path stop."""
    line = F.col("rer_line")
    return paths.select(
        *JOURNEY,
        "stop_no",
        display.station_label(line, F.col("stop_no"), F.col("stop_point_name")).alias("station_label"),
        display.path_label(line, prefix).alias("path_label"),
        display.progress_label(line, prefix).alias("progress_label"),
        display.position_label(line, prefix).alias("position_label"),
    )


def journey_points(paths: DataFrame) -> DataFrame:
    """One row per journey: ``points`` (``struct<lon, lat>`` in stop order), ``n`` and ``color``.

    ``paths`` needs ``stop_no``, ``longitude``, ``latitude`` and ``color`` (the
    same for every stop of a journey).
    """
    grouped = paths.groupBy(*JOURNEY).agg(
        F.array_sort(F.collect_list(F.struct("stop_no", "longitude", "latitude"))).alias("_stops"),
        F.max("color").alias("color"),
    )
    return grouped.select(
        *JOURNEY,
        F.transform("_stops", lambda s: display.point(s["longitude"], s["latitude"])).alias("points"),
        F.size("_stops").alias("n"),
        "color",
    )


def station_features(paths: DataFrame, color: Column, prefix: str = display.NETWORK_PREFIX) -> DataFrame:
    """One ``station`` Point per path stop, labelled ``<line><stop_no>: <name>``."""
    line = F.col("rer_line")
    return paths.select(
        *JOURNEY,
        F.lit("station").alias("kind"),
        F.col("stop_no").cast("int").alias("seq"),
        display.station_label(line, F.col("stop_no"), F.col("stop_point_name")).alias("label"),
        color.alias("color"),
        display.geojson_point(F.col("longitude"), F.col("latitude")).alias("geometry"),
    )


def progress_features(
    points: DataFrame, index: Column, color: Column, prefix: str = display.NETWORK_PREFIX, extra: list[str] | None = None
) -> DataFrame:
    """``progress`` and ``position`` features at 0-based stop ``index``, once two stops are covered."""
    extra = extra or []
    covered = points.where(index + 1 >= 2).select(
        *extra, *JOURNEY, F.slice("points", F.lit(1), index + 1).alias("_done"), color.alias("color")
    )
    line = F.col("rer_line")
    progress = covered.select(
        *extra,
        *JOURNEY,
        F.lit("progress").alias("kind"),
        F.lit(0).alias("seq"),
        display.progress_label(line, prefix).alias("label"),
        "color",
        display.geojson_line(F.col("_done")).alias("geometry"),
    )
    last = F.element_at("_done", -1)
    position = covered.select(
        *extra,
        *JOURNEY,
        F.lit("position").alias("kind"),
        F.lit(0).alias("seq"),
        display.position_label(line, prefix).alias("label"),
        "color",
        display.geojson_point(last["lon"], last["lat"]).alias("geometry"),
    )
    return progress.unionByName(position)


def with_colors(rows: DataFrame, colors: DataFrame | None = None) -> DataFrame:
    """Add ``color`` by ``rer_line``: from ``colors`` (``rer_line``, ``color``; one row per line) or the fixed line colours."""
    if colors is None:
        return rows.withColumn("color", display.line_color(F.col("rer_line")))
    return rows.join(colors.select("rer_line", "color"), "rer_line", "left")


def map_features(
    paths: DataFrame,
    colors: DataFrame | None = None,
    prefix: str = display.NETWORK_PREFIX,
) -> DataFrame:
    """Station, path, progress and position features of every journey, fully covered.

    ``paths`` has one row per journey stop (``stop_no``, ``stop_point_name``,
    numeric ``longitude``/``latitude``).  The current stop is the last one, so
    progress covers the whole path.  Colours come from the fixed line colours,
    or from ``colors`` when given.

    Each journey's stops are gathered once into an ordered array; every feature
    of the journey is cut from that one row and the features are exploded in a
    single pass, so the paths are computed once whatever the number of kinds.
    """
    grouped = paths.groupBy(*JOURNEY).agg(
        F.array_sort(F.collect_list(F.struct("stop_no", "longitude", "latitude", "stop_point_name"))).alias("_s")
    )
    grouped = with_colors(grouped, colors)
    line, color = F.col("rer_line"), F.col("color")
    pts = F.transform("_s", lambda s: display.point(s["longitude"], s["latitude"]))
    last = F.element_at("_s", -1)

    def feature(kind, seq, label, geometry):
        return F.struct(
            F.lit(kind).alias("kind"), seq.cast("int").alias("seq"), label.alias("label"), geometry.alias("geometry")
        )

    stations = F.transform(
        "_s",
        lambda s: feature(
            "station",
            s["stop_no"],
            display.station_label(line, s["stop_no"], s["stop_point_name"]),
            display.geojson_point(s["longitude"], s["latitude"]),
        ),
    )
    moving = F.array(
        feature("path", F.lit(0), display.path_label(line, prefix), display.geojson_line(pts)),
        feature("progress", F.lit(0), display.progress_label(line, prefix), display.geojson_line(pts)),
        feature("position", F.lit(0), display.position_label(line, prefix),
                display.geojson_point(last["longitude"], last["latitude"])),
    )
    every = F.when(F.size("_s") >= 2, F.concat(stations, moving)).otherwise(stations)
    exploded = grouped.select(*JOURNEY, color.alias("color"), F.explode(every).alias("f"))
    return exploded.select(*JOURNEY, "f.kind", "f.seq", "f.label", "color", "f.geometry")
