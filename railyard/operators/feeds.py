"""Flattening the four feeds: journeys, stop times, stop points, lines and stop areas.

Every flattener takes the raw snapshot table and returns one row per array
element, keeping the element's 0-based position so that repeated snapshots can
be told apart and travel order survives.  ``posexplode`` (not the ``_outer``
form) is used, so null and empty arrays give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.sources.snapshots import feed_documents, file_tasks


#: A stop point's id; the part between the marks names its stop area.
STOP_POINT_FORM = "^stop_point:([^:]+:[^:]+):[^:]+$"


def _length(array_col):
    """Length of an array, null (not -1) when the array is null."""
    return F.when(array_col.isNotNull(), F.size(array_col)).cast("int")


def journeys(snapshots: DataFrame) -> DataFrame:
    """One row per vehicle journey of every valid vehicle-journeys file.

    Columns: path, saved_at, rer_line, journey_pos, journey_id, stop_times.
    """
    docs = feed_documents(snapshots, "vehicle_journeys")
    return docs.select(
        "path",
        "saved_at",
        "rer_line",
        F.posexplode("doc.vehicle_journeys").alias("journey_pos", "vj"),
    ).select(
        "path",
        "saved_at",
        "rer_line",
        F.col("journey_pos").cast("int").alias("journey_pos"),
        F.col("vj.id").alias("journey_id"),
        F.col("vj.stop_times").alias("stop_times"),
    )


def journeys_together(snapshots: DataFrame) -> DataFrame:
    """:func:`journeys` with all listings of a journey in one partition, and more partitions for more files."""
    return journeys(snapshots).repartition(file_tasks(snapshots), "rer_line", "journey_id")


def explode_journeys(snapshots: DataFrame) -> DataFrame:
    """Journeys with the length of their stop-time array (0 when empty, null when absent)."""
    return journeys(snapshots).select(
        "path",
        "journey_pos",
        "rer_line",
        "journey_id",
        _length(F.col("stop_times")).alias("n_stop_times"),
    )


def stop_times(snapshots: DataFrame) -> DataFrame:
    """One row per stop time, with file, journey position and 0-based ``stop_seq``.

    Columns: path, saved_at, journey_pos, stop_seq, rer_line, journey_id,
    stop_point_id, arrival_time, departure_time.
    """
    return journeys(snapshots).select(
        "path",
        "saved_at",
        "journey_pos",
        "rer_line",
        "journey_id",
        F.posexplode("stop_times").alias("stop_seq", "st"),
    ).select(
        "path",
        "saved_at",
        "journey_pos",
        F.col("stop_seq").cast("int").alias("stop_seq"),
        "rer_line",
        "journey_id",
        F.col("st.stop_point.id").alias("stop_point_id"),
        F.col("st.arrival_time").alias("arrival_time"),
        F.col("st.departure_time").alias("departure_time"),
    )


def flatten_stop_times(snapshots: DataFrame) -> DataFrame:
    """Stop times in their public shape (no ``saved_at``)."""
    return stop_times(snapshots).drop("saved_at")


def stop_points(snapshots: DataFrame) -> DataFrame:
    """One row per stop point of every valid stop-points file.

    Columns: path, saved_at, pos, rer_line, stop_point_id, stop_point_name,
    longitude, latitude.  Values are raw strings.
    """
    docs = feed_documents(snapshots, "stop_points")
    return docs.select(
        "path",
        "saved_at",
        "rer_line",
        F.posexplode("doc.stop_points").alias("pos", "sp"),
    ).select(
        "path",
        "saved_at",
        F.col("pos").cast("int").alias("pos"),
        "rer_line",
        F.col("sp.id").alias("stop_point_id"),
        F.col("sp.name").alias("stop_point_name"),
        F.col("sp.coord.lon").alias("longitude"),
        F.col("sp.coord.lat").alias("latitude"),
    )


def flatten_stop_points(snapshots: DataFrame) -> DataFrame:
    """Stop points in their public shape (no ``saved_at``)."""
    return stop_points(snapshots).drop("saved_at")


def flatten_lines(snapshots: DataFrame) -> DataFrame:
    """One row per line of every valid lines file, with hours and route count.

    ``crosses_midnight`` is true when the closing time sorts before the opening
    time as text, so service runs past midnight.
    """
    docs = feed_documents(snapshots, "lines", keep=["path"])
    rows = docs.select("path", F.posexplode("doc.lines").alias("pos", "ln"))
    routes = F.col("ln.routes")
    opening, closing = F.col("ln.opening_time"), F.col("ln.closing_time")
    return rows.select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        F.col("ln.id").alias("line_id"),
        F.col("ln.code").alias("code"),
        F.col("ln.name").alias("name"),
        F.col("ln.color").alias("color"),
        F.col("ln.text_color").alias("text_color"),
        F.col("ln.commercial_mode.name").alias("commercial_mode"),
        F.col("ln.network.name").alias("network"),
        opening.alias("opening_time"),
        closing.alias("closing_time"),
        F.coalesce(_length(routes), F.lit(0)).alias("n_routes"),
        F.when(opening.isNotNull() & closing.isNotNull(), closing < opening).alias("crosses_midnight"),
    )


def flatten_stop_areas(snapshots: DataFrame) -> DataFrame:
    """One row per stop area, administrative region and zip code.

    A region's ``zip_code`` may hold several codes joined by ``;``: each trimmed,
    non-empty part gives a row, and a null zip code gives one row with null.  An
    area without regions keeps one row with null region fields.
    """
    docs = feed_documents(snapshots, "stop_areas", keep=["path"])
    areas = docs.select("path", F.posexplode("doc.stop_areas").alias("area_pos", "sa"))
    regions = areas.select(
        "path",
        "area_pos",
        "sa",
        F.posexplode_outer("sa.administrative_regions").alias("region_pos", "ar"),
    )
    zips = F.filter(F.transform(F.split(F.col("ar.zip_code"), ";"), lambda z: F.trim(z)), lambda z: z != "")
    with_zip = regions.withColumn(
        "zip_code",
        F.explode(F.when(F.col("ar.zip_code").isNull(), F.array(F.lit(None).cast("string"))).otherwise(zips)),
    )
    return with_zip.select(
        "path",
        F.col("area_pos").cast("int").alias("area_pos"),
        F.col("region_pos").cast("int").alias("region_pos"),
        "zip_code",
        F.col("sa.id").alias("stop_area_id"),
        F.col("sa.name").alias("stop_area_name"),
        F.col("sa.coord.lon").alias("longitude"),
        F.col("sa.coord.lat").alias("latitude"),
        F.col("ar.name").alias("region_name"),
        F.col("ar.level").alias("region_level"),
    )


def stop_area_regions(snapshots: DataFrame) -> DataFrame:
    """Administrative regions and zip codes of the stop area that each line's stop points lie in.

    The ids tell the area: ``stop_point:<p>:<n>:<mode>`` lies in ``stop_area:<p>:<n>``.
    An area is taken from the newest file that lists it, whatever that file's line.
    A region without zip codes keeps one row, and so does an area without regions.
    """
    points = stop_points(snapshots).where(F.col("stop_point_id").rlike(STOP_POINT_FORM)).select("rer_line", "stop_point_id").distinct()
    points = points.withColumn("stop_area_id", F.concat(F.lit("stop_area:"), F.regexp_extract("stop_point_id", STOP_POINT_FORM, 1)))
    docs = feed_documents(snapshots, "stop_areas", keep=["path", "saved_at"])
    areas = docs.select("path", "saved_at", F.posexplode("doc.stop_areas").alias("pos", "sa")).where("sa.id is not null")
    areas = areas.groupBy(F.col("sa.id").alias("stop_area_id")).agg(F.max_by(
        F.struct(F.col("sa.name").alias("name"), F.col("sa.administrative_regions").alias("regions")),
        F.struct("saved_at", "path", -F.col("pos"))).alias("area"))
    regions = areas.select("stop_area_id", F.col("area.name").alias("stop_area_name"), F.explode_outer("area.regions").alias("ar"))
    zips = F.filter(F.transform(F.split("ar.zip_code", ";"), lambda z: F.trim(z)), lambda z: z != "")
    regions = regions.select(
        "stop_area_id", "stop_area_name", F.col("ar.id").alias("region_id"), F.col("ar.name").alias("region_name"),
        F.col("ar.level").cast("long").alias("region_level"), F.explode_outer(zips).alias("zip_code")).distinct()
    return points.join(regions, "stop_area_id").select(
        "rer_line", "stop_point_id", "stop_area_id", "stop_area_name", "region_id", "region_name", "region_level", "zip_code")


def stop_area_codes(snapshots: DataFrame) -> DataFrame:
    """Distinct external codes of every stop area per line, across all snapshots."""
    docs = feed_documents(snapshots, "stop_areas", keep=["rer_line"])
    areas = docs.select("rer_line", F.explode("doc.stop_areas").alias("sa"))
    codes = areas.select("rer_line", F.col("sa.id").alias("stop_area_id"), F.explode("sa.codes").alias("c"))
    return codes.select(
        "rer_line",
        "stop_area_id",
        F.col("c.type").alias("code_type"),
        F.col("c.value").alias("code_value"),
    ).distinct()
