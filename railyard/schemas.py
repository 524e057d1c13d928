"""Explicit schemas for feed documents and flat timetable data.

Feed bodies are parsed with these schemas instead of schema inference: an
inferred schema costs a full pass over every body, changes with the data, and
makes Spark materialise every nested field.  Each feed schema lists only the
fields that some job reads, so JSON conversion skips the rest.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()

CORRUPT_COLUMN = "_corrupt_record"

FEEDS = ("lines", "stop_points", "stop_areas", "vehicle_journeys")

PAGINATION = T.StructType(
    [
        T.StructField("total_result", S),
        T.StructField("start_page", S),
        T.StructField("items_per_page", S),
        T.StructField("items_on_page", S),
    ]
)

CONTEXT = T.StructType([T.StructField("current_datetime", S), T.StructField("timezone", S)])

COORD = T.StructType([T.StructField("lon", S), T.StructField("lat", S)])

STOP_TIME = T.StructType(
    [
        T.StructField("stop_point", T.StructType([T.StructField("id", S), T.StructField("name", S)])),
        T.StructField("arrival_time", S),
        T.StructField("departure_time", S),
    ]
)

VEHICLE_JOURNEY = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("headsign", S),
        T.StructField("stop_times", T.ArrayType(STOP_TIME)),
    ]
)

STOP_POINT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("label", S),
        T.StructField("coord", COORD),
    ]
)

NAMED = T.StructType([T.StructField("id", S), T.StructField("name", S)])

LINE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("code", S),
        T.StructField("color", S),
        T.StructField("text_color", S),
        T.StructField("commercial_mode", NAMED),
        T.StructField("network", NAMED),
        T.StructField("routes", T.ArrayType(T.StructType([T.StructField("id", S), T.StructField("name", S)]))),
        T.StructField("opening_time", S),
        T.StructField("closing_time", S),
    ]
)

CODE = T.StructType([T.StructField("type", S), T.StructField("value", S)])

ADMIN_REGION = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("level", L),
        T.StructField("zip_code", S),
        T.StructField("label", S),
        T.StructField("insee", S),
    ]
)

STOP_AREA = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("codes", T.ArrayType(CODE)),
        T.StructField("timezone", S),
        T.StructField("label", S),
        T.StructField("coord", COORD),
        T.StructField("administrative_regions", T.ArrayType(ADMIN_REGION)),
    ]
)

ENTITY = {
    "vehicle_journeys": VEHICLE_JOURNEY,
    "stop_points": STOP_POINT,
    "lines": LINE,
    "stop_areas": STOP_AREA,
}


def envelope_schema(feed: str | None = None, with_entities: bool = True) -> T.StructType:
    """Schema of one feed document: the envelope, entity arrays and a corrupt-record slot.

    With ``feed`` and ``with_entities``, the feed's array has its full element
    schema.  Otherwise every feed's array is read with empty elements, which is
    enough to count items without converting them.
    """
    fields = [
        T.StructField("pagination", PAGINATION),
        T.StructField("context", CONTEXT),
    ]
    if feed is not None and with_entities:
        fields.append(T.StructField(feed, T.ArrayType(ENTITY[feed])))
    else:
        fields.extend(T.StructField(f, T.ArrayType(T.StructType([]))) for f in FEEDS)
    fields.append(T.StructField(CORRUPT_COLUMN, S))
    return T.StructType(fields)


TIMETABLE_COLUMNS = [
    "stop_point_id",
    "journey_id",
    "arrival_time",
    "departure_time",
    "stop_point_name",
    "longitude",
    "latitude",
    "rer_line",
]

TIMETABLE = T.StructType([T.StructField(c, S) for c in TIMETABLE_COLUMNS])

RESPONSES = T.StructType(
    [
        T.StructField("response_id", L),
        T.StructField("cycle_ts", T.TimestampType()),
        T.StructField("rer_line", S),
        T.StructField("feed", S),
        T.StructField("url", S),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

SNAPSHOT_FILES = T.StructType(
    [
        T.StructField("path", S),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("size_bytes", L),
        T.StructField("body", S),
    ]
)

MESSAGES = T.StructType(
    [
        T.StructField("msg_id", L),
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("line_key", S),
        T.StructField("value", S),
    ]
)
