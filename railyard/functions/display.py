"""Map display values: line colours, palette colours, feature labels and GeoJSON geometry."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed display colour of each known line code.
LINE_COLORS = {"A": "red", "B": "blue", "C": "goldenrod", "D": "green", "E": "purple"}

# Colours given to lines in first-seen order, cycling after the nineteenth.
PALETTE = [
    "red",
    "blue",
    "green",
    "purple",
    "orange",
    "darkred",
    "lightred",
    "beige",
    "darkblue",
    "darkgreen",
    "cadetblue",
    "darkpurple",
    "white",
    "pink",
    "lightblue",
    "lightgreen",
    "gray",
    "black",
    "lightgray",
]

NETWORK_PREFIX = "RER"


def line_color(line: Column, colors: dict[str, str] | None = None) -> Column:
    """Fixed colour of a line code, exact match; null for unknown codes."""
    colors = LINE_COLORS if colors is None else colors
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(colors.items())])
    return F.when(line.isNotNull(), F.try_element_at(mapping, line))


def palette_color(rank: Column, palette: list[str] | None = None) -> Column:
    """Colour of the line ranked ``rank`` (from 1), cycling through the palette."""
    palette = PALETTE if palette is None else palette
    colors = F.array(*[F.lit(c) for c in palette])
    return F.element_at(colors, (F.pmod(rank - 1, F.lit(len(palette))) + 1).cast("int"))


def station_label(line: Column, stop_no: Column, name: Column) -> Column:
    """``<line><stop_no>: <name>``, e.g. ``A3: North Gate``."""
    return F.concat(line, stop_no.cast("string"), F.lit(": "), name)


def path_label(line: Column, prefix: str = NETWORK_PREFIX) -> Column:
    return F.concat(F.lit(f"{prefix} "), line, F.lit(" Path"))


def progress_label(line: Column, prefix: str = NETWORK_PREFIX) -> Column:
    return F.concat(F.lit(f"{prefix} "), line, F.lit(" Progress"))


def position_label(line: Column, prefix: str = NETWORK_PREFIX) -> Column:
    return F.concat(F.lit(f"{prefix} "), line)


def legend_label(line: Column, prefix: str = NETWORK_PREFIX) -> Column:
    return position_label(line, prefix)


def point(lon: Column, lat: Column) -> Column:
    """A point as ``struct<lon, lat>``."""
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def draw_point(lon: Column, lat: Column) -> Column:
    """The drawing order of a point, ``struct<lat, lon>``."""
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def geojson_point(lon: Column, lat: Column) -> Column:
    """GeoJSON Point text with ``[longitude, latitude]``."""
    return F.to_json(F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")))


def geojson_line(points: Column) -> Column:
    """GeoJSON LineString text from an array of ``struct<lon, lat>``."""
    coords = F.transform(points, lambda p: F.array(p["lon"], p["lat"]))
    return F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))
