"""Column expressions over snapshot file names.

A snapshot is saved as ``<feed>_<line>-<yyyy-MM-dd-HH-mm>[-N].json``: the feed
is one of four fixed names, the line is the text between the feed's ``_`` and
the ``-`` that starts the minute, and ``-N`` marks a second save in the same
minute.  Reading feed and line from the name lets one scan cover every line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name pattern of a saved snapshot: feed, line, minute stamp, optional -N suffix.
SNAPSHOT_NAME = r"^(lines|stop_points|stop_areas|vehicle_journeys)_(.*)-([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})(-[0-9]+)?\.json$"

# Minute stamp format used in snapshot file names.
STAMP_FORMAT = "yyyy-MM-dd-HH-mm"


def plain_path(uri: Column) -> Column:
    """The path in a file's URI with percent codes decoded; a plus sign stays one."""
    return F.coalesce(F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), uri)


def file_name(path: Column) -> Column:
    """Last ``/``-separated part of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _part(path: Column, group: int) -> Column:
    value = F.regexp_extract(file_name(path), SNAPSHOT_NAME, group)
    return F.when(value != "", value)


def feed_of(path: Column) -> Column:
    """Feed name from a snapshot path, null when the name does not fit the pattern."""
    return _part(path, 1)


def line_of(path: Column) -> Column:
    """Line code from a snapshot path, exactly as written."""
    return _part(path, 2)


def stamp_of(path: Column) -> Column:
    """``yyyy-MM-dd-HH-mm`` text from a snapshot path."""
    return _part(path, 3)


def minute_of(path: Column) -> Column:
    """The file name's minute as a timestamp; null when it does not parse."""
    return F.try_to_timestamp(stamp_of(path), F.lit(STAMP_FORMAT))


def stamp(ts: Column) -> Column:
    """Format a timestamp as the minute stamp of a snapshot name."""
    return F.date_format(ts, STAMP_FORMAT)


def snapshot_file_name(feed: Column, line: Column, stamp_text: Column) -> Column:
    """``<feed>_<line>-<stamp>.json``."""
    return F.concat(feed, F.lit("_"), line, F.lit("-"), stamp_text, F.lit(".json"))
