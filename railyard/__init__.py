"""railyard: regional-rail timetable data work as PySpark DataFrame jobs.

Feed snapshots (nested JSON documents saved per feed, line and minute) become a
deduplicated timetable of stop times joined to stop points; the timetable becomes
journey paths, vehicle positions and GeoJSON map features; live timetable
messages are parsed, deduplicated and folded into per-journey state with
Structured Streaming.

Subpackages:

* ``sources``   -- reading and writing tables, snapshot bodies, CSV exports,
  the snapshot store and the feed fetcher.
* ``functions`` -- column expressions (clock times, CSV quoting, colours,
  labels, GeoJSON, file-name stamps).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs that read the input tables from a folder and
  compose operators into one result.
* ``streaming`` -- Structured Streaming versions of the jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
