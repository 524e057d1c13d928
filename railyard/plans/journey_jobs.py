"""Jobs over journeys: paths, positions, progress and timing analytics.

All start from the latest timetable (the newest snapshot of each journey and
stop point) of one data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.operators import analytics, features, graph, journeys, movement, simplify, timetable, transfers
from railyard.sources.snapshots import read_snapshots
from railyard.sources.tables import stored

JOURNEY = ["rer_line", "journey_id"]


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.latest_timetable(read_snapshots(spark, tables_dir))


def paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.journey_paths(latest(spark, tables_dir))


def journey_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ordered path row per journey stop, with numeric coordinates."""
    return paths(spark, tables_dir).select(*journeys.PATH_COLUMNS)


def current_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last stop of every journey with two or more stops."""
    return journeys.current_positions(paths(spark, tables_dir))


def journeys_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journeys and path rows per line, one legend entry each."""
    return journeys.journeys_by_line(paths(spark, tables_dir))


def longest_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest stop count of any journey, and the journey count."""
    return journeys.longest_journey(paths(spark, tables_dir))


def number_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop numbers from 1 in travel order within each journey."""
    return journeys.number_stations(latest(spark, tables_dir))


def journey_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every journey's position at each animation step up to the longest journey."""
    p = paths(spark, tables_dir)
    steps = journeys.longest_journey(p).first()["max_length"] or 0
    return journeys.journey_progress(p, steps)


def recover_stop_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel order of every journey from clock times alone."""
    rows = latest(spark, tables_dir).drop("stop_seq")
    ordered = journeys.recover_stop_order(rows)
    return ordered.select(*JOURNEY, "order_no", "stop_point_id", "arrival_time", "departure_time", "dep_s")


def make_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point and drawing order of every path stop."""
    return journeys.make_points(paths(spark, tables_dir))


def feature_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station, path, progress and position labels of every path stop."""
    return features.feature_labels(paths(spark, tables_dir))


def map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path, station, progress and position features of every journey."""
    return features.map_features(paths(spark, tables_dir))


def dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell time at every stop of every journey."""
    return analytics.dwell_times(latest(spark, tables_dir))


def segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running time between consecutive stops."""
    return analytics.segment_times(paths(spark, tables_dir))


def journey_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First departure to last arrival of every journey."""
    return analytics.journey_durations(paths(spark, tables_dir))


def departures_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per stop, line and hour of day."""
    return analytics.departures_by_hour(latest(spark, tables_dir))


def departure_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and trains by line, stop and hour, with all subtotals."""
    return analytics.departure_totals(latest(spark, tables_dir))


def headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive departures per stop, line and service date."""
    return analytics.headways(latest(spark, tables_dir))


def busiest_stops(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top stops by departures on each line."""
    return analytics.busiest_stops(latest(spark, tables_dir), k)


def unmatched_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line, the stop times the timetable join drops and why."""
    return analytics.unmatched_stop_times(read_snapshots(spark, tables_dir))


def line_service_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First departure, last arrival and journeys per line and service date."""
    return analytics.line_service_span(latest(spark, tables_dir))


def path_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle length of every journey path."""
    return analytics.path_lengths(paths(spark, tables_dir))


def segment_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of running times per line."""
    return analytics.segment_time_quantiles(analytics.segment_times(paths(spark, tables_dir)))


def stop_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected networks of stops linked by consecutive journey stops."""
    p = paths(spark, tables_dir)
    w = F.lead("stop_point_id").over(Window.partitionBy(*JOURNEY).orderBy("stop_no"))
    edges = p.select(F.col("stop_point_id").alias("a"), w.alias("b")).where(F.col("b").isNotNull())
    nodes = p.select(F.col("stop_point_id").alias("node")).where(F.col("node").isNotNull())
    comps = graph.connected_components(edges, nodes)
    return comps.select(F.col("node").alias("stop_point_id"), "component_id", "component_size")


def trains_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of every running train at each minute."""
    return movement.trains_by_minute(paths(spark, tables_dir))


def earliest_arrivals(spark: SparkSession, tables_dir: str, start_s: int = 8 * 3600) -> DataFrame:
    """Earliest arrivals everywhere for a rider who starts at each line's busiest stop."""
    # Both the origins and the paths come from the timetable, so the files are parsed only once.
    rows = stored(latest(spark, tables_dir), "latest-timetable")
    origins = analytics.busiest_stops(rows, k=1).select("rer_line", F.col("stop_point_id").alias("origin_id"))
    return movement.earliest_arrivals(journeys.journey_paths(rows), stored(origins, "origins"), start_s)


def meeting_trains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of trains that stand at the same stop at the same time."""
    return transfers.meeting_trains(paths(spark, tables_dir))


def walking_transfers(spark: SparkSession, tables_dir: str, metres: float = 500.0) -> DataFrame:
    """Stops of different areas within walking distance."""
    return transfers.walking_transfers(transfers.stop_positions(read_snapshots(spark, tables_dir)), metres)


def simplified_paths(spark: SparkSession, tables_dir: str, metres: float = 50.0) -> DataFrame:
    """The fewest stops that keep every journey's drawn line within ``metres``."""
    return simplify.simplified_paths(paths(spark, tables_dir), metres)


def journey_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure changes between the oldest and newest snapshot of each stop time."""
    return analytics.journey_delays(read_snapshots(spark, tables_dir))
