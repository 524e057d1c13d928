"""Jobs over the saved snapshots: each reads the input tables of one folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that write (exports, the
snapshot store) put their output in a fresh folder under the session's shared
checkpoint folder unless given one, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import feeds, history, pruning, snapshots, timetable
from railyard.operators.messages import format_messages as format_rows
from railyard.sources import timetable_csv
from railyard.sources.snapshots import read_snapshots
from railyard.sources.tables import read_table, scratch_dir


def snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_snapshots(spark, tables_dir)


# --- file-level jobs -------------------------------------------------------------


def tag_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and line code of every saved file, from its name."""
    return snapshots.tag_line(snapshot_table(spark, tables_dir))


def scan_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved file with feed, line, minute, envelope facts, item count and corrupt flag."""
    return snapshots.scan_snapshots(snapshot_table(spark, tables_dir))


def snapshot_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's save minute as a name stamp, and the stamp read back from the name."""
    return snapshots.snapshot_stamp(snapshot_table(spark, tables_dir))


def truncated_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose page holds fewer items than the feed reports in total."""
    return snapshots.truncated_feeds(snapshot_table(spark, tables_dir))


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files per feed, line and day with corrupt counts and first and last saves."""
    return snapshots.snapshot_inventory(snapshot_table(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest minute, file count and longest gap per feed and line."""
    return snapshots.feed_freshness(snapshot_table(spark, tables_dir))


# --- flattened feeds ---------------------------------------------------------------


def explode_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per journey of every vehicle-journeys file."""
    return feeds.explode_journeys(snapshot_table(spark, tables_dir))


def flatten_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop time of every journey of every file, with its position."""
    return feeds.flatten_stop_times(snapshot_table(spark, tables_dir))


def flatten_stop_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop point of every stop-points file."""
    return feeds.flatten_stop_points(snapshot_table(spark, tables_dir))


def flatten_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every lines file, with hours and route count."""
    return feeds.flatten_lines(snapshot_table(spark, tables_dir))


def flatten_stop_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop area, region and zip code of every stop-areas file."""
    return feeds.flatten_stop_areas(snapshot_table(spark, tables_dir))


def stop_area_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct external codes of every stop area per line."""
    return feeds.stop_area_codes(snapshot_table(spark, tables_dir))


def stop_area_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regions and zip codes of the stop area around each line's stop points."""
    return feeds.stop_area_regions(snapshot_table(spark, tables_dir))


def journey_id_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six parts of every journey id, with its service date."""
    return snapshots.journey_id_parts(snapshot_table(spark, tables_dir))


def transfer_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop points listed under more than one line."""
    return snapshots.transfer_stops(snapshot_table(spark, tables_dir))


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop times that differ between snapshots of the same journey."""
    return snapshots.snapshot_changes(snapshot_table(spark, tables_dir))


# --- the timetable -----------------------------------------------------------------


def timetable_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published timetable built from every saved snapshot (not exported)."""
    return timetable.build_timetable(snapshot_table(spark, tables_dir))


def refresh_timetable(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Build the timetable from all snapshots, replace the CSV export with it, and read it back."""
    out = out_dir or scratch_dir(spark, "timetable-export")
    timetable_csv.write_timetable_csv(timetable_of(spark, tables_dir), out, single_file=single_file)
    return timetable_csv.read_timetable_csv(spark, out)


def export_timetable_csv(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write the timetable as sorted CSV and read it back numbered in file order."""
    out = out_dir or scratch_dir(spark, "timetable-export")
    timetable_csv.write_timetable_csv(timetable_of(spark, tables_dir), out, single_file=single_file)
    return timetable_csv.read_timetable_numbered(spark, out)


def join_stop_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable rows with the number of snapshot pairs producing each."""
    return timetable.join_stop_points(snapshot_table(spark, tables_dir))


def latest_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable from the newest snapshot of each journey and stop point."""
    return timetable.latest_timetable(snapshot_table(spark, tables_dir))


def timetable_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each stop time with the period it was valid."""
    return history.timetable_history(snapshot_table(spark, tables_dir))


def sort_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timetable numbered in export order."""
    return timetable.sort_timetable(timetable_of(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first rows of each line in export order."""
    return timetable.preview_rows(timetable_of(spark, tables_dir), n)


def filter_journey(spark: SparkSession, tables_dir: str, journey_id: str | None = None, line: str = "A") -> DataFrame:
    """Timetable rows of one journey; by default the smallest journey id of ``line``."""
    tt = timetable_of(spark, tables_dir)
    if journey_id is None:
        journey_id = tt.where(F.col("rer_line") == line).agg(F.min("journey_id")).first()[0]
    if journey_id is None:
        return tt.limit(0)
    return timetable.filter_journey(tt, journey_id)


def select_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timetable rows of the watched journeys, labelled with the watchlist's lines."""
    return timetable.select_watchlist(timetable_of(spark, tables_dir), read_table(spark, tables_dir, "watchlist"))


def format_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timetable row with its message line."""
    return format_rows(timetable_of(spark, tables_dir))


def stop_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop points whose name changed between snapshots, cosmetic or real."""
    return snapshots.stop_name_variants(snapshot_table(spark, tables_dir))


def prune_snapshots(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Report which saved files brought something new, and copy those to the new data folder ``store``.

    All timetable jobs give the same rows from ``store`` as from ``tables_dir``, which stays as it is.
    """
    store = store or scratch_dir(spark, "pruned")
    files, report = snapshot_table(spark, tables_dir), f"{scratch_dir(spark, 'pruning')}/report"
    pruning.changed_files(files).write.parquet(report)
    found = spark.read.parquet(report)
    files.join(found.where("keep").select("path"), "path", "left_semi").select(*files.columns).write.parquet(f"{store}/feed_snapshots.parquet")
    return found
