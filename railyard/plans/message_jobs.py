"""Jobs over the live message table and the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import features, history, ingest, journeys, messages
from railyard.operators.timetable import latest_timetable
from railyard.schemas import TIMETABLE_COLUMNS
from railyard.sources import store
from railyard.sources.snapshots import read_snapshots
from railyard.sources.tables import read_table, scratch_dir, spread

JOURNEY = ["rer_line", "journey_id"]


def message_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "timetable_messages"))


def response_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


# --- live messages -----------------------------------------------------------------


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message split into its eight fields, or rejected with a reason."""
    return messages.parse_messages(message_table(spark, tables_dir))


def quarantine_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every rejected message with its raw text and reason to a quarantine table, and read it back."""
    out = out_dir or scratch_dir(spark, "message-quarantine")
    messages.quarantine_messages(message_table(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message text, with delivery counts."""
    return messages.dedup_messages(message_table(spark, tables_dir))


def cast_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric coordinates of well-formed messages, null when malformed."""
    return messages.cast_coordinates(message_table(spark, tables_dir))


def stream_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message and accepted counts of every delivery batch."""
    return messages.batch_stats(message_table(spark, tables_dir))


def palette_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Palette colour of each line in first-seen order."""
    return messages.palette_colors(message_table(spark, tables_dir))


def approx_journeys_per_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct journeys per stop and line, from HLL sketches."""
    return messages.approx_journeys_per_stop(message_table(spark, tables_dir))


def live_paths(rows: DataFrame) -> DataFrame:
    """Journey paths from accepted message rows: distinct stops in recovered travel order.

    ``rows`` holds the eight timetable fields as text.  Coordinates become
    doubles; stops are numbered from 1 within each (rer_line, journey_id).
    """
    distinct_rows = rows.select(*TIMETABLE_COLUMNS).distinct()
    ordered = journeys.recover_stop_order(distinct_rows)
    return ordered.select(
        *JOURNEY,
        F.col("order_no").alias("stop_no"),
        "stop_point_id",
        "stop_point_name",
        "arrival_time",
        "departure_time",
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"),
    )


def live_journey_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map features of every journey seen in the live messages, coloured in first-seen order.

    Messages are read and parsed once: one aggregation per distinct row keeps its
    first sighting and is written to the shared scratch folder.  The paths and the
    line colours are both derived from that table.
    """
    rows = messages.accepted_rows(message_table(spark, tables_dir))
    firsts = rows.groupBy(*TIMETABLE_COLUMNS).agg(F.min(F.struct("batch_ts", "msg_id")).alias("_first"))
    seen = scratch_dir(spark, "first-sightings")
    firsts.write.parquet(seen)
    firsts = spark.read.schema(firsts.schema).parquet(seen)
    paths = live_paths(firsts)
    colors = messages.rank_lines(firsts.groupBy("rer_line").agg(F.min("_first").alias("_first")))
    return features.map_features(paths, colors)


def reconcile_live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop times on one side only: in the current timetable, or in the messages sent."""
    latest = latest_timetable(read_snapshots(spark, tables_dir))
    return history.reconcile_live_feed(latest, message_table(spark, tables_dir))


def message_timetable_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved timetable that was current at each message's delivery, and whether they agree."""
    return history.message_timetable_age(message_table(spark, tables_dir), read_snapshots(spark, tables_dir))


# --- the fetch log -----------------------------------------------------------------


def validate_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched response labelled accepted or rejected, with the reason."""
    return ingest.validate_responses(response_table(spark, tables_dir))


def feed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request URL and file prefix of every line and feed."""
    return ingest.feed_requests(response_table(spark, tables_dir))


def complete_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each refresh cycle may be published."""
    return ingest.complete_cycles(response_table(spark, tables_dir))


def line_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed display colour of every requested line code."""
    from railyard.functions.display import line_color

    lines = response_table(spark, tables_dir).select("rer_line").distinct()
    return lines.select("rer_line", line_color(F.col("rer_line")).alias("color"))


def save_snapshots(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep every accepted body in the snapshot store by feed, line and minute, and read the store back."""
    out = store_dir or scratch_dir(spark, "snapshot-store")
    bodies = ingest.accepted_bodies(response_table(spark, tables_dir))
    store.write_store(bodies, out)
    return store.read_store(spark, out)


def ingest_cycle(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """One refresh over the fetch log: validate, store accepted bodies, mark published cycles."""
    out = store_dir or scratch_dir(spark, "snapshot-store")
    responses = response_table(spark, tables_dir)
    result = ingest.ingest_cycle(responses)
    store.write_store(result, out)
    stored = store.read_store(spark, out).select("feed", "rer_line", "stamp", "body")
    marks = result.select("feed", "rer_line", "stamp", "cycle_ts", "published")
    return stored.join(marks, ["feed", "rer_line", "stamp"], "inner").select(
        "feed", "rer_line", "stamp", "cycle_ts", "body", "published"
    )
