"""Watching the streams: how far the refresh lags behind its files, and how the live feed flows.

Each micro-batch writes small rows about its input under its own id, so a replay after
a restart replaces them.  Reports add these rows up, which makes them independent of the
order in which files arrive, and they can be read while the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.schemas import SNAPSHOT_FILES
from railyard.sources.snapshots import is_corrupt, parsed_once, tag_files
from railyard.streaming.messages import _start, _write_batch, message_stream, parquet_stream

#: The feeds that the published timetable is made of.
TIMETABLE_FEEDS = ["vehicle_journeys", "stop_points"]
#: Seconds that one batch of the live feed covers.
BATCH_S = 10


def stream_timetable_files(
    spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Log line and save time of every valid file of the timetable's feeds, from a folder of snapshot rows."""
    files = tag_files(parquet_stream(spark, root, SNAPSHOT_FILES, max_files_per_trigger))
    files = files.where(F.col("feed").isin(TIMETABLE_FEEDS)).select("path", "rer_line", "saved_at", parsed_once(F.col("body"), None, "doc"))
    valid = files.where(~is_corrupt(F.col("doc")))
    return _start(valid.select("path", "rer_line", "saved_at"), lambda df, bid: _write_batch(df, out, bid),
                  checkpoint, available_now, interval)


def read_timetable_files(spark: SparkSession, out: str) -> DataFrame:
    """The files logged by :func:`stream_timetable_files`."""
    return spark.read.schema("path string, rer_line string, saved_at timestamp, batch_id int").parquet(out).drop("batch_id")


def refresh_lag(files: DataFrame, log: DataFrame) -> DataFrame:
    """Per line, minutes from a file's save to the first publication of a refresh that saw it.

    A refresh sees the files saved up to its start; one without ``published_at``
    failed.  Files that no refresh has published yet are counted as waiting.

    The running minimum works within one day of a line at a time, and the minima of
    later days are added from a table with one row per line and day.
    """
    seen = files.select("rer_line", F.col("saved_at").alias("at"), F.lit(None).cast("timestamp").alias("published_at"), F.lit(True).alias("file"))
    runs = log.where("published_at is not null").select("rer_line", F.col("started_at").alias("at"), "published_at", F.lit(False).alias("file"))
    events = seen.unionByName(runs).withColumn("day", F.to_date("at"))
    days = events.groupBy("rer_line", "day").agg(F.min("published_at").alias("_first"))
    later = Window.partitionBy("rer_line").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("rer_line", "day", F.min("_first").over(later).alias("_later"))
    # The frame ends with all rows of equal time, so a refresh also sees files saved as it starts.
    onward = Window.partitionBy("rer_line", "day").orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_same", F.min("published_at").over(onward)).where("file").join(days, ["rer_line", "day"])
    lag = (F.unix_micros(F.least("_same", "_later")) - F.unix_micros("at")) / 60_000_000
    return found.select("rer_line", lag.alias("lag")).groupBy("rer_line").agg(
        F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("lag").isNull()).alias("n_waiting"),
        F.avg("lag").alias("mean_lag_minutes"), F.max("lag").alias("max_lag_minutes"))


def stream_live_stats(
    spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = True, interval: str = "10 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Log how often each message id came in every ten-second batch of the live feed.

    :func:`live_stats` turns the log into the report, at any time.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        start = F.timestamp_seconds(F.floor(F.unix_micros("batch_ts") / (BATCH_S * 1_000_000)) * BATCH_S)
        _write_batch(batch.groupBy(start.alias("batch_start"), "msg_id").agg(F.count(F.lit(1)).alias("n")), out, batch_id)

    return _start(message_stream(spark, root, max_files_per_trigger), run, checkpoint, available_now, interval)


def live_stats(spark: SparkSession, out: str) -> DataFrame:
    """Per ten-second batch with messages: rows, redeliveries, and the empty batches just before it."""
    log = spark.read.schema("batch_start timestamp, msg_id long, n long, batch_id int").parquet(out)
    ids = log.groupBy("batch_start", "msg_id").agg(F.sum("n").alias("n"))
    batches = ids.groupBy("batch_start").agg(F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_redelivered"))
    # The batch before the first one of a day is the last of an earlier day; days are few.
    batches = batches.withColumn("day", F.to_date("batch_start"))
    days = batches.groupBy("day").agg(F.max("batch_start").alias("_last"))
    days = days.select("day", F.lag("_last").over(Window.orderBy("day")).alias("_last"))
    before = F.coalesce(F.lag("batch_start").over(Window.partitionBy("day").orderBy("batch_start")), F.col("_last"))
    gap = (F.unix_seconds("batch_start") - F.unix_seconds(before)) / BATCH_S - 1
    return batches.join(days, "day").select(
        "batch_start", "n_rows", "n_redelivered", F.coalesce(gap.cast("long"), F.lit(0).cast("long")).alias("n_empty_before"))
