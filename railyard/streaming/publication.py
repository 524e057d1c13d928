"""When each saved snapshot file was published, and which ones are overdue.

Files and refresh batches arrive as two streams.  Both are cut into windows as long as
a file may wait.  A batch that can still publish a file in time starts in the file's own
window or the next one, so each batch is entered in two windows, and a line's files and
batches of one window meet in one group.  A group is finished when neither stream can
add to it any more.  Its files are then reported once and for all, whichever stream was
ahead, and the state holds no more than the windows still open.  After a restart,
reports go on as soon as both streams have brought new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.schemas import SNAPSHOT_FILES
from railyard.sources.snapshots import is_corrupt, parsed_once, tag_files
from railyard.streaming.messages import _start, _write_batch, parquet_stream
from railyard.streaming.monitoring import TIMETABLE_FEEDS

REFRESH_LOG = "log_id long, rer_line string, started_at timestamp, published_at timestamp"
PUBLICATIONS = "path string, rer_line string, saved_at timestamp, log_id long, published_at timestamp"


def publications(files: DataFrame, log: DataFrame, wait_s: int = 900, delay_s: int = 3600) -> DataFrame:
    """One row per valid file of the timetable's feeds, with the batch that published it within ``wait_s`` seconds.

    A batch sees the files saved up to its start.  Of those that see a file and didn't
    fail, the first to publish counts, and of equal ones that with the smallest
    ``log_id``.  ``log_id`` and ``published_at`` are null for an overdue file.

    Rows of either stream may be read ``delay_s`` out of order.  Rows that don't count
    still move the clock on, so they are emptied here, not filtered out.
    """
    late = f"{wait_s + delay_s} seconds"
    wait = F.make_dt_interval(secs=F.lit(wait_s))
    file_type, run_type = "struct<path: string, saved_at: timestamp>", "struct<published_at: timestamp, log_id: bigint, started_at: timestamp>"
    parsed = tag_files(files).select("path", "rer_line", "saved_at", "feed", parsed_once(F.col("body"), None, "doc"))
    counts = F.col("feed").isin(TIMETABLE_FEEDS) & ~is_corrupt(F.col("doc"))
    saved = parsed.withColumn("at", F.col("saved_at")).withWatermark("at", late).select(
        "at", "rer_line", F.when(counts, F.struct("path", "saved_at")).cast(file_type).alias("file"), F.lit(None).cast(run_type).alias("run"))
    runs = log.withColumn("at", F.explode(F.array(F.col("started_at"), F.col("started_at") - wait))).withWatermark("at", late).select(
        "at", "rer_line", F.lit(None).cast(file_type).alias("file"),
        F.when(F.col("published_at").isNotNull(), F.struct("published_at", "log_id", "started_at")).cast(run_type).alias("run"))
    groups = saved.unionByName(runs).groupBy("rer_line", F.window("at", f"{wait_s} seconds")).agg(
        F.collect_list("file").alias("files"), F.collect_list("run").alias("runs"))
    in_time = F.array_min(F.filter("runs", lambda r: (r["started_at"] >= F.col("file.saved_at")) & (r["published_at"] <= F.col("file.saved_at") + wait)))
    return groups.select("rer_line", "runs", F.explode("files").alias("file")).select(
        "file.path", "rer_line", "file.saved_at", in_time.alias("run")
    ).select("path", "rer_line", "saved_at", "run.log_id", "run.published_at")


def stream_publications(
    spark: SparkSession, files_root: str, log_root: str, out: str, checkpoint: str, wait_s: int = 900, delay_s: int = 3600,
    available_now: bool = True, interval: str = "1 minute",
) -> StreamingQuery:
    """Write :func:`publications` of a folder of snapshot rows and one of refresh-log rows while both grow."""
    found = publications(parquet_stream(spark, files_root, SNAPSHOT_FILES), parquet_stream(spark, log_root, REFRESH_LOG), wait_s, delay_s)
    return _start(found, lambda df, bid: _write_batch(df, out, bid), checkpoint, available_now, interval)


def read_publications(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{PUBLICATIONS}, batch_id int").parquet(out).drop("batch_id")
