"""When lines are active in the live feed, and how busy they are.

Streams finish a result once their clock, the newest time read less the allowed delay,
shows that nothing can change it any more.  A stream that has gone quiet keeps its last
results open; any later row moves the clock on, also a message without a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railyard.functions import clock
from railyard.operators.analytics import service_date
from railyard.operators.messages import accepted_rows
from railyard.streaming.messages import _start, _write_batch, message_stream

#: Minutes in a window of line rates, and minutes after which a message is late.
WINDOW_MIN, LATE_MIN = 10, 10
#: The first departure of a service day; earlier times belong to the day before.
OPENING_S = 4 * 3600 + 41 * 60


def once(messages: DataFrame, delay_s: int) -> DataFrame:
    """Messages without redeliveries, which have equal ids and times, however far apart they are read within the delay."""
    return messages.withWatermark("batch_ts", f"{delay_s + 1} seconds").dropDuplicates(["msg_id", "batch_ts"])


def stream_line_spells(
    spark: SparkSession, root: str, out: str, checkpoint: str, gap_s: int = 600, delay_s: int = 3600, available_now: bool = True,
    interval: str = "10 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each line's spells of activity: unbroken runs of messages, ended by more than ``gap_s`` of silence.

    Messages may be read ``delay_s`` out of order; one that comes between two spells joins
    them.  A spell is written once, when nothing can change it any more.
    """
    spells = once(message_stream(spark, root, max_files_per_trigger), delay_s).where(F.col("line_key").isNotNull()).groupBy(
        "line_key", F.session_window("batch_ts", f"{gap_s} seconds")).agg(
        F.min("batch_ts").alias("started_at"), F.max("batch_ts").alias("ended_at"), F.count(F.lit(1)).alias("n_messages"))
    return _start(spells.select("line_key", "started_at", "ended_at", "n_messages"),
                  lambda df, bid: _write_batch(df, out, bid), checkpoint, available_now, interval)


def read_line_spells(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("line_key string, started_at timestamp, ended_at timestamp, n_messages long, batch_id int").parquet(out).drop("batch_id")


def departure_moment(journey_id: Column, departure_time: Column) -> Column:
    """The departure as a UTC timestamp: its clock time on the journey's service date, or the day after before service opens."""
    since_opening = (clock.seconds(departure_time) - OPENING_S + clock.DAY_S) % clock.DAY_S
    return F.timestamp_seconds(F.unix_date(service_date(journey_id)).cast("long") * clock.DAY_S + OPENING_S + since_opening)


def stream_line_rates(
    spark: SparkSession, root: str, out: str, late_out: str, checkpoint: str, delay_s: int = 3600, available_now: bool = True,
    interval: str = "10 seconds", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count the messages of each line by the minute of their departure; late ones go to a table of their own.

    A message is late if it was delivered more than ten minutes after its departure.
    :func:`line_rates` adds the counts up to sliding windows.
    """
    fields = accepted_rows(once(message_stream(spark, root, max_files_per_trigger), delay_s))
    moment = departure_moment(F.col("journey_id"), F.col("departure_time"))
    rows = fields.select("msg_id", "batch_ts", "rer_line", moment.alias("departs_at"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        timed = batch.where(F.col("rer_line").isNotNull() & F.col("departs_at").isNotNull())
        late = F.col("batch_ts") > F.col("departs_at") + F.expr(f"interval {LATE_MIN} minutes")
        _write_batch(timed.where(late), late_out, batch_id)
        minutes = timed.where(~late).groupBy("rer_line", F.date_trunc("minute", "departs_at").alias("minute")).agg(F.count(F.lit(1)).alias("n"))
        # One more row tells how far the stream has come.
        heard = batch.agg(F.max("batch_ts").alias("minute")).where("minute is not null").select(
            F.lit(None).cast("string").alias("rer_line"), "minute", F.lit(0).cast("long").alias("n"))
        _write_batch(minutes.unionByName(heard), out, batch_id)
        batch.unpersist()

    return _start(rows, run, checkpoint, available_now, interval)


def line_rates(spark: SparkSession, out: str, late_out: str) -> DataFrame:
    """``n_on_time`` and ``n_late`` messages per line in the ten minutes from each full minute on.

    ``final`` is true once no message on time can still reach the window; ``n_late`` may
    grow later.
    """
    counts = spark.read.schema("rer_line string, minute timestamp, n long, batch_id int").parquet(out)
    late = spark.read.schema("msg_id long, batch_ts timestamp, rer_line string, departs_at timestamp, batch_id int").parquet(late_out)
    # A single row.
    heard = counts.where("rer_line is null").agg(F.max("minute").alias("heard"))
    minutes = counts.where("rer_line is not null").select("rer_line", "minute", F.col("n").alias("n_on_time"), F.lit(0).alias("n_late")).unionByName(
        late.select("rer_line", F.date_trunc("minute", "departs_at").alias("minute"), F.lit(0).alias("n_on_time"), F.lit(1).alias("n_late")))
    minutes = minutes.groupBy("rer_line", "minute").agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))
    starts = F.sequence(F.col("minute") - F.expr(f"interval {WINDOW_MIN - 1} minutes"), F.col("minute"), F.expr("interval 1 minute"))
    windows = minutes.withColumn("window_start", F.explode(starts)).groupBy("rer_line", "window_start").agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))
    closed = F.col("window_start") + F.expr(f"interval {WINDOW_MIN + LATE_MIN} minutes") <= F.col("heard")
    return windows.join(F.broadcast(heard), how="cross").select("rer_line", "window_start", "n_on_time", "n_late", closed.alias("final"))
