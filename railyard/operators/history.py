"""The timetable through time, and compared with what was sent to viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators import feeds
from railyard.operators.messages import accepted_rows, distinct_messages
from railyard.operators.timetable import TIME_KEY

JOURNEY = ["rer_line", "journey_id"]


def timetable_history(snapshots: DataFrame) -> DataFrame:
    """Every version of each stop time, with the period in which the saved files showed it.

    A version is an unbroken run of files with equal values, among the files that
    list the journey.  It ends with the next of these that shows other values or
    lacks the position; the current version has no end.  Returning to earlier
    values starts a new version.

    Each file's stop times are compared with those of the journey's files before
    and after it.  Only the first and last file of a version go on from there, so an
    unchanged timetable costs little however often it is saved.
    """
    values = F.transform("stop_times", lambda s: F.struct(
        s["stop_point"]["id"].alias("stop_point_id"), s["arrival_time"].alias("arrival_time"),
        s["departure_time"].alias("departure_time")))
    # Of several listings at one moment counts the file with the greatest path, and its first entry.
    listed = feeds.journeys_together(snapshots).groupBy(*JOURNEY, "saved_at").agg(
        F.max_by(values, F.struct("path", -F.col("journey_pos"))).alias("stops"))
    order = Window.partitionBy(*JOURNEY).orderBy("saved_at")
    listed = listed.withColumns({"_before": F.lag("stops").over(order), "_after": F.lead("stops").over(order),
                                 "_until": F.lead("saved_at").over(order)})
    stops = listed.select(*JOURNEY, "saved_at", "_before", "_after", "_until", F.posexplode("stops").alias("stop_seq", "_s"))
    ends = stops.select(
        *JOURNEY, "stop_seq", "saved_at", "_s", "_until",
        (~F.get("_before", F.col("stop_seq")).eqNullSafe(F.col("_s"))).alias("_begins"),
        (~F.get("_after", F.col("stop_seq")).eqNullSafe(F.col("_s"))).alias("_ends"),
    ).where("_begins or _ends")
    versions = Window.partitionBy(*JOURNEY, "stop_seq").orderBy("saved_at")
    valid_to = F.when(F.col("_ends"), F.col("_until")).otherwise(F.lead("_until").over(versions))
    return ends.withColumn("valid_to", valid_to).where("_begins").select(
        *JOURNEY, F.col("stop_seq").cast("int").alias("stop_seq"), F.col("saved_at").alias("valid_from"), "valid_to", "_s.*")


def reconcile_live_feed(latest: DataFrame, messages: DataFrame) -> DataFrame:
    """Stop times of the current timetable that were never sent, and sent ones that it doesn't hold.

    ``finding`` is ``not_sent`` or ``not_published``.  Names and coordinates aren't
    compared.  Both sides meet in one aggregation, where null equals null and
    repeats collapse before the shuffle.
    """
    published = latest.select(*TIME_KEY, F.lit(True).alias("_published"))
    sent = accepted_rows(messages).select(*TIME_KEY, F.lit(False).alias("_published"))
    calls = published.unionByName(sent).groupBy(*TIME_KEY).agg(
        F.bool_or("_published").alias("_published"), F.bool_or(~F.col("_published")).alias("_sent"))
    return calls.where(F.col("_published") != F.col("_sent")).select(
        "rer_line", "journey_id", "stop_point_id", "arrival_time", "departure_time",
        F.when(F.col("_published"), "not_sent").otherwise("not_published").alias("finding"))


def message_timetable_age(messages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """For each accepted message, the newest saved file that listed its journey when it was delivered.

    ``age_s`` tells how old that file was, and ``agrees`` whether it had the message's stop
    and times; null equals null.  Messages without such a file, or without a line or
    journey, have nulls there.

    Files and messages of a journey are sorted into one sequence, in which each message
    looks back to the last file.  So no message is joined with the files before that one.
    """
    stop = ["stop_point_id", "arrival_time", "departure_time"]
    stops = F.transform("stop_times", lambda s: F.struct(s["stop_point"]["id"].alias(stop[0]), *[s[c].alias(c) for c in stop[1:]]))
    files = feeds.journeys(snapshots).where("journey_id is not null").groupBy(*JOURNEY, "saved_at", "path").agg(
        F.min_by(F.struct(stops.alias("stops")), "journey_pos").alias("first"))
    files = files.select(*JOURNEY, F.col("saved_at").alias("at"), "path", F.struct("path", "saved_at", "first.stops").alias("version"))
    sent = accepted_rows(distinct_messages(messages)).select(*JOURNEY, F.col("batch_ts").alias("at"), "msg_id", F.struct(*stop).alias("stop"))
    known = F.col("rer_line").isNotNull() & F.col("journey_id").isNotNull()
    # A file saved at the moment of delivery counts, so files come first: only they have a path.
    before = Window.partitionBy(*JOURNEY).orderBy("at", F.col("path").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = files.unionByName(sent.where(known), allowMissingColumns=True)
    dated = events.withColumn("version", F.last("version", ignorenulls=True).over(before)).where("msg_id is not null").drop("path")
    found = dated.unionByName(sent.where(~known), allowMissingColumns=True)
    # Nulls inside the compared structs are equal.
    age = F.floor((F.unix_micros("at") - F.unix_micros("version.saved_at")) / 1_000_000)
    agrees = F.coalesce(F.array_contains("version.stops", F.col("stop")), F.lit(False))
    return found.select("msg_id", F.col("at").alias("batch_ts"), *JOURNEY, F.col("version.path").alias("version_path"),
                        F.col("version.saved_at").alias("version_saved_at"), age.cast("long").alias("age_s"),
                        F.when(F.col("version").isNotNull(), agrees).alias("agrees"))
