"""File-level facts about saved snapshots: tags, stamps, envelopes, inventory and freshness.

These jobs read one row per saved file.  Only the envelope is parsed (entity
arrays are read as opaque strings when only their length matters), and jobs
that need no body never read the ``body`` column at all.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import clock, names
from railyard.operators import feeds
from railyard.schemas import FEEDS
from railyard.sources.snapshots import is_corrupt, parsed_once, tag_files
from railyard.sources.tables import spread


def tag_line(snapshots: DataFrame) -> DataFrame:
    """Line code and feed of every saved file, read from its name."""
    return tag_files(snapshots.select("path")).select("path", "feed", "rer_line")


def snapshot_stamp(snapshots: DataFrame) -> DataFrame:
    """Minute stamp of each save time, the name's own minute, and the rebuilt file name."""
    tagged = tag_files(snapshots.select("path", "saved_at"))
    stamp = names.stamp(F.col("saved_at"))
    return tagged.select(
        "path",
        stamp.alias("stamp"),
        F.col("snapshot_minute").alias("name_minute"),
        names.snapshot_file_name(F.col("feed"), F.col("rer_line"), stamp).alias("file_name"),
        (F.col("snapshot_minute") == F.date_trunc("minute", F.col("saved_at"))).alias("same_minute"),
    )


def _envelope(snapshots: DataFrame) -> DataFrame:
    """Tagged files with ``corrupt``, envelope fields and the item count of the feed's array."""
    tagged = spread(tag_files(snapshots.select("path", "saved_at", "size_bytes", "body")))
    parsed = tagged.select(
        "path",
        "saved_at",
        "size_bytes",
        "feed",
        "rer_line",
        "snapshot_minute",
        parsed_once(F.col("body"), None, "_env"),
    )
    # The item count is that of the array named after the file's feed.
    doc_items = F.coalesce(*[F.when(F.col("feed") == feed, F.col("_env").getField(feed)) for feed in FEEDS])
    env = F.col("_env")
    corrupt = is_corrupt(env)
    return parsed.select(
        "path",
        "saved_at",
        "size_bytes",
        "feed",
        "rer_line",
        "snapshot_minute",
        corrupt.alias("corrupt"),
        F.when(~corrupt, F.try_to_timestamp(env["context"]["current_datetime"], F.lit("yyyyMMdd'T'HHmmss"))).alias(
            "context_ts"
        ),
        F.when(~corrupt, env["pagination"]["total_result"].try_cast("long")).alias("total_result"),
        F.when(~corrupt, env["pagination"]["items_on_page"].try_cast("long")).alias("items_on_page"),
        F.when(~corrupt & doc_items.isNotNull(), F.size(doc_items)).cast("int").alias("n_items"),
    )


def scan_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per file: feed, line, minute, envelope facts, item count and a corrupt flag."""
    return _envelope(snapshots).select(
        "path",
        "feed",
        "rer_line",
        "snapshot_minute",
        "context_ts",
        "total_result",
        "items_on_page",
        "n_items",
        "corrupt",
    )


def truncated_feeds(snapshots: DataFrame) -> DataFrame:
    """Valid files whose page holds fewer items than the feed reports in total."""
    env = spread(tag_files(snapshots.select("path", "body"))).select(
        "path", "feed", "rer_line", parsed_once(F.col("body"), None, "env")
    )
    valid = env.where(~is_corrupt(F.col("env")))
    total, on_page = (F.col(f"env.pagination.{c}").try_cast("long") for c in ("total_result", "items_on_page"))
    return valid.where(total > on_page).select(
        "path",
        "feed",
        "rer_line",
        total.alias("total_result"),
        on_page.alias("items_on_page"),
        (total - on_page).alias("missing"),
    )


def snapshot_inventory(snapshots: DataFrame) -> DataFrame:
    """Files per feed, line and day: count, corrupt count, bytes, first and last save."""
    tagged = spread(tag_files(snapshots.select("path", "saved_at", "size_bytes", "body"))).select(
        "feed",
        "rer_line",
        F.to_date("saved_at").alias("day"),
        "saved_at",
        "size_bytes",
        parsed_once(F.col("body"), None, "env"),
    ).withColumn("corrupt", is_corrupt(F.col("env")))
    return tagged.groupBy("feed", "rer_line", "day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("corrupt"), 1)).alias("n_corrupt"),
        F.sum("size_bytes").alias("bytes"),
        F.min("saved_at").alias("first_saved"),
        F.max("saved_at").alias("last_saved"),
    )


def feed_freshness(snapshots: DataFrame) -> DataFrame:
    """Per feed and line: file count, newest name minute and longest gap between distinct minutes.

    Gaps come from the distinct minutes of each (feed, line), which is a small
    table, and ``lag`` over it.
    """
    tagged = tag_files(snapshots.select("path"))
    counts = tagged.groupBy("feed", "rer_line").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("snapshot_minute").alias("last_minute")
    )
    minutes = tagged.where(F.col("snapshot_minute").isNotNull()).select("feed", "rer_line", "snapshot_minute").distinct()
    w = Window.partitionBy("feed", "rer_line").orderBy("snapshot_minute")
    gaps = minutes.select(
        "feed",
        "rer_line",
        (
            (F.unix_timestamp("snapshot_minute") - F.unix_timestamp(F.lag("snapshot_minute").over(w))) / 60
        ).cast("long").alias("gap"),
    )
    max_gap = gaps.groupBy("feed", "rer_line").agg(F.max("gap").alias("max_gap_minutes"))
    return counts.join(max_gap, ["feed", "rer_line"], "left").select(
        "feed", "rer_line", "n_files", "last_minute", "max_gap_minutes"
    )


def transfer_stops(snapshots: DataFrame) -> DataFrame:
    """Stop points listed under two or more lines, with the sorted line list."""
    pairs = feeds.stop_points(snapshots).where(F.col("stop_point_id").isNotNull()).select(
        "stop_point_id", "rer_line"
    ).distinct()
    per_stop = pairs.groupBy("stop_point_id").agg(F.sort_array(F.collect_list("rer_line")).alias("lines"))
    return per_stop.where(F.size("lines") >= 2).select(
        "stop_point_id", F.size("lines").cast("int").alias("n_lines"), "lines"
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Stop times whose stop or clock times differ between snapshots of the same journey.

    Versions are counted from the distinct (stop, arrival, departure) tuples per
    stop time; the oldest and newest departures come from ``min_by``/``max_by``
    so no per-key list is ever collected.
    """
    st = feeds.stop_times(snapshots)
    version = F.struct("stop_point_id", "arrival_time", "departure_time")
    order = F.struct("saved_at", "path")
    per_stop = st.groupBy("rer_line", "journey_id", "stop_seq").agg(
        F.count_distinct(F.to_json(F.struct(version.alias("v")))).alias("n_versions"),
        F.min_by("departure_time", order).alias("first_departure"),
        F.max_by("departure_time", order).alias("last_departure"),
    )
    return per_stop.where(F.col("n_versions") > 1).select(
        "rer_line",
        "journey_id",
        "stop_seq",
        F.col("n_versions").cast("int").alias("n_versions"),
        "first_departure",
        "last_departure",
    )


def journey_id_parts(snapshots: DataFrame) -> DataFrame:
    """Split each distinct journey id into its six ``:``-separated parts."""
    ids = feeds.journeys(snapshots).select("rer_line", "journey_id").distinct()
    parts = F.split(F.col("journey_id"), ":")
    ok = F.col("journey_id").isNotNull() & (F.size(parts) == 6)

    def part(i: int):
        return F.when(ok, F.get(parts, i))

    return ids.select(
        "rer_line",
        "journey_id",
        part(0).alias("kind"),
        part(1).alias("provider"),
        F.when(ok, clock.iso_date(F.get(parts, 2))).alias("service_date"),
        part(3).alias("trip_code"),
        part(4).alias("train_number"),
        part(5).alias("mode"),
        F.coalesce(ok, F.lit(False)).alias("well_formed"),
    )


def _name_key_udf():
    """Pandas UDF: NFC-normalised, lower-cased name with white space trimmed and collapsed.

    Spark has no Unicode normalisation function; the UDF is a self-contained
    closure so that Python workers need only the standard library and pandas.
    """
    import unicodedata

    @F.pandas_udf("string")
    def name_key(names: pd.Series) -> pd.Series:
        return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).lower().split()))

    return name_key


def stop_name_variants(snapshots: DataFrame) -> DataFrame:
    """Stop points listed under two or more raw names, telling cosmetic changes from renames.

    The Python normalisation runs once per distinct (line, stop, name), not per
    listing; the newest name comes from a grouped ``max_by``.
    """
    sp = feeds.stop_points(snapshots).where(F.col("stop_point_id").isNotNull())
    latest = sp.groupBy("rer_line", "stop_point_id").agg(
        F.max_by("stop_point_name", F.struct("saved_at", "path", (-F.col("pos")).alias("p"))).alias("latest_name")
    )
    names = sp.where(F.col("stop_point_name").isNotNull()).select("rer_line", "stop_point_id", "stop_point_name").distinct()
    keyed = names.withColumn("_key", _name_key_udf()(F.col("stop_point_name")))
    counts = keyed.groupBy("rer_line", "stop_point_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_names"),
        F.count_distinct("_key").alias("_n_keys"),
    )
    multi = counts.where(F.col("n_names") >= 2)
    return multi.join(latest, ["rer_line", "stop_point_id"]).select(
        "rer_line", "stop_point_id", "n_names", (F.col("_n_keys") == 1).alias("cosmetic"), "latest_name"
    )
