"""Refresh cycles over the fetch log: requests, validation, accepted bodies and publication.

A refresh cycle requests each feed of each line.  A response is accepted only
when it has status 200 and a body that carries neither ``Token absent`` nor
``error`` (plain case-sensitive substrings, so a stop named ``Terror Bay`` also
rejects a body; ``match="key"`` tests for a top-level ``error`` key instead).
A cycle is published only when every response in it was accepted; accepted
bodies are kept in the snapshot store either way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions import names

# Feeds requested per line and the URL suffix of each.
FEED_SUFFIXES = [
    ("lines", ""),
    ("stop_points", "/stop_points"),
    ("stop_areas", "/stop_areas"),
    ("vehicle_journeys", "/vehicle_journeys"),
]

DEFAULT_BASE_URL = "https://api.transit-feed.example/v1/coverage/netx/lines/line:NETX:"
DEFAULT_COUNT = 200


def reject_reason(status: Column, body: Column, match: str = "substring") -> Column:
    """First reason a response is rejected, or null when accepted."""
    if match == "key":
        has_error = F.get_json_object(body, "$.error").isNotNull()
    else:
        has_error = body.contains("error")
    return (
        F.when(status.isNull(), F.lit("no_response"))
        .when(status != 200, F.lit("status"))
        .when(body.isNull(), F.lit("empty"))
        .when(body.contains("Token absent"), F.lit("token"))
        .when(has_error, F.lit("error"))
    )


def validate_responses(responses: DataFrame, match: str = "substring") -> DataFrame:
    """Every response labelled accepted or rejected, with the reason."""
    reason = reject_reason(F.col("status"), F.col("body"), match)
    return responses.select(
        "response_id",
        "cycle_ts",
        "rer_line",
        "feed",
        "status",
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
    )


def feed_requests(lines: DataFrame, base_url: str = DEFAULT_BASE_URL, count: int = DEFAULT_COUNT) -> DataFrame:
    """Each line paired with each feed: request URL and snapshot file prefix.

    The four feeds are an array literal exploded per line, so no join is needed.
    """
    feeds = F.array(*[F.struct(F.lit(f).alias("feed"), F.lit(s).alias("suffix")) for f, s in FEED_SUFFIXES])
    pairs = lines.select("rer_line").distinct().select("rer_line", F.explode(feeds).alias("f"))
    return pairs.select(
        "rer_line",
        F.col("f.feed").alias("feed"),
        F.concat(F.lit(base_url), F.col("rer_line"), F.col("f.suffix"), F.lit(f"?count={int(count)}")).alias("url"),
        F.concat(F.col("f.feed"), F.lit("_"), F.col("rer_line")).alias("file_prefix"),
    )


def complete_cycles(responses: DataFrame, match: str = "substring") -> DataFrame:
    """Per refresh cycle: requests, accepted requests, rejected responses and whether to publish."""
    v = validate_responses(responses.select("response_id", "cycle_ts", "rer_line", "feed", "status", "body"), match)
    per_request = v.groupBy("cycle_ts", "rer_line", "feed").agg(
        F.max(F.col("accepted").cast("int")).alias("_any_ok"),
        F.count(F.when(~F.col("accepted"), 1)).alias("_rejected"),
    )
    per_cycle = per_request.groupBy("cycle_ts").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("_any_ok").cast("long").alias("n_accepted"),
        F.sum("_rejected").cast("long").alias("n_rejected"),
    )
    return per_cycle.select("cycle_ts", "n_requests", "n_accepted", "n_rejected", (F.col("n_rejected") == 0).alias("complete"))


def accepted_bodies(responses: DataFrame, match: str = "substring") -> DataFrame:
    """One row per (feed, rer_line, stamp) with an accepted response: the latest accepted body.

    ``stamp`` is the cycle's minute; a later response in the same minute
    replaces an earlier one (``max_by`` on ``response_id``).
    """
    ok = responses.where(reject_reason(F.col("status"), F.col("body"), match).isNull())
    stamped = ok.withColumn("stamp", names.stamp(F.col("cycle_ts")))
    latest = stamped.groupBy("feed", "rer_line", "stamp").agg(
        F.max_by(F.struct("body", "cycle_ts"), "response_id").alias("_w")
    )
    return latest.select(
        "feed",
        "rer_line",
        "stamp",
        names.snapshot_file_name(F.col("feed"), F.col("rer_line"), F.col("stamp")).alias("file_name"),
        F.col("_w.body").alias("body"),
        F.col("_w.cycle_ts").alias("cycle_ts"),
    )


def ingest_cycle(responses: DataFrame, match: str = "substring") -> DataFrame:
    """Accepted bodies per feed, line and minute, each marked with whether its cycle is published."""
    bodies = accepted_bodies(responses, match)
    cycles = complete_cycles(responses, match).select("cycle_ts", F.col("complete").alias("published"))
    return bodies.join(cycles, "cycle_ts", "left").select(
        "feed", "rer_line", "stamp", "cycle_ts", "body", F.coalesce("published", F.lit(False)).alias("published")
    )
