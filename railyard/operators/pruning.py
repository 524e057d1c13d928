"""Which saved files brought something new.

Most saves repeat what an earlier one held.  Here every item of a file is compared with
the last earlier file of the same feed and line that lists it.  Only a digest of each item
is shuffled, and the items of a busy line are spread over tasks by their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.schemas import FEEDS
from railyard.sources.snapshots import is_one_document, tag_files
from railyard.sources.tables import spread

#: A field without a value, as it stands in JSON text behind its name's opening quote.
_EMPTY = r'[^"\\]*+(?:\\.[^"\\]*+)*+":null'


def canonical(item: Column) -> Column:
    """JSON text of a variant value, equal for equal content: fields sorted by name, those without a value left out."""
    return F.regexp_replace(F.regexp_replace(F.to_json(item), f',"{_EMPTY}', ""), r'(?<=\{)"' + _EMPTY + ",?", "")


def changed_files(snapshots: DataFrame) -> DataFrame:
    """``path``, ``feed``, ``rer_line``, ``n_items``, ``n_changed`` and ``keep`` of every saved file.

    Items are the elements of the array named after the feed; those of one file with
    equal ids, or without one, count as one.  An item has changed if the last earlier
    file listing it (by save time, then path) holds other content, or if none does.
    Files without valid JSON have no items and aren't kept.
    """
    files = spread(tag_files(snapshots.select("path", "saved_at", "body")))
    doc = F.try_parse_json(F.when(is_one_document(F.col("body")), F.col("body")))
    parsed = files.select("path", "saved_at", "feed", "rer_line", F.inline(F.array(F.struct(doc.alias("doc")))))
    items = F.coalesce(*[F.when(F.col("feed") == f, F.try_variant_get("doc", f"$.{f}", "array<variant>")) for f in FEEDS])
    each = parsed.select("path", "saved_at", "feed", "rer_line", F.posexplode(items).alias("pos", "item")).select(
        "path", "saved_at", "feed", "rer_line", "pos", F.try_variant_get("item", "$.id", "string").alias("id"),
        F.sha2(F.coalesce(canonical(F.col("item")), F.lit("null")), 256).alias("digest"))
    whole = each.groupBy("path", "saved_at", "feed", "rer_line", "id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "digest"))).getField("digest").alias("content"))
    earlier = F.lag("content").over(Window.partitionBy("feed", "rer_line", "id").orderBy("saved_at", "path"))
    counts = whole.withColumn("changed", ~F.col("content").eqNullSafe(earlier)).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_items"), F.count_if("changed").alias("n_changed"))
    none = F.lit(0).cast("long")
    return tag_files(snapshots.select("path")).join(counts, "path", "left").select(
        "path", "feed", "rer_line", F.coalesce("n_items", none).alias("n_items"), F.coalesce("n_changed", none).alias("n_changed"),
        (F.coalesce("n_changed", none) > 0).alias("keep"))
