"""Saved feed snapshots: one row per JSON file, parsed with an explicit schema.

The snapshot table has one row per saved file (``path``, ``saved_at``,
``size_bytes``, ``body``).  Feed and line come from the file name, so every
line of a feed is read in one scan instead of one glob per line.  Bodies are
parsed with ``from_json`` in permissive mode with a corrupt-record column: a
body cut short mid-write is flagged instead of failing the job, and its
partially parsed fields are never used.  A valid body with a field of an
unexpected type keeps all its other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard import schemas
from railyard.functions import names
from railyard.sources.tables import read_table, spark_parallelism

SNAPSHOT_TABLE = "feed_snapshots"

#: Saved files whose contents one task works on, some 30 MB of text.
FILES_PER_TASK = 64
#: Partitions to which Spark's shuffle writes each row at once; for more, a task first gathers its rows in memory.
DIRECT_PARTITIONS = 200


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved-snapshot table of a data folder."""
    return read_table(spark, tables_dir, SNAPSHOT_TABLE)


def file_tasks(snapshots: DataFrame) -> int:
    """How many tasks share the work on the contents of ``snapshots``; it grows with the number of files.

    Stored files are compressed twentyfold and lie in few row groups, so the splits of the
    scan tell little about the work.  Only rows are counted here, no body is read.
    """
    return max(spark_parallelism(snapshots.sparkSession), -(-snapshots.count() // FILES_PER_TASK))


def dealt_files(files: DataFrame) -> DataFrame:
    """Rows with ``path``, ``saved_at`` and a body, dealt to enough tasks to parse the bodies.

    A scan's task may read thousands of bodies.  They are dealt by file name, because
    dealing rows in turn sorts them first, and to a limited number of tasks, so a task
    passes each body on without keeping it.
    """
    tasks = max(spark_parallelism(files.sparkSession), min(file_tasks(files.select("path")), DIRECT_PARTITIONS))
    return files.repartition(tasks, "path", "saved_at")


def tag_files(snapshots: DataFrame) -> DataFrame:
    """Add ``feed``, ``rer_line`` and ``snapshot_minute`` read from each file name."""
    path = F.col("path")
    return snapshots.withColumns(
        {
            "feed": names.feed_of(path),
            "rer_line": names.line_of(path),
            "snapshot_minute": names.minute_of(path),
        }
    )


def _parse_options() -> dict[str, str]:
    return {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT_COLUMN, "allowSingleQuotes": "false"}


def is_one_document(body: Column) -> Column:
    """True unless text is left behind the JSON value that ``body`` begins with.

    A shorter file written over a longer one leaves such text, and the parser would
    ignore it.  Here the body becomes a field, and the field behind it must still be
    there.  Values are only skipped, not read.
    """
    wrapped = F.concat(F.lit('{"body":'), body, F.lit(',"~end~":0}'))
    return F.coalesce(F.json_object_keys(wrapped) == F.array(F.lit("body"), F.lit("~end~")), F.lit(False))


def parse_body(body: Column, feed: str | None, with_entities: bool = True) -> Column:
    """``from_json`` of a body with the feed's schema and a corrupt-record slot; null if text is left behind it."""
    return F.from_json(F.when(is_one_document(body), body), schemas.envelope_schema(feed, with_entities), _parse_options())


def parsed_once(body: Column, feed: str | None, name: str) -> Column:
    """The parsed body as column ``name``, computed once per row.

    It sits in a generator, which the optimizer neither repeats in later
    expressions nor moves below a shuffle together with a filter.
    """
    return F.inline(F.array(F.struct(parse_body(body, feed).alias(name))))


def is_corrupt(doc: Column) -> Column:
    """True when the parsed body was not valid JSON.

    Spark also keeps the text of a valid body if a field has an unexpected type,
    so the texts kept are checked once more.
    """
    kept = doc.getField(schemas.CORRUPT_COLUMN)
    return doc.isNull() | (kept.isNotNull() & F.try_parse_json(kept).isNull())


def feed_documents(snapshots: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Valid documents of one feed: tagged file columns plus ``doc`` (the parsed body).

    Files of other feeds are filtered out before the body is parsed, and bodies
    that are not valid JSON are set aside.  ``keep`` names the file columns to
    carry along (default ``path``, ``saved_at``, ``rer_line``).
    """
    keep = keep or ["path", "saved_at", "rer_line"]
    tagged = tag_files(snapshots.select("path", "saved_at", "body"))
    files = dealt_files(tagged.where(F.col("feed") == feed))
    parsed = files.select(*keep, parsed_once(F.col("body"), feed, "doc"))
    return parsed.where(~is_corrupt(F.col("doc")))
