"""Web archives: pages written as WARC records, and records found again by verified boundaries.

Writing: pages with equal content of some length are stored once, as a response; the
others become revisit records that refer to it.

Reading: an archive is one long byte stream that is read in many splits.  The bytes
that begin a record may also occur inside a page, so they only mark candidates.  Each
candidate states its length and thus where its successor must begin.  Candidates that
follow each other without a gap form runs, and pointer jumping from the start of each
file over the runs finds those on the true chain.  All others lie inside payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.storage import stored

MAGIC, GAP = "WARC/1.0\r\n", "\r\n\r\n"
#: Payloads of fewer bytes are always stored in full.
LEAST_SHARED = 1000


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row to archive files under ``path``; null payloads are empty.

    Of rows with equal payloads of at least ``LEAST_SHARED`` bytes, that with the largest
    id is a response and the others revisit it; a row without an id is always a response,
    and so is each of several with the largest id.  Ids become part of the record ids,
    where a null is an empty text.
    """
    page = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce(payload_col, F.lit("")).alias("payload"))
    page = page.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload").cast("long")})
    shared = (
        page.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first")
    )
    # Stored first, so that the planner knows its size: pages are shuffled only if it is too large to broadcast,
    # and then adaptive execution splits the partition of a payload with many copies.
    rows = page.join(stored(shared, "shared-payloads"), "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))

    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(
            field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))),
            field("Payload-Length", F.col("size").cast("string")))).otherwise(F.lit("")),
        field("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    rows.select(F.concat(head, body).alias("value")).write.option("lineSep", GAP).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all uncompressed archive files under ``path``.

    Columns: ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``declared_digest``, ``payload_bytes`` and ``payload_digest``
    (hexadecimal SHA-1).  The last two are measured on the stored payload, or taken from the
    header where a revisit stores none.  A file whose records break off keeps those before.
    """
    pieces = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("nth"), "value")
    found = stored(_candidates(pieces), "record-candidates")
    records = _on_chain(_located(found))
    whole = records.where("stored is not null")
    cut = stored(records.where("stored is null"), "cut-records")
    if not cut.isEmpty():
        whole = whole.unionByName(_rejoined(pieces, _located(found), cut))
    declared = F.regexp_extract("digest", "(?i)^sha1:(.*)", 1)
    own = F.col("type") != "revisit"
    return whole.select(
        "file", F.col("at").alias("offset"), F.col("type").alias("record_type"), F.col("id").alias("record_id"),
        F.nullif("refers", F.lit("")).alias("refers_to"), F.col("uri").alias("target_uri"), declared.alias("declared_digest"),
        F.when(own, F.col("length")).otherwise(F.coalesce(F.expr("try_cast(full_length as bigint)"), "length")).alias("payload_bytes"),
        F.when(own, F.col("stored")).otherwise(F.lower(declared)).alias("payload_digest"))


def _candidates(pieces: DataFrame) -> DataFrame:
    """The header of each piece of text behind a magic, and the digest of its payload if the piece holds all of it."""
    def header(name: str) -> Column:
        return F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)

    head = F.when(F.instr("value", GAP) > 0, F.substring_index("value", GAP, 1)).otherwise(F.lit(""))
    rows = pieces.withColumn("head", head).select(
        "file", "split", "nth", F.octet_length("value").cast("long").alias("bytes"), F.octet_length("head").cast("long").alias("head_bytes"),
        F.expr(r"try_cast(regexp_extract(head, '(?im)^Content-Length:[ \\t]*([0-9]+)', 1) as bigint)").alias("length"),
        header("WARC-Type").alias("type"), header("WARC-Record-ID").alias("id"), header("WARC-Refers-To").alias("refers"),
        header("WARC-Target-URI").alias("uri"), header("WARC-Payload-Digest").alias("digest"),
        header("Payload-Length").alias("full_length"), F.col("value").cast("binary").alias("raw"))
    held = F.col("bytes") >= F.col("head_bytes") + len(GAP) + F.col("length")
    payload = F.substring("raw", (F.col("head_bytes") + len(GAP) + 1).cast("int"), F.col("length").cast("int"))
    return rows.withColumn("stored", F.when(held, F.sha1(payload))).drop("raw")


def _located(found: DataFrame) -> DataFrame:
    """Add ``at``, where the candidate's magic begins in its file, and ``next``, where its successor must."""
    step = F.col("bytes") + len(MAGIC)
    splits = found.groupBy("file", "split").agg(F.sum(step).alias("total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # A file has few splits, and a split a bounded number of bytes.
    splits = splits.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file", "split").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("base") + F.coalesce(F.sum(step).over(inside), F.lit(0)) - len(MAGIC)
    return found.join(splits, ["file", "split"]).withColumn("at", start).where("at >= 0").drop("base").withColumn(
        "next", F.col("at") + len(MAGIC) + F.col("head_bytes") + F.col("length") + 2 * len(GAP))


def _on_chain(found: DataFrame) -> DataFrame:
    """The candidates that the chain of successors from the start of their file reaches."""
    order = Window.partitionBy("file", "split").orderBy("nth")
    rows = stored(found.withColumns({"before": F.lag("next").over(order), "after": F.lead("at").over(order)}), "located-candidates")
    # A run begins where the candidate before doesn't lead here, or where one from elsewhere does.
    far = rows.where("next is not null and (after is null or next != after)").select("file", F.col("next").alias("at")).distinct()
    begins = ~F.col("before").eqNullSafe(F.col("at")) | F.col("target").isNotNull()
    runs = rows.join(far.withColumn("target", F.lit(True)), ["file", "at"], "left").withColumn(
        "run", F.sum(begins.cast("long")).over(order))
    runs = stored(runs.drop("before", "after", "target"), "candidate-runs")
    jumps = runs.groupBy("file", "split", "run").agg(F.min("at").alias("at"), F.max_by("next", "nth").alias("next"))
    reached, jumps = jumps.where("at = 0").select("file", "at"), jumps.where("next is not null").select("file", "at", "next")
    known = reached.count()
    while True:
        reached = stored(reached.unionByName(reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))).distinct(), "reached-runs")
        count = reached.count()
        if count == known:
            break
        known = count
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("then"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("then").alias("next")), "run-jumps")
    starts = runs.groupBy("file", "split", "run").agg(F.min("at").alias("at")).join(reached, ["file", "at"], "left_semi")
    return runs.join(starts.drop("at"), ["file", "split", "run"], "left_semi").where("length is not null").drop("run")


def _rejoined(pieces: DataFrame, found: DataFrame, cut: DataFrame) -> DataFrame:
    """Digest the payloads that hold a magic: join the pieces of text that each of them spans."""
    # The last cut record that begins at or before a piece owns it, unless that record has ended.
    before = Window.partitionBy("file").orderBy("at")
    marks = cut.select("file", "at", F.struct(F.col("at").alias("at"), F.col("next").alias("end")).alias("mark"))
    places = found.join(marks, ["file", "at"], "left").select(
        "file", "split", "nth", "at", F.last("mark", ignorenulls=True).over(before).alias("mark")
    ).where("at < mark.end").select("file", "split", "nth", "at", F.col("mark.at").alias("owner"))
    text = pieces.join(places, ["file", "split", "nth"]).groupBy("file", "owner").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC).alias("text"))
    joined = cut.drop("stored").join(text.withColumnRenamed("owner", "at"), ["file", "at"])
    payload = F.substring(F.col("text").cast("binary"), (F.col("head_bytes") + len(GAP) + 1).cast("int"), F.col("length").cast("int"))
    return joined.where(F.octet_length(payload) == F.col("length")).withColumn("stored", F.sha1(payload)).select(cut.columns)
