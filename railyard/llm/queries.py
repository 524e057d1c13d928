"""The corpus operators applied, with production parameters, to the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import fill_in_middle, language_id, mixing, neighbours, packing, quality_classifier, quality_rules, repeated_passages, secrets, warc
from railyard.llm import toxicity as tox
from railyard.llm import near_duplicates as near
from railyard.llm.samples import labelled_texts
from railyard.llm.storage import stored
from railyard.sources.tables import read_table, scratch_dir


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents on sets of four-word shingles."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"), words=4, percent=80)


def held_out(spark_id: str, parts: int, part: int):
    """True for the rows kept out of fitting: those whose id's checksum leaves this remainder."""
    return F.crc32(F.col(spark_id).cast("string").cast("binary")) % parts == part


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document, with a model fitted on at most 1,500 texts of each language."""
    docs = read_table(spark, tables_dir, "documents")
    known = docs.where(~held_out("doc_id", 4, 2)).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    model = language_id.train(labelled_texts(docs, known, "doc_id", "text", per_label=1500, max_chars=20_000))
    found = language_id.predict(docs, model)
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, with a network fitted on at most 3,000 texts of each label."""
    docs, sample = _labelled(spark, tables_dir, "toxic", 3000, 6000)
    scored = tox.score(docs, tox.train(sample))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality, with a factorisation machine fitted on at most 2,500 texts of each label."""
    docs, sample = _labelled(spark, tables_dir, "quality", 2500, 20_000)
    scored = quality_classifier.score(docs, quality_classifier.train(sample))
    return scored.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _labelled(spark: SparkSession, tables_dir: str, label: str, per_label: int, max_chars: int):
    docs = read_table(spark, tables_dir, "documents")
    known = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    known = known.select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    return docs, labelled_texts(docs, known, "doc_id", "text", per_label, max_chars, extra=("n_chars",))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; a checksum stands for each piece's ids."""
    pieces = packing.tokenized_pieces(read_table(spark, tables_dir, "documents"))
    return packing.packed_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in an order that mixes the sources, small ones lifted, from the start."""
    return mixing.mixed_positions(read_table(spark, tables_dir, "documents"))


def rule_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and judge it by the thresholds of its language and source."""
    return quality_rules.apply_rules(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all secrets in every document, with counts and a checksum of the known forms."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(number: int):
        return F.size(F.filter("spans", lambda s: s["kind_no"] == number)).cast("long")

    counts = [count(i).alias(f"n_{name}") for i, name in enumerate(secrets.KINDS[:3])]
    known = F.filter("spans", lambda s: s["kind_no"] < 3)
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives, read these back, and list the records."""
    path = scratch_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)

    def page(record: str):
        return F.regexp_extract(record, "^<urn:page:(.*)>$", 1).try_cast("long")

    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def middle_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut nine documents of ten in three and put the middle last; checksums stand for the texts."""
    made = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs again out of all documents; a checksum stands for the rest."""
    kept = repeated_passages.drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
