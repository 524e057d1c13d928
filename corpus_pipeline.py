"""From raw documents to packed training sequences, in stages that each work on all that the stage before kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but the
last keep the columns of the input documents.  Mixing adds ``place``, which packing follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import language_id, mixing, near_duplicates, packing, secrets
from railyard.llm.samples import labelled_texts
from railyard.llm.storage import stored
from railyard.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language; the model is fitted on at most 1,500 texts of each language."""
    known = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    model = language_id.train(labelled_texts(docs, known, "doc_id", "text", per_label=1500, max_chars=20_000))
    return language_id.keep_identified(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return near_duplicates.drop_near_duplicates(docs, words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and the like in the texts, and count their characters anew."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in an order that mixes the sources to their target weights, small sources lifted."""
    return mixing.mixed(docs, place_col="place")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every piece with its place in a training sequence of 2,048 tokens; read by their numbers, sequences mix the sources."""
    return packing.packed_pieces(packing.tokenized_pieces(docs, keep=("place",)), order_by="place").drop("place")


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
