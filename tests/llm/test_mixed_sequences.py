"""Packed sequences follow the order in which the sources were mixed."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_sequences_read_by_number_mix_the_sources(spark):
    # Made-up texts, each too long to share a sequence with another one; the sources lie one after the other.
    docs = spark.range(60).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 30, "a").otherwise("b").alias("source"), F.repeat(F.lit("word "), 1100).alias("text"))
    mixed = corpus_pipeline.mix_sources(spark, docs, "").cache()
    order = [r["doc_id"] for r in mixed.orderBy("place").collect()]
    assert sorted(order) == list(range(60))
    # The mixed rows are dealt anew, as when they are stored and read again.
    packed = corpus_pipeline.pack_sequences(spark, mixed.repartition(5, "doc_id"), "").collect()
    assert [r["doc_id"] for r in sorted(packed, key=lambda r: r["sequence_id"])] == order
