"""Repeated and null ids, clashing columns and empty tables: no row is lost, repeated or refused."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from railyard.llm import language_id, mixing, neighbours, packing, warc
from railyard.llm.samples import labelled_texts

# All texts here are made up for the test.
ROWS = [(1, "one text", "a"), (1, "one text", "a"), (1, "another text", "b"), (None, "no id", None), (None, None, "b"), (2, "", "c")]


def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumns({"_id": F.lit(1), "slot": F.lit("x")})


def test_mixing_keeps_every_row_once(spark):
    for weights in (None, spark.createDataFrame([("a", 2.0)], "source string, weight double")):
        assert Counter(r[:3] for r in mixing.mixed(docs(spark), weights).collect()) == Counter(ROWS)


def test_packing_keeps_every_piece_once(spark):
    packed = packing.packed_pieces(packing.tokenized_pieces(docs(spark), capacity=4), capacity=4).collect()
    assert Counter(r["doc_id"] for r in packed if r["piece"] == 0) == Counter(r[0] for r in ROWS)
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == len(packed)


def test_archives_keep_pages_without_an_id(spark, workdir):
    pages = [(None if i == 3 else i, "http://x/", f"page {i}") for i in range(20)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{workdir}/a")
    found = warc.read_archives(spark, f"{workdir}/a").collect()
    assert {r["record_id"] for r in found} == {f"<urn:page:{'' if i is None else i}>" for i, _, _ in pages} and len(found) == 20


def test_no_known_language_accepts_nothing(spark):
    rows = docs(spark)
    model = language_id.train(labelled_texts(rows, rows.select(F.lit(1).alias("id"), F.lit(None).cast("string").alias("label")), "doc_id", "text", 5, 100))
    assert {(r["lang_pred"], r["accepted"]) for r in language_id.predict(rows, model).collect()} == {("und", False)}
    assert language_id.keep_identified(rows, model).count() == 0


def test_repeated_queries_and_one_very_long_vector(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    vectors[7] *= 1e5
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 100 = 0")
    found = neighbours.nearest_neighbours(table, asked.unionAll(asked), k=10).collect()
    assert len(found) == 300
    right = sum(r["vec_id"] in np.argsort(-(vectors @ vectors[r["query_id"]]) + np.where(np.arange(3000) == r["query_id"], np.inf, 0))[:10] for r in found)
    assert right >= 290
