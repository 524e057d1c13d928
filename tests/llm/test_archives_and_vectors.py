"""Web archives by exact round trip, and nearest neighbours against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from railyard.llm import neighbours, warc

#: Made up for the test: a payload that itself looks like two archive records.
RECORD_INSIDE = "x WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"


@pytest.mark.parametrize("split", ["2k", "64m"])
def test_archives_give_back_every_page(spark, workdir, split):
    kinds = [None, "", "A" * 1500, RECORD_INSIDE * 3, "é" * 700, "WARC/1.0\r\n", "own page {} " * 40]
    pages = [(i, None if i % 9 == 0 else "http://x/\r\ny", None if (k := kinds[i % 7]) is None else k.replace("{}", str(i)), "clash") for i in range(210)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(2), f"{workdir}/a")
        found = {int(r["record_id"][10:-1]): r for r in warc.read_archives(spark, f"{workdir}/a").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 210
    last = {p[2]: p[0] for p in pages if len((p[2] or "").encode()) >= warc.LEAST_SHARED}
    for i, _, html, _ in pages:
        raw = (html or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        first = last.get(html, i)
        assert found[i]["record_type"] == ("response" if first == i else "revisit")
        assert found[i]["refers_to"] == (None if first == i else f"<urn:page:{first}>")


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    rows[100:900] = rows[100]  # many equal vectors
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    data += [(3000, None), (3001, []), (3002, [0.0] * 24), (3003, [float("nan")] * 24), (3004, [None] * 24), (3005, [1.0] * 3)]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 20 = 0")
    found = neighbours.nearest_neighbours(vectors, queries, k=20).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    assert found["query_id"].nunique() == 150
    for query, own in found.groupby("query_id"):
        score = (rows * rows[query]).sum(1)
        best = [i for i in np.lexsort((np.arange(3000), -score)) if i != query][:20]
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], score[own["vec_id"]], rtol=1e-12) and own["score"].is_monotonic_decreasing
        hits += len(set(best) & set(own["vec_id"]))
    assert hits / (150 * 20) >= 0.9


def test_few_vectors_are_all_found(spark):
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 0")).count() == 4
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0
