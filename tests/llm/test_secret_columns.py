"""The columns of the secret scan against the plain patterns, and its time on a text full of sensitive words."""

from __future__ import annotations

import hashlib
import re
import time

from railyard.llm import queries, secrets

# Every credential here is made up for the tests.
TEXTS = [None, "", "no secrets", "password=hunter22 and Token: 'abc.def-123' api_key = x", "AKIA" + "Q7" * 9 + " AKIA1234",
         "0123456789abcdef01234567 " * 2, "secret=" + "ab12" * 8, "é token=" + "9f" * 14 + " bearer Zk3q9LmX0vB7tRw2YpQ8", "PASSWD:xyz passwd:longer1",
         "key " + "x" * 39 + " Zk3q9LmX0vB7tRw2YpQ8"]
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def known(text):
    found = [[(m.start(), m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6],
             [(m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
             [(m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
    spans = sorted((s, k, e) for k, of in enumerate(found) for s, e in of)
    joined = ",".join(f"{secrets.KINDS[k]}:{s}:{e}" for s, k, e in spans)
    return [len(of) for of in found], hashlib.sha256(joined.encode()).hexdigest(), joined


def test_counts_and_checksum(spark, workdir):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    rows = queries.secret_spans(spark, workdir).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        counts, digest, joined = known(TEXTS[r["doc_id"]] or "")
        assert ([r["n_assign"], r["n_access"], r["n_hex"]], r["base_sha256"]) == (counts, digest)
        assert [s for s in r["spans"].split(",") if not s.startswith("novel")] == joined.split(",") or not joined
    assert "novel" in rows[7]["spans"] or any("novel" in r["spans"] for r in rows)


def test_long_texts_take_linear_time():
    text = "secret token auth key " * 100_000 + "password=abcdef12 " * 50_000
    start = time.process_time()
    assert len(secrets.find_spans(text, secrets.Novelty())) == 50_000
    assert time.process_time() - start < 20
