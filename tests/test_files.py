"""CSV exports, export folders, the snapshot store and file streams."""

from __future__ import annotations

import glob
import os

import pytest
from railyard.operators import ingest
from railyard.schemas import RESPONSES
from railyard.sources import store

ROWS = [
    ("s2", "j1", "235800", "235830", "North Gate", "2.1", "48.5", "A"),
    ("s3", "j1", "000300", "000330", 'Pont, "Neuf"', "2.2", "48.6", "A"),
    ("s4", "j0", "044100", None, "", "2.3", "48.7", "B"),
    ("s5", "j2", "044100", "044130", " Île ", "2.3", "48.7", "B"),
    (None, "j2", None, "050000", "Saint-Rémy", None, "48.7", "B"),
]


def test_store_keeps_latest_accepted_body(spark, workdir):
    from datetime import datetime

    t = datetime(2026, 3, 8, 18, 0, 2)
    t2 = datetime(2026, 3, 8, 18, 0, 40)
    # Made-up fetch log: one good body, a later good body in the same minute, and rejects.
    rows = [
        (1, t, "A", "lines", "u", 200, '{"lines": []}'),
        (2, t2, "A", "lines", "u", 200, '{"lines": [{"id": "x"}]}'),
        (3, t2, "A", "stop_points", "u", 200, '{"error": {"id": "x"}}'),
        (4, t2, "B", "lines", "u", None, None),
        (5, t2, "B", "stop_points", "u", 200, '{"message": "Token absent"}'),
        (6, t2, "C", "lines", "u", 200, '{"lines": [{"name": "Terror Bay"}]}'),
    ]
    responses = spark.createDataFrame(rows, RESPONSES)
    reasons = {r.response_id: r.reject_reason for r in ingest.validate_responses(responses).collect()}
    assert reasons == {1: None, 2: None, 3: "error", 4: "no_response", 5: "token", 6: "error"}
    assert {r.response_id: r.reject_reason for r in ingest.validate_responses(responses, match="key").collect()}[6] is None
    path = os.path.join(workdir, "store")
    store.write_store(ingest.accepted_bodies(responses), path)
    store.write_store(ingest.accepted_bodies(responses), path)
    got = store.read_store(spark, path).collect()
    assert [(r.feed, r.rer_line, r.stamp, r.file_name, r.body) for r in got] == [
        ("lines", "A", "2026-03-08-18-00", "lines_A-2026-03-08-18-00.json", '{"lines": [{"id": "x"}]}')
    ]
    cycles = {(r.n_requests, r.n_accepted, r.n_rejected, r.complete) for r in ingest.complete_cycles(responses).collect()}
    assert cycles == {(1, 1, 0, True), (5, 1, 4, False)}
