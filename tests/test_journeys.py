"""Journey order, progress, features, timing analytics and stop components."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from railyard.operators import analytics, features, graph, journeys

LATEST = "rer_line string, journey_id string, stop_seq int, stop_point_id string, arrival_time string, " \
         "departure_time string, stop_point_name string, longitude string, latitude string"

ROWS = [
    ("A", "vj:x:2026-03-02:t:1:m", 0, "s1", "235500", "235800", "One", "2.0", "48.0"),
    ("A", "vj:x:2026-03-02:t:1:m", 1, "s2", "000300", "000330", "Two", "2.1", "48.1"),
    ("A", "vj:x:2026-03-02:t:1:m", 2, "s3", "000900", "001000", "Three", "2.2", "48.2"),
    ("A", "vj:x:2026-03-02:t:2:m", 0, "s3", "080000", "080000", "Three", "2.2", "48.2"),
    ("B", "vj:x:2026-03-03:t:3:m", 0, "s9", "090000", "090100", "Solo", "n/a", "48.0"),
    ("B", "vj:x:2026-03-03:t:4:m", 0, "s9", "100000", "100100", "Solo", "3.0", "49.0"),
]


def test_midnight_order_and_paths(spark):
    latest = spark.createDataFrame(ROWS, LATEST)
    paths = journeys.journey_paths(latest)
    j = [r.stop_point_id for r in paths.where("journey_id like '%:1:m'").orderBy("stop_no").collect()]
    assert j == ["s1", "s2", "s3"]
    rec = journeys.recover_stop_order(latest.drop("stop_seq")).where("journey_id like '%:1:m'").orderBy("order_no")
    assert [r.stop_point_id for r in rec.collect()] == ["s1", "s2", "s3"]
    # The journey with a malformed coordinate loses that row.
    assert paths.where("rer_line = 'B'").count() == 1


def test_progress_is_monotone_and_stops_at_end(spark):
    paths = journeys.journey_paths(spark.createDataFrame(ROWS, LATEST))
    prog = journeys.journey_progress(paths, 5).where("journey_id like '%:1:m'").orderBy("step").collect()
    assert [r.current_index for r in prog] == [1, 2, 2, 2, 2]
    assert [r.travelled for r in prog] == [2, 3, 3, 3, 3]


def test_features(spark):
    paths = journeys.journey_paths(spark.createDataFrame(ROWS, LATEST))
    feats = features.map_features(paths).collect()
    one = [f for f in feats if f.journey_id.endswith(":2:m")]
    assert [f.kind for f in one] == ["station"]
    multi = {f.kind: f for f in feats if f.journey_id.endswith(":1:m") and f.seq == 0}
    assert set(multi) == {"path", "progress", "position"}
    assert json.loads(multi["position"].geometry) == {"type": "Point", "coordinates": [2.2, 48.2]}
    assert json.loads(multi["path"].geometry)["coordinates"][0] == [2.0, 48.0]
    assert multi["path"].label == "RER A Path" and multi["path"].color == "red"
    station = [f for f in feats if f.kind == "station" and f.journey_id.endswith(":1:m") and f.seq == 2][0]
    assert station.label == "A2: Two"


def test_timing(spark):
    latest = spark.createDataFrame(ROWS, LATEST)
    paths = journeys.journey_paths(latest)
    dwell = {r.stop_seq: r.dwell_s for r in analytics.dwell_times(latest).where("journey_id like '%:1:m'").collect()}
    assert dwell == {0: 180, 1: 30, 2: 60}
    seg = analytics.segment_times(paths).where("journey_id like '%:1:m'").orderBy("stop_no").collect()
    assert [r.run_s for r in seg] == [300, 330]
    dur = analytics.journey_durations(paths).where("journey_id like '%:1:m'").first()
    assert dur.duration_s == 11 * 60 and dur.crosses_midnight
    hw = analytics.headways(latest).where("stop_point_id = 's9'").orderBy("service_s").collect()
    assert [r.headway_s for r in hw] == [None, 3600]


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    e = spark.createDataFrame(edges, "a string, b string")
    v = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: (r.component_id, r.component_size) for r in graph.connected_components(e, v).collect()}
    assert got == expected


def test_busiest_and_quantiles(spark):
    latest = spark.createDataFrame(ROWS, LATEST)
    top = analytics.busiest_stops(latest, 1).collect()
    assert {(r.rer_line, r.stop_point_id, r.n_departures) for r in top} == {("A", "s3", 2), ("B", "s9", 2)}
    segs = spark.range(1, 1001).select(F.lit("A").alias("rer_line"), F.col("id").cast("int").alias("run_s"))
    q = analytics.segment_time_quantiles(segs).first()
    assert q.n_segments == 1000 and abs(q.p50_s - 500) <= 10 and abs(q.p90_s - 900) <= 10
