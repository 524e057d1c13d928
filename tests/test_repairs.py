"""Valid but unusual input keeps its rows: odd field types, long paths, stray quotes, reused batch numbers."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from helpers import journey, journeys_doc, multiset, point, snapshot_table, stops_doc
from railyard.functions import messages as fm
from railyard.functions import names
from railyard.operators import feeds, graph, snapshots
from railyard.operators.skew import salted_join
from railyard.operators.timetable import build_timetable, latest_timetable


def union_find(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        lo, hi = sorted((find(a), find(b)))
        root[hi] = lo
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    random.seed(5)
    graphs = [("adceb", [("a", "d"), ("d", "c"), ("c", "e"), ("e", "b")])]
    for size in (12, 40):
        nodes = [f"n{i:02d}" for i in range(size)]
        graphs.append((nodes, [tuple(random.sample(nodes, 2)) for _ in range(size * 3 // 4)]))
    for nodes, edges in graphs:
        found = graph.connected_components(spark.createDataFrame(edges, "a string, b string"),
                                           spark.createDataFrame([(n,) for n in nodes], "node string")).collect()
        expected = union_find(nodes, edges)
        assert len(found) == len(expected)
        assert {r["node"]: r["component_id"] for r in found} == expected


def test_field_of_another_type_keeps_the_document(spark):
    odd = json.loads(stops_doc([point("s1", "One"), point("s2", "Two")]))
    odd["pagination"]["total_result"] = "2"
    odd["pagination"]["start_page"] = {"n": 0}
    odd["stop_points"][0]["coord"] = "nowhere"
    files = snapshot_table(spark, [
        ("data/x/stop_points_A-2026-03-02-08-00.json", "2026-03-02 08:00:00", json.dumps(odd)),
        ("data/x/stop_points_A-2026-03-02-08-01.json", "2026-03-02 08:01:00", stops_doc([point("s3", "Three")])[:-9]),
    ])
    assert {r["stop_point_id"] for r in feeds.stop_points(files).collect()} == {"s1", "s2"}
    rows = {r["path"][-7:-5]: r for r in snapshots.scan_snapshots(files).collect()}
    assert not rows["00"]["corrupt"] and rows["00"]["total_result"] == 2 and rows["00"]["n_items"] == 2
    assert rows["01"]["corrupt"]
    day = snapshots.snapshot_inventory(files).first()
    assert (day["n_files"], day["n_corrupt"]) == (2, 1)
    assert snapshots.truncated_feeds(files).count() == 0


def test_bodies_are_parsed_once_above_the_shuffle(spark):
    files = snapshot_table(spark, [("data/x/stop_points_A-2026-03-02-08-00.json", "2026-03-02 08:00:00", stops_doc([]))])
    plan = feeds.stop_points(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_fields_split_from_left_to_right(spark):
    cases = {
        'a,"b,c",d': ["a", '"b,c"', "d"], ",": ["", ""], "": [""], 'a, "x""y" ,': ["a", ' "x""y" ', ""],
        '"never closed, b, c': ['"never closed, b, c'], "x," + '"' * 20_000: ["x", '"' * 20_000],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "value string").select("value", fm.split_fields(F.col("value")).alias("f"))
    assert {r["value"]: r["f"] for r in rows.collect()} == cases


def test_zip_codes_without_content_give_no_row(spark):
    areas = [{"id": "sa", "name": "Area", "administrative_regions": [
        {"name": "r1", "zip_code": ";"}, {"name": "r2", "zip_code": None}, {"name": "r3", "zip_code": "75001; 75002"}]}]
    files = snapshot_table(spark, [("data/x/stop_areas_A-2026-03-02-08-00.json", "2026-03-02 08:00:00", json.dumps({"stop_areas": areas}))])
    assert sorted((r["region_name"], r["zip_code"] or "") for r in feeds.flatten_stop_areas(files).collect()) == [
        ("r2", ""), ("r3", "75001"), ("r3", "75002")]


def test_paths_are_decoded_without_touching_plus_signs(spark):
    row = spark.createDataFrame([("file:/x/lines_A%20B+C-2026-03-02-08-00.json",)], "p string").select(names.plain_path(F.col("p")).alias("p"))
    assert row.first()["p"] == "file:/x/lines_A B+C-2026-03-02-08-00.json"


def test_salted_join_equals_plain_join(spark):
    rows = spark.createDataFrame([(i, None if i % 5 == 0 else i % 3) for i in range(60)], "id int, k int")
    lookup = spark.createDataFrame([(0, "x"), (1, "y")], "k int, v string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert multiset(salted_join(rows, lookup, ["k"], ["id"], how, salts=4)) == multiset(rows.join(lookup, "k", how))


def test_latest_timetable_drops_unlisted_stops(spark):
    files = snapshot_table(spark, [
        ("data/x/vehicle_journeys_A-2026-03-02-08-00.json", "2026-03-02 08:00:00",
         journeys_doc([journey("j", [("s1", None, "080000"), (None, None, "080500"), ("s9", "081000", "081000")])])),
        ("data/x/stop_points_A-2026-03-02-08-00.json", "2026-03-02 08:00:00", stops_doc([point("s1", "One")]))])
    assert [(r["stop_seq"], r["stop_point_name"]) for r in latest_timetable(files).collect()] == [(0, "One")]
