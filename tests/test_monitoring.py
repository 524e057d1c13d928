"""Timetable versions, comparison with the live feed, stream reports, positions and paged fetches."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from helpers import journey, journeys_doc, multiset, point, snapshot_table, stops_doc

from railyard.operators import feeds, history, ingest
from railyard.operators.timetable import latest_stop_times
from railyard.plans import message_jobs, timetable_jobs
from railyard.schemas import MESSAGES
from railyard.sources import fetch
from railyard.sources.snapshots import read_snapshots
from railyard.streaming import monitoring


def at(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def versions(rows) -> set[tuple]:
    """Follow every stop time through its journey's files, one by one."""
    files = defaultdict(dict)
    for r in rows:
        key = (r["rer_line"], r["journey_id"])
        rank = (r["path"], -r["journey_pos"])
        if r["saved_at"] not in files[key] or files[key][r["saved_at"]][0] < rank:
            files[key][r["saved_at"]] = (rank, [
                (s["stop_point"] and s["stop_point"]["id"], s["arrival_time"], s["departure_time"]) for s in r["stop_times"] or []])
    out = set()
    for key, saves in files.items():
        open_ = {}
        for saved_at, (_, stops) in sorted(saves.items()):
            for seq, (since, values) in list(open_.items()):
                if seq >= len(stops) or stops[seq] != values:
                    out.add((*key, seq, since, saved_at, *values))
                    del open_[seq]
            for seq, values in enumerate(stops):
                open_.setdefault(seq, (saved_at, values))
        out |= {(*key, seq, since, None, *values) for seq, (since, values) in open_.items()}
    return out


def test_versions_of_stop_times(spark):
    def save(minute: int, stops: list[tuple] | None, folder: str = "x", twice: bool = False):
        listed = [journey("other", [("s1", None, "070000")])] + ([] if stops is None else [journey("j", stops)])
        listed += [journey("j", [("s9", None, None)])] if twice else []
        return (f"data/{folder}/vehicle_journeys_A-2026-03-02-08-{minute:02}.json", f"2026-03-02 08:{minute:02}:00", journeys_doc(listed))

    first, moved = [("s1", None, "080000"), (None, "081000", None)], [("s1", None, "080100"), (None, "081000", None)]
    files = snapshot_table(spark, [save(0, first), save(1, first, twice=True), save(2, None), save(3, moved), save(4, first[:1]),
                                   save(5, moved, "a"), save(5, first, "b"), save(6, [])])
    found = history.timetable_history(files)
    assert multiset(found) == {row: 1 for row in versions(feeds.journeys(files).collect())}
    own = [(r["stop_seq"], r["valid_from"].minute, r["valid_to"].minute) for r in found.where("journey_id = 'j'").collect()]
    assert sorted(own) == [(0, 0, 3), (0, 3, 4), (0, 4, 6), (1, 0, 4), (1, 5, 6)]


def test_current_versions_are_the_latest_stop_times(spark, sf001):
    files = read_snapshots(spark, sf001)
    found = timetable_jobs.timetable_history(spark, sf001)
    assert multiset(found) == {row: 1 for row in versions(feeds.journeys(files).collect())}
    current = found.where("valid_to is null").drop("valid_from", "valid_to")
    assert multiset(current) == multiset(latest_stop_times(files).select(*current.columns))


def test_live_feed_is_compared_as_exact_text(spark):
    latest = spark.createDataFrame([("A", "j", "s1", None, "080000"), ("A", "j", "s2", "081000", "081100")],
                                   "rer_line string, journey_id string, stop_point_id string, arrival_time string, departure_time string")
    sent = ["s1, j, , 080000, One, 2.0, 48.0, A", "s1, j, , 080000, One again, 2.0, 48.0, A", "s2, j, 081000, 081000, Two, 2.0, 48.0, A", ""]
    rows = [(i, at("2026-03-02 08:00:00"), "A", v) for i, v in enumerate([*sent, sent[0]])]
    found = history.reconcile_live_feed(latest, spark.createDataFrame(rows, MESSAGES))
    assert {(r["stop_point_id"], r["departure_time"], r["finding"]) for r in found.collect()} == {
        ("s2", "081100", "not_sent"), ("s2", "081000", "not_published")}


def test_refresh_lag(spark):
    start = at("2026-03-02 23:50:00")

    def minute(n: float | None) -> datetime | None:
        return None if n is None else start + timedelta(minutes=n)

    files = spark.createDataFrame([(line, minute(n)) for line, n in [("A", 0), ("A", 5), ("A", 30), ("B", 0), ("B", 90)]],
                                  "rer_line string, saved_at timestamp")
    # The first refresh starts with the first save; one fails, one is slow, one is of the next day.
    runs = [("A", 0, 4), ("A", 5, None), ("A", 6, 60), ("A", 20, 22.5), ("C", 0, 1), ("B", 50, 51)]
    log = spark.createDataFrame([(i, line, minute(a), minute(b)) for i, (line, a, b) in enumerate(runs)],
                                "log_id long, rer_line string, started_at timestamp, published_at timestamp")
    assert multiset(monitoring.refresh_lag(files, log)) == {("A", 3, 1, (4 + 17.5) / 2, 17.5): 1, ("B", 2, 1, 51.0, 51.0): 1}
    assert {r["n_waiting"] for r in monitoring.refresh_lag(files, log.limit(0)).collect()} == {2, 3}


def feed_messages(spark, root: str, part: int, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{root}/part-{part}")


def test_every_page_is_fetched(spark):
    def service(missing: int):
        def answer(url: str) -> tuple[int, str]:
            page, total = int(url.partition("&start_page=")[2] or 0), 7 if "/stop_points" in url else 0
            items = [{"id": f"i{n}"} for n in range(3 * page, min(3 * page + 3, total)) if n != missing]
            return 200, json.dumps({"pagination": {"total_result": total, "start_page": page, "items_per_page": 3}, "stop_points": items})
        return answer

    requests = ingest.feed_requests(spark.createDataFrame([("A",)], "rer_line string")).where("feed like 'stop_%'")
    found = fetch.fetch_all_pages(requests, service(-1)).collect()
    assert sorted((r["item_id"], r["start_page"], r["pos"]) for r in found) == [(f"i{n}", n // 3, n % 3) for n in range(7)]
    with pytest.raises(RuntimeError, match="6 of 7 items"):
        fetch.fetch_all_pages(requests, service(4))


def test_regions_around_stop_points(spark):
    def areas(name: str, regions: list[dict] | None) -> str:
        return json.dumps({"stop_areas": [{"id": "stop_area:N:1", "name": name, "administrative_regions": regions}]})

    region = {"id": "r1", "name": "Town", "level": 8, "zip_code": "75001; 75002;"}
    files = [("data/x/stop_points_A-2026-03-02-08-00.json", "2026-03-02 08:00:00",
              stops_doc([point("stop_point:N:1:Rail", "One"), point("stop_point:N:2:Rail", "No area"), point("stop_point:N:1", "Other form")])),
             ("data/x/stop_areas_B-2026-03-02-08-00.json", "2026-03-02 08:00:00", areas("Old", None)),
             ("data/x/stop_areas_C-2026-03-02-09-00.json", "2026-03-02 09:00:00", areas("New", [region, region, {"id": "r2", "zip_code": ";"}]))]
    where = ("A", "stop_point:N:1:Rail", "stop_area:N:1")
    assert multiset(feeds.stop_area_regions(snapshot_table(spark, files))) == {
        (*where, "New", "r1", "Town", 8, "75001"): 1, (*where, "New", "r1", "Town", 8, "75002"): 1, (*where, "New", "r2", None, None, None): 1}
    assert multiset(feeds.stop_area_regions(snapshot_table(spark, files[:2]))) == {(*where, "Old", None, None, None, None): 1}


def test_live_map_reads_the_messages_once(spark, sf001):
    plan = message_jobs.live_journey_map(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "value#" not in plan
