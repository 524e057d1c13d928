"""Joins on closeness in time and space, subtotals and simplified paths, against plain computations."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from helpers import journey, journeys_doc, multiset, point, snapshot_table, stops_doc

from railyard.operators import analytics, feeds, history, simplify, transfers
from railyard.plans import journey_jobs, message_jobs, timetable_jobs
from railyard.schemas import MESSAGES
from railyard.sources.snapshots import read_snapshots

PATHS = ("rer_line string, journey_id string, stop_no int, n_stops int, stop_point_id string, stop_point_name string, "
         "arrival_time string, departure_time string, longitude double, latitude double")


def test_age_of_the_timetable_behind_each_message(spark):
    def save(minute, stops, folder="x", more=()):
        return (f"data/{folder}/vehicle_journeys_A-2026-03-02-08-{minute:02}.json", f"2026-03-02 08:{minute:02}:00", journeys_doc([journey("j", stops), *more]))

    old, new = [("s1", None, "080000")], [("s1", None, "080100"), (None, "081000", None)]
    files = snapshot_table(spark, [save(0, old), save(5, new, "b"), save(5, old, "a"), save(9, new, more=[journey("j", old)]),
                                   ("data/x/vehicle_journeys_A-2026-03-02-08-08.json", "2026-03-02 08:08:00", "{\"vehicle_journeys\": [")])

    def sent(n, when, text):
        return (n, datetime(2026, 3, 2, *when), "A", text)

    at_old, at_new = "s1, j, , 080000, One, 2.0, 48.0, A", "s1, j, , 080100, One, 2.0, 48.0, A"
    rows = [sent(1, (7, 59, 59), at_old), sent(2, (8, 0, 0), at_old), sent(3, (8, 5, 0), at_old), sent(4, (8, 8, 30), at_new), sent(4, (8, 8, 30), at_new),
            sent(5, (9, 0, 0), ", j, 081000, , None, 2.0, 48.0, A"), sent(6, (9, 0, 0), "s1, , , 080000, One, 2.0, 48.0, A"),
            sent(7, (9, 0, 0), "s1, k, , 080000, One, 2.0, 48.0, A"), sent(8, (9, 0, 0), "stop_point_id, header")]
    found = history.message_timetable_age(spark.createDataFrame(rows, MESSAGES), files).collect()
    assert {(r["msg_id"], r["version_path"] and r["version_path"][5:7] + r["version_path"][-7:-5], r["age_s"], r["agrees"]) for r in found} == {
        (1, None, None, None), (2, "x/00", 0, True), (3, "b/05", 0, False), (4, "b/05", 210, True), (5, "x/09", 3060, True),
        (6, None, None, None), (7, None, None, None)}
    assert len(found) == 7


def test_ages_on_whole_tables(spark, sf001):
    files = defaultdict(list)
    for r in feeds.journeys(read_snapshots(spark, sf001)).orderBy("journey_pos").collect():
        key = (r["rer_line"], r["journey_id"])
        if (r["saved_at"], r["path"]) not in [f[:2] for f in files[key]]:
            files[key].append((r["saved_at"], r["path"], {(s["stop_point"] and s["stop_point"]["id"], s["arrival_time"], s["departure_time"]) for s in r["stop_times"] or []}))
    expected = Counter()
    for m in message_jobs.parse_messages(spark, sf001).where("reject_reason is null").collect():
        saved, path, stops = max((f for f in files[m["rer_line"], m["journey_id"]] if f[0] <= m["batch_ts"]), key=lambda f: f[:2], default=(None,) * 3)
        same = path and (m["stop_point_id"], m["arrival_time"], m["departure_time"]) in stops
        expected[m["msg_id"], m["batch_ts"], m["rer_line"], m["journey_id"], path, saved, path and (m["batch_ts"] - saved) // timedelta(seconds=1), same] += 1
    assert multiset(message_jobs.message_timetable_age(spark, sf001)) == expected


def meetings(rows) -> Counter:
    """Compare every two stays at a stop."""
    day = {d: i * 86400 for i, d in enumerate(sorted({r["service_date"] for r in rows if r["service_date"]}))}
    if day:
        first = min(day)
        day = {d: (d - first).days * 86400 for d in day}
    stays = defaultdict(list)
    for r in rows:
        if r["service_date"]:
            stays[r["stop_point_id"]].append(((r["rer_line"], r["journey_id"]), r["stop_no"], day[r["service_date"]] + r["arr_s"], day[r["service_date"]] + r["dep_s"]))
    return Counter((stop, *a[0], a[1], *b[0], b[1], min(a[3], b[3]) - max(a[2], b[2]))
                   for stop, held in stays.items() for a, b in itertools.combinations(sorted(held), 2)
                   if a[0] != b[0] and a[2] <= b[3] and b[2] <= a[3])


def test_trains_that_meet(spark):
    def call(journey_id, no, stop, arrival, departure):
        return ("A", journey_id, no, 1, stop, stop, arrival, departure, 2.0, 48.0)

    first, second = "n:x:2026-03-02:1:a:b", "n:x:2026-03-03:1:a:b"
    rows = [call(first, 1, "s", "235900", "000200"), call(second, 1, "s", "000200", "000300"), call(second + "c", 1, "s", "000300", None),
            call(second + "d", 1, "s", "000301", "010000"), call(second + "e", 1, "s", "002959", "003000"), call("no date", 1, "s", "000200", None),
            call(first + "f", 1, "s", None, None), call(second, 2, "s", "000230", "000230")]
    found = transfers.meeting_trains(spark.createDataFrame(rows, PATHS))
    pairs = {(r["journey_id_1"][15:], r["stop_no_1"], r["journey_id_2"][15:], r["stop_no_2"], r["together_s"]) for r in found.collect()}
    assert (first[15:], 1, second[15:], 1, 0) in {(a, b, c, d, e) for a, b, c, d, e in pairs}
    assert found.count() == len(pairs) == 3


def test_meetings_on_whole_tables(spark, sf001):
    from railyard.operators.movement import timed_stops

    rows = timed_stops(journey_jobs.paths(spark, sf001), least_stops=1).collect()
    assert multiset(journey_jobs.meeting_trains(spark, sf001)) == meetings(rows)


def test_walks_between_stops(spark, sf01):
    def stop(area, n, lon, lat):
        return point(f"stop_point:{area}:{n}:rail", "x", str(lon), str(lat))

    rng = np.random.default_rng(1)
    points = [stop("p", i, round(2 + rng.random() * 0.03, 5), round(48 + rng.random() * 0.03, 5)) for i in range(120)]
    points += [stop("q", 1, 179.999, 10), stop("q", 2, -179.999, 10), stop("q", 3, 0, 89.999), stop("q", 4, 180, 89.999), stop("q", 5, 500, 10),
               point("odd", "x", "179.999", "10"), point("odd two", "x", "179.999", "10"), point("blank", "x", "", "10"),
               {**stop("q", 1, 179.999, 10), "id": "stop_point:q:1:bus"}]
    older = [stop("q", 2, 0, 0)]
    files = snapshot_table(spark, [("data/x/stop_points_A-2026-03-02-08-00.json", "2026-03-02 08:00:00", stops_doc(older)),
                                   ("data/x/stop_points_B-2026-03-02-08-01.json", "2026-03-02 08:01:00", stops_doc(points))])
    for table in (transfers.stop_positions(files), transfers.stop_positions(read_snapshots(spark, sf01))):
        expected = {}
        for a, b in itertools.combinations(sorted(table.collect(), key=lambda r: r["stop_point_id"]), 2):
            p, q = ((math.radians(r["longitude"]), math.radians(r["latitude"])) for r in (a, b))
            h = math.sin((q[1] - p[1]) / 2) ** 2 + math.cos(p[1]) * math.cos(q[1]) * math.sin((q[0] - p[0]) / 2) ** 2
            metres = 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))
            if metres <= 500 and (a["area"] is None or a["area"] != b["area"]):
                expected[a["stop_point_id"], b["stop_point_id"]] = pytest.approx(metres, abs=1e-6)
        found = transfers.walking_transfers(table).collect()
        assert len(found) == len(expected) and {(r[0], r[1]): r[2] for r in found} == expected


def test_departures_with_all_subtotals(spark, sf001):
    expected = defaultdict(lambda: [0, set()])
    rows = timetable_jobs.latest_timetable(spark, sf001)
    for r in rows.collect():
        if r["departure_time"] and len(r["departure_time"]) == 6 and r["departure_time"].isdigit() and r["departure_time"] < "24":
            keys = (r["rer_line"], r["stop_point_id"], int(r["departure_time"][:2]))
            for shown in itertools.product((True, False), repeat=3):
                total = expected[tuple(k if s else None for k, s in zip(keys, shown))]
                total[0] += 1
                total[1].add((r["rer_line"], r["journey_id"]))
    assert multiset(analytics.departure_totals(rows)) == Counter((*k, n, len(trains)) for k, (n, trains) in expected.items())


def fewest_plainly(x, y, tolerance):
    def off(k, i, j):
        dx, dy = x[j] - x[i], y[j] - y[i]
        share = min(1, max(0, ((x[k] - x[i]) * dx + (y[k] - y[i]) * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        return math.hypot(x[k] - x[i] - share * dx, y[k] - y[i] - share * dy)

    inner = range(1, len(x) - 1)
    for size in range(len(x)):
        for middle in itertools.combinations(inner, size):
            kept = [0, *middle, len(x) - 1]
            if all(off(k, i, j) <= tolerance for i, j in itertools.pairwise(kept) for k in range(i + 1, j)):
                return kept


def test_fewest_points_within_tolerance():
    rng = np.random.default_rng(2)
    for _ in range(150):
        x, y = rng.integers(0, 6, (2, rng.integers(2, 9))).astype(float)
        tolerance = rng.choice([0, 0.75, 1.3])
        assert simplify.fewest_points(x, y, tolerance).tolist() == fewest_plainly(x, y, tolerance)
    assert simplify.fewest_points(np.zeros(1), np.zeros(1), 1.0).tolist() == [0]


def test_simplified_paths_keep_their_ends(spark, sf001):
    paths = journey_jobs.paths(spark, sf001)
    kept = {t: simplify.simplified_paths(paths, t).collect() for t in (50.0, 5000.0)}
    stops = {(r["rer_line"], r["journey_id"], r["stop_no"], r["longitude"], r["latitude"]): r["n_stops"] for r in paths.collect()}
    for rows in kept.values():
        assert {tuple(r) for r in rows} <= set(stops)
        assert {k for k, n in stops.items() if k[2] in (1, n)} <= {tuple(r) for r in rows}
    assert len(kept[5000.0]) < len(kept[50.0]) <= len(stops)


def test_leftover_text_and_single_quotes_are_corrupt(spark):
    good = journeys_doc([journey("j", [("s1", None, "080000")])])
    bodies = [good, good + " \n", good + "}", good + "]", good + good, good + ',"a":1}', good.replace('"', "'"), good[:-2], "", good + ' "x"']
    files = snapshot_table(spark, [(f"data/x/vehicle_journeys_A-2026-03-02-08-{i:02}.json", "2026-03-02 08:00:00", b) for i, b in enumerate(bodies)])
    assert {int(r["path"][-7:-5]) for r in feeds.journeys(files).collect()} == {0, 1}
