"""Trains by the minute and earliest arrivals, compared with plain computations over the same paths."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from railyard.operators import movement
from railyard.plans import journey_jobs

PATHS = ("rer_line string, journey_id string, stop_no int, stop_point_id string, arrival_time string, "
         "departure_time string, longitude double, latitude double")


def path(line: str, journey: str, stops: list[tuple]) -> list[tuple]:
    return [(line, journey, i + 1, s, a, d, float(i), 10.0 * i) for i, (s, a, d) in enumerate(stops)]


def seconds(text: str | None) -> int | None:
    return None if text is None else int(text[:2]) * 3600 + int(text[2:4]) * 60 + int(text[4:])


def timed(rows) -> dict[tuple, list[tuple]]:
    """Per journey (stop_no, stop, arrival, departure, longitude, latitude) with times that only grow."""
    journeys = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["stop_no"]):
        arr, dep = seconds(r["arrival_time"]), seconds(r["departure_time"])
        if arr is not None or dep is not None:
            journeys[r["rer_line"], r["journey_id"]].append((r, arr if arr is not None else dep, dep if dep is not None else arr))
    out = {}
    for key, stops in journeys.items():
        days, last, found = 0, 0, []
        for r, arr, dep in stops:
            times = []
            for t in (arr, dep):
                days += t < last
                last = t
                times.append(t + 86400 * days)
            found.append((r["stop_no"], r["stop_point_id"], *times, r["longitude"], r["latitude"]))
        if len(found) > 1:
            out[key] = found
    return out


def by_minute(rows) -> dict[tuple, tuple]:
    out = {}
    for key, stops in timed(rows).items():
        for minute in range(math.ceil(stops[0][3] / 60), stops[-1][2] // 60 + 1):
            t = minute * 60
            i = max([i for i, s in enumerate(stops) if s[2] <= t], default=0)
            no, _, _, dep, lon, lat = stops[i]
            if t > dep and i + 1 < len(stops):
                share = (t - dep) / (stops[i + 1][2] - dep)
                lon, lat = lon + (stops[i + 1][4] - lon) * share, lat + (stops[i + 1][5] - lat) * share
            out[*key, minute] = (no, lon, lat)
    return out


def check_minutes(paths) -> int:
    expected = by_minute(paths.collect())
    found = {(r["rer_line"], r["journey_id"], r["minute"]): (r["stop_no"], r["longitude"], r["latitude"])
             for r in movement.trains_by_minute(paths).collect()}
    assert found.keys() == expected.keys()
    for key, place in expected.items():
        assert found[key] == pytest.approx(place)
    return len(found)


def test_minutes_of_odd_journeys(spark):
    rows = [
        *path("A", "v:n:2026-03-02:a:1:r", [("s1", None, "235830"), ("s2", "000000", "000100"), ("s3", "000100", None)]),
        *path("A", "v:n:no date:a:1:r", [("s1", "080000", "080000"), ("s2", None, None), ("s3", "080400", "080500")]),
        *path("B", "v:n:2026-03-02:b:1:r", [("s1", "080000", "080000"), ("s2", None, None)]),
        *path("B", "short", [("s1", None, "080010"), ("s2", "080050", None)]),
    ]
    paths = spark.createDataFrame(rows, PATHS)
    assert check_minutes(paths) == 3 + 5
    at = {r["minute"]: r for r in movement.trains_by_minute(paths.where("rer_line = 'A' and journey_id like '%2026%'")).collect()}
    assert sorted(at) == [1439, 1440, 1441] and at[1441]["stop_no"] == 3 and str(at[1440]["service_date"]) == "2026-03-02"
    assert movement.trains_by_minute(paths.limit(0)).count() == 0


def test_minutes_of_the_timetable(spark, sf001):
    assert check_minutes(journey_jobs.journey_paths(spark, sf001)) > 0


def arrivals(rows, origins: dict[str, str], start: int) -> dict[tuple, int]:
    """Relax all trains of a date until nothing improves."""
    trains = defaultdict(list)
    for (_, journey), stops in timed(rows).items():
        parts = journey.split(":")
        if len(parts) > 2 and parts[2].startswith("2026-"):
            trains[parts[2]].append(stops)
    out = {}
    for line, origin in origins.items():
        for date, stops_of in trains.items():
            if not any(s[1] == origin for stops in stops_of for s in stops):
                continue
            best, changed = {origin: start}, True
            while changed:
                changed = False
                for stops in stops_of:
                    aboard = False
                    for _, stop, arr, dep, *_ in stops:
                        if aboard and arr < best.get(stop, math.inf):
                            best[stop], changed = arr, True
                        aboard = aboard or best.get(stop, math.inf) <= dep
            out |= {(line, date, stop): t for stop, t in best.items()}
    return out


def check_arrivals(paths, origins: dict[str, str], start: int) -> dict[tuple, int]:
    frame = paths.sparkSession.createDataFrame(list(origins.items()), "rer_line string, origin_id string")
    rows = movement.earliest_arrivals(paths, frame, start).collect()
    found = {(r["rer_line"], str(r["service_date"]), r["stop_point_id"]): r["arrival_s"] for r in rows}
    assert len(found) == len(rows) and found == arrivals(paths.collect(), origins, start)
    return found


def test_a_change_of_trains_can_be_faster(spark):
    rows = [
        *path("A", "v:n:2026-03-02:slow:1:r", [("s1", None, "080000"), ("s2", "081000", "081000"), ("s3", "090000", None)]),
        *path("B", "v:n:2026-03-02:fast:1:r", [("s2", None, "081000"), ("s3", "082000", None), ("s4", "083000", None)]),
        *path("B", "v:n:2026-03-02:early:1:r", [("s2", None, "080900"), ("s5", "081000", None)]),
        *path("B", "v:n:2026-03-03:other day:1:r", [("s4", None, "090000"), ("s6", "091000", None)]),
    ]
    found = check_arrivals(spark.createDataFrame(rows, PATHS), {"A": "s1", "B": "s4"}, 28800)
    assert found["A", "2026-03-02", "s3"] == seconds("082000") and ("A", "2026-03-02", "s5") not in found
    assert found["B", "2026-03-03", "s6"] == seconds("091000")


def test_arrivals_over_the_timetable(spark, sf001):
    paths = journey_jobs.journey_paths(spark, sf001)
    busiest = journey_jobs.busiest_stops(spark, sf001, k=1).collect()
    assert len(check_arrivals(paths, {r["rer_line"]: r["stop_point_id"] for r in busiest}, 28800)) > 10
