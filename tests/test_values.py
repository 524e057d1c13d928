"""Small inputs written by hand, with every row that the operators must return."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from helpers import journey, journeys_doc, multiset, point, snapshot_table, stops_doc
from railyard.operators import features, journeys, snapshots, timetable
from railyard.schemas import TIMETABLE_COLUMNS

ROW = ", ".join(f"{c} string" for c in TIMETABLE_COLUMNS)
#: stop_point_id, journey_id, arrival_time, departure_time, stop_point_name, longitude, latitude, rer_line
NORTH = ("s1", "j1", None, "080000", "North, \"Gate\"", "2.5", "48.5", "A")
SOUTH = ("s2", "j1", "081000", "081000", "South", "2.25", "-48", "A")
OTHER = ("s1", "J1", None, "090000", "North", "2.5", "48.5", "a")
NOON = datetime(2026, 3, 2, 12)


@pytest.fixture(scope="module")
def latest(spark):
    """Line A runs j1 over three stops, the last without a usable place, and j2 over one; line a runs j1 too."""
    def file(feed, line, body):
        return (f"data/x/{feed}_{line}-2026-03-02-08-00.json", "2026-03-02 08:00:00", body)

    stops = stops_doc([point("s1", "Gare d'Été", "2.5", "48.5"), point("s2", "B, \"C\"", "2.25", "-48"), point("s3", "Nowhere", "n/a", "1")])
    # The second stop's clock is behind the first one's: positions decide, not times.
    trains = [journey("j1", [("s1", None, "235900"), ("s2", "000500", "000600"), ("s3", "001000", None)]), journey("j2", [("s2", None, "080000")])]
    return timetable.latest_timetable(snapshot_table(spark, [
        file("vehicle_journeys", "A", journeys_doc(trains)), file("stop_points", "A", stops),
        file("vehicle_journeys", "a", journeys_doc([journey("j1", [("s2", None, "070000"), ("s1", "071000", None)])])), file("stop_points", "a", stops)]))


def test_journeys(latest):
    assert multiset(journeys.number_stations(latest)) == Counter([
        ("A", "j1", 0, 1), ("A", "j1", 1, 2), ("A", "j1", 2, 3), ("A", "j2", 0, 1), ("a", "j1", 0, 1), ("a", "j1", 1, 2)])
    paths = journeys.journey_paths(latest)
    assert multiset(journeys.current_positions(paths)) == Counter([("A", "j1", 1, 'B, "C"', 2.25, -48.0), ("a", "j1", 1, "Gare d'Été", 2.5, 48.5)])
    assert multiset(journeys.journeys_by_line(paths)) == Counter([("A", "RER A", 2, 3), ("a", "RER a", 1, 2)])
    assert multiset(journeys.longest_journey(paths)) == Counter([(2, 3)])
    assert multiset(journeys.longest_journey(paths.limit(0))) == Counter([(None, 0)])


def test_map_points_and_labels(latest):
    paths = journeys.journey_paths(latest).where("rer_line = 'A' and journey_id = 'j1'")
    assert multiset(journeys.make_points(paths)) == Counter([("A", "j1", 1, (2.5, 48.5), (48.5, 2.5)), ("A", "j1", 2, (2.25, -48.0), (-48.0, 2.25))])
    assert multiset(features.feature_labels(paths)) == Counter([
        ("A", "j1", 1, "A1: Gare d'Été", "RER A Path", "RER A Progress", "RER A"), ("A", "j1", 2, 'A2: B, "C"', "RER A Path", "RER A Progress", "RER A")])


def test_timetable_rows(spark):
    rows = spark.createDataFrame([NORTH, NORTH, SOUTH, OTHER], ROW)
    assert multiset(timetable.filter_journey(rows, "j1")) == Counter([NORTH, NORTH, SOUTH])
    assert timetable.filter_journey(rows, "j").count() == 0
    assert multiset(timetable.dedup_timetable(rows)) == Counter([(*NORTH, 2), (*SOUTH, 1), (*OTHER, 1)])
    turned = spark.createDataFrame([SOUTH], ROW).select(*reversed(TIMETABLE_COLUMNS))
    assert multiset(timetable.union_timetables({"x": rows, "y": turned})) == Counter(
        [("x", *NORTH), ("x", *NORTH), ("x", *SOUTH), ("x", *OTHER), ("y", *SOUTH)])


def test_save_times_and_names(spark):
    def file(name, moment):
        return (f"data/x/{name}", moment, "{}")

    found = snapshots.snapshot_stamp(snapshot_table(spark, [
        file("lines_A-2026-03-02-08-05.json", "2026-03-02 08:05:59"), file("lines_A-2026-03-02-08-05-2.json", "2026-03-02 08:06:00"),
        file("stop_points_B-2026-13-02-08-05.json", "2026-03-02 08:05:00")]))
    minute = datetime(2026, 3, 2, 8, 5)
    assert sorted((r[1:] for r in found.collect()), key=str) == sorted([
        ("2026-03-02-08-05", minute, "lines_A-2026-03-02-08-05.json", True),
        ("2026-03-02-08-06", minute, "lines_A-2026-03-02-08-06.json", False),
        ("2026-03-02-08-05", None, "stop_points_B-2026-03-02-08-05.json", None)], key=str)


#: Made-up live messages: redelivered, malformed, header and two-line ones among them.
SENT = [
    (3, NOON, "B", "s, j, , 080000, Stop, 2.5, 48, B"), (3, NOON, "B", "s, j, , 080000, Stop, 2.5, 48, B"),
    (2, NOON, "A", 's, j, , 080000, "Stop, 2", n/a, -48.25, A'), (4, NOON, "A", "s, j, , 080000, Stop, +2, 48., A"),
    (5, datetime(2026, 3, 2, 11), "C", "s, j, , 080000, Stop, 1, 1, C"), (6, NOON, None, ""), (7, NOON, None, ", ".join(TIMETABLE_COLUMNS)),
    (8, NOON, "A", "s, j, , 080000, Stop, 1, 1, A\ns, j, , 080000, Stop, 1, 1, A"), (9, NOON, "A", "s, j, , 080000, Stop, 1, 1, A"),
]
