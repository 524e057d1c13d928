"""The published timetable: oracle agreement and the cases the snapshot data can hold."""

from __future__ import annotations

import duckdb

from helpers import journey, journeys_doc, multiset, point, snapshot_table, stops_doc
from railyard.operators import feeds, timetable


def _files(spark, extra=()):
    vj = journeys_doc([
        journey("j1", [("s1", "235800", "235830"), ("s2", "000300", "000330"), (None, "000500", "000500"),
                       ("ghost", "000700", "000700")]),
        journey("j2", []),
        {"id": "j3", "stop_times": None},
    ])
    sp_a = stops_doc([point("s1", "North Gate"), point("s2", "Pont, \"Neuf\"")])
    sp_a_renamed = stops_doc([point("s1", "NORTH GATE"), point("s2", "Pont, \"Neuf\"")])
    sp_b = stops_doc([point("s9", "Other line only")])
    vj_b = journeys_doc([journey("jb", [("s1", "100000", "100000"), ("s9", "101000", "101000")])])
    files = [
        ("data/00/vehicle_journeys_A-2026-03-02-08-00.json", "2026-03-02 08:00:05", vj),
        ("data/00/vehicle_journeys_A-2026-03-02-09-00.json", "2026-03-02 09:00:05", vj),
        ("data/00/stop_points_A-2026-03-02-08-00.json", "2026-03-02 08:00:06", sp_a),
        ("data/01/stop_points_A-2026-03-02-10-00.json", "2026-03-02 10:00:06", sp_a_renamed),
        ("data/00/stop_points_B-2026-03-02-08-00.json", "2026-03-02 08:00:07", sp_b),
        ("data/00/vehicle_journeys_B-2026-03-02-08-00.json", "2026-03-02 08:00:08", vj_b),
        ("data/00/stop_points_A-2026-03-02-10-30.json", "2026-03-02 10:30:00", '{"stop_points": [{"id": "s1", "na'),
        *extra,
    ]
    return snapshot_table(spark, files)


def test_repeats_renames_nulls_and_lines(spark):
    snaps = _files(spark)
    got = multiset(timetable.build_timetable(snaps))
    # A repeated snapshot adds nothing; the rename gives a second row; a null,
    # unknown or other-line stop drops; a truncated body is skipped.
    assert got == {
        ("s1", "j1", "235800", "235830", "North Gate", "2.35", "48.85", "A"): 1,
        ("s1", "j1", "235800", "235830", "NORTH GATE", "2.35", "48.85", "A"): 1,
        ("s2", "j1", "000300", "000330", 'Pont, "Neuf"', "2.35", "48.85", "A"): 1,
        ("s9", "jb", "101000", "101000", "Other line only", "2.35", "48.85", "B"): 1,
    }


def test_repeating_a_snapshot_changes_nothing(spark):
    base = timetable.build_timetable(_files(spark))
    again = timetable.build_timetable(
        _files(spark, [("data/02/stop_points_A-2026-03-02-08-00-1.json", "2026-03-02 08:00:09",
                        stops_doc([point("s1", "North Gate"), point("s2", "Pont, \"Neuf\"")]))])
    )
    assert multiset(base) == multiset(again)


def test_join_counts_pairs(spark):
    got = {r[:8]: r[8] for r in timetable.join_stop_points(_files(spark)).collect()}
    # j1 is saved in two files and s1 as "North Gate" in one: two pairs.
    assert got[("s1", "j1", "235800", "235830", "North Gate", "2.35", "48.85", "A")] == 2


def test_flatten_keeps_positions_and_nulls(spark):
    rows = feeds.flatten_stop_times(_files(spark)).where("journey_id = 'j1'").collect()
    assert sorted({r.stop_seq for r in rows}) == [0, 1, 2, 3]
    assert any(r.stop_point_id is None for r in rows)
    jr = {r.journey_id: r.n_stop_times for r in feeds.explode_journeys(_files(spark)).collect()}
    assert jr["j2"] == 0 and jr["j3"] is None


def test_latest_uses_newest_files(spark):
    rows = timetable.latest_timetable(_files(spark)).where("journey_id = 'j1'").orderBy("stop_seq").collect()
    assert [r.stop_seq for r in rows] == [0, 1]
    assert rows[0].stop_point_name == "NORTH GATE"


def test_sort_and_preview_order(spark):
    tt = timetable.build_timetable(_files(spark))
    ordered = [(r.journey_id, r.departure_time) for r in timetable.sort_timetable(tt).orderBy("sort_no").collect()]
    assert ordered[0] == ("j1", "000330")  # text order puts the after-midnight stop first
    nos = [r.sort_no for r in timetable.sort_timetable(tt).collect()]
    assert sorted(nos) == list(range(1, len(nos) + 1))
    prev = timetable.preview_rows(tt, 2).where("rer_line = 'A'").orderBy("row_no").collect()
    assert [r.row_no for r in prev] == [1, 2]


def test_union_needs_inputs(spark):
    import pytest

    with pytest.raises(ValueError):
        timetable.union_timetables([])


def test_select_watchlist_labels(spark):
    tt = timetable.build_timetable(_files(spark))
    picks = spark.createDataFrame([("C", "jb"), ("C", "jb"), ("A", "nowhere")], "rer_line string, journey_id string")
    got = timetable.select_watchlist(tt, picks).collect()
    assert len(got) == 2 and {r.rer_line for r in got} == {"C"}


def test_journey_delays_wrap_midnight(spark):
    from railyard.operators import analytics

    old = journeys_doc([journey("j7", [("s1", "235800", "235800"), ("s2", "001000", "001000")])])
    new = journeys_doc([journey("j7", [("s1", "000300", "000300"), ("s2", "001000", "001000")])])
    snaps = snapshot_table(spark, [
        ("d/vehicle_journeys_A-2026-03-02-08-00.json", "2026-03-02 08:00:00", old),
        ("d/vehicle_journeys_A-2026-03-02-09-00.json", "2026-03-02 09:00:00", new),
    ])
    got = [(r.stop_seq, r.delay_s) for r in analytics.journey_delays(snaps).collect()]
    assert got == [(0, 300)]
