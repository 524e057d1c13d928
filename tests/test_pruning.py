"""Files that repeat what is known are found, and nothing is lost without them."""

from __future__ import annotations

import json
import os

import pytest

from helpers import multiset, snapshot_table
from railyard.operators import pruning
from railyard.plans import timetable_jobs


def test_changed_items(spark):
    def file(minute, items, line="A", feed="stop_points"):
        body = items if isinstance(items, str) else json.dumps({feed: items})
        return (f"data/x/{feed}_{line}-2026-03-02-08-{minute:02}.json", f"2026-03-02 08:{minute:02}:00", body)

    one = {"id": "1", "name": 'a,"x":null{"', "coord": {"lon": "2", "lat": None}}
    bodies = [
        ([one, {"id": "2"}], 2, 2),
        # Other order, and fields without a value instead of none.
        ([{"id": "2", "name": None, "links": None}, {"coord": {"lon": "2"}, "name": one["name"], "id": "1"}], 2, 0),
        ([{**one, "name": "b"}], 1, 1), ([one], 1, 1), ([{"id": "2"}, {"id": "3"}], 2, 1),
        # Items with one id, or without any, count as one, in their order.
        ([{"id": "2"}, {"id": "2", "name": "x"}, {"name": "y"}, {"name": "z"}], 2, 2), ([{"name": "z"}, {"name": "y"}], 1, 1),
        ('{"stop_points": [{"id": "9"}', 0, 0), ('{"stop_points": [{"id": "9"}]} left', 0, 0), ("{}", 0, 0), ([], 0, 0),
    ]
    files = [file(i, b[0]) for i, b in enumerate(bodies)] + [file(30, [one], "a"), ("other.txt", "2026-03-02 08:00:00", "{}")]
    found = {r["path"]: tuple(r)[3:] for r in pruning.changed_files(snapshot_table(spark, files)).collect()}
    assert [found[f[0]] for f in files] == [(n, c, c > 0) for _, n, c in bodies] + [(1, 1, True), (0, 0, False)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_give_the_same_from_kept_files(spark, data_root, workdir, folder):
    tables_dir, store = os.path.join(data_root, folder), f"{workdir}/store"
    report = timetable_jobs.prune_snapshots(spark, tables_dir, store)
    assert 0 < report.where("keep").count() < report.count()
    for job in (timetable_jobs.timetable_of, timetable_jobs.latest_timetable, timetable_jobs.timetable_history):
        assert multiset(job(spark, store)) == multiset(job(spark, tables_dir))
    assert timetable_jobs.prune_snapshots(spark, store).where("not keep").count() == 0
