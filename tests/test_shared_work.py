"""Work that would grow too long is shared between tasks, or done only once."""

from __future__ import annotations

from pyspark.sql import functions as F

from railyard.operators.timetable import LATEST_COLUMNS
from railyard.plans import journey_jobs


def test_earliest_arrivals_builds_the_timetable_once(spark, monkeypatch):
    # A made-up train.
    journey = ("A", "vehicle_journey:N:2026-03-02:X:1:Rail")
    stops = [(*journey, i, f"stop:{i}", f"08{i}000", f"08{i}000", f"Stop {i}", "2.1", "48.5") for i in range(3)]
    timetable, built = spark.createDataFrame(stops, ", ".join(f"{c} {'int' if c == 'stop_seq' else 'string'}" for c in LATEST_COLUMNS)), []
    monkeypatch.setattr(journey_jobs, "latest", lambda *args: built.append(1) or timetable)
    found = journey_jobs.earliest_arrivals(spark, "").collect()
    assert sorted((r["stop_point_id"], r["arrival_s"]) for r in found) == [("stop:0", 28800), ("stop:1", 29400), ("stop:2", 30000)]
    assert len(built) == 1
