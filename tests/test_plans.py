"""Plan shapes that keep the jobs scalable: partial top-k, pruned scans, no cross joins."""

from __future__ import annotations

from railyard.operators import analytics, timetable
from railyard.plans import journey_jobs, timetable_jobs
from railyard.sources import snapshots


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_line_is_partial_before_the_shuffle(spark, sf001):
    tt = timetable_jobs.timetable_of(spark, sf001)
    assert "WindowGroupLimit" in plan(timetable.preview_rows(tt)) and "Partial" in plan(timetable.preview_rows(tt))
    latest = journey_jobs.latest(spark, sf001)
    assert "Partial" in plan(analytics.busiest_stops(latest))


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(timetable_jobs.tag_line(spark, sf001))
    assert "ReadSchema: struct<path:string>" in p
    p = plan(timetable_jobs.timetable_of(spark, sf001))
    assert "size_bytes" not in p


def test_no_cross_products(spark, sf001):
    for df in (
        timetable_jobs.timetable_of(spark, sf001),
        timetable_jobs.join_stop_points(spark, sf001),
        journey_jobs.unmatched_stop_times(spark, sf001),
        journey_jobs.map_features(spark, sf001),
    ):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_both_join_sides_are_aggregated_first(spark, sf001):
    p = plan(timetable_jobs.timetable_of(spark, sf001))
    assert p.count("HashAggregate") >= 4


def test_work_on_saved_files_is_shared_between_more_tasks_as_they_grow(spark):
    assert snapshots.file_tasks(spark.range(100 * snapshots.FILES_PER_TASK)) == 100
