"""Work that must stay small however many files, minutes and messages there are."""

from __future__ import annotations

import os

from helpers import  point
from pyspark.sql import functions as F

from railyard.functions import clock
from railyard.sources import snapshots, store


def jobs_of(spark, name: str, work) -> int:
    """How many Spark jobs ``work`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    try:
        work()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_bodies_are_dealt_without_being_sorted_or_gathered(spark):
    files = spark.range(64 * 300).select(
        F.col("id").cast("string").alias("path"), F.timestamp_seconds("id").alias("saved_at"), F.lit("{}").alias("body"))
    dealt = snapshots.dealt_files(files)
    assert dealt.rdd.getNumPartitions() == snapshots.DIRECT_PARTITIONS
    named = files.withColumn("path", F.concat(F.lit("data/lines_A-2026-03-02-08-00-"), "path", F.lit(".json")))
    plan = snapshots.feed_documents(named, "lines")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(path" in plan and "RoundRobinPartitioning" not in plan


def test_a_store_of_many_lines_is_listed_in_one_step(spark, workdir):
    for feed in "abcd":
        for line in range(10):
            for minute in range(33):
                os.makedirs(f"{workdir}/feed={feed}/rer_line={line}/stamp=2026-03-08-18-{minute:02}")
    assert jobs_of(spark, "list", lambda: store.read_store(spark, workdir)) == 1


def test_an_empty_store_has_no_bodies(spark, workdir):
    assert store.read_store(spark, workdir).count() == 0


def test_clock_times_are_cut_by_position(spark):
    cases = {"044100": 16860, "235959": 86399, "4410": None, "0441000": None, "04a100": None, "": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", clock.seconds(F.col("t")).alias("s"))
    assert {r["t"]: r["s"] for r in rows.collect()} == cases
    assert "regexp_extract" not in rows._jdf.queryExecution().optimizedPlan().toString()
