"""Replaying watched journeys from an exported timetable, step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import features, journeys, timetable
from railyard.plans.timetable_jobs import timetable_of
from railyard.schemas import TIMETABLE_COLUMNS
from railyard.sources import timetable_csv
from railyard.sources.tables import read_table, scratch_dir

JOURNEY = ["rer_line", "journey_id"]


def replay_paths(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched journeys' distinct rows in recovered travel order, numbered from 1, with numeric coordinates."""
    picked = timetable.select_watchlist(rows, watchlist).select(*TIMETABLE_COLUMNS).distinct()
    ordered = journeys.recover_stop_order(picked)
    return ordered.select(
        *JOURNEY,
        F.col("order_no").alias("stop_no"),
        "stop_point_name",
        F.col("longitude").try_cast("double").alias("longitude"),
        F.col("latitude").try_cast("double").alias("latitude"),
    )


def replay_steps(paths: DataFrame, steps: int) -> DataFrame:
    """Progress and position features of every journey at steps 1..``steps``."""
    points = features.journey_points(features.with_colors(paths))
    stepped = points.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(steps)))).alias("step"))
    index = F.least(F.col("step"), F.col("n") - 1)
    out = features.progress_features(stepped, index, F.col("color"), extra=["step"])
    return out.select(F.col("step").cast("int").alias("step"), *JOURNEY, "kind", "label", "color", "geometry")


def replay_watchlist(spark: SparkSession, tables_dir: str, export_root: str | None = None) -> DataFrame:
    """Export the timetable, read the export back, and replay the watched journeys step by step."""
    root = export_root or scratch_dir(spark, "replay-export")
    timetable_csv.write_timetable_csv(timetable_of(spark, tables_dir), f"{root}/{timetable_csv.EXPORT_FOLDER}")
    rows = timetable_csv.read_timetable_parts(spark, root)
    paths = replay_paths(rows, read_table(spark, tables_dir, "watchlist"))
    longest = paths.groupBy(*JOURNEY).agg(F.max("stop_no").alias("n")).agg(F.max("n")).first()[0] or 0
    return replay_steps(paths, longest)
