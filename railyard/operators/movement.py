"""Trains and riders on the move: positions by the minute, and how soon other stops can be reached.

Clock times are text without a date, so a journey's times are first laid out on one
axis: seconds from midnight of its service day, growing along the journey.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import clock
from railyard.operators.analytics import JOURNEY, service_date
from railyard.sources.tables import scratch_dir


def timed_stops(paths: DataFrame, least_stops: int = 2) -> DataFrame:
    """Path stops with ``arr_s`` and ``dep_s`` in seconds of the service day, and ``service_date``.

    A missing arrival takes the stop's departure and the reverse.  Stops with
    neither are left out, and then journeys with fewer than ``least_stops`` stops.  A time
    smaller than the one before it lies on the next day, and so do all after it.
    """
    arrival, departure = clock.seconds(F.col("arrival_time")), clock.seconds(F.col("departure_time"))
    rows = paths.select(
        *JOURNEY, "stop_no", "stop_point_id", "longitude", "latitude",
        F.coalesce(arrival, departure).alias("_arr"), F.coalesce(departure, arrival).alias("_dep"),
    ).where(F.col("_arr").isNotNull())
    journey = Window.partitionBy(*JOURNEY)
    order = journey.orderBy("stop_no")
    at_stop = (F.col("_dep") < F.col("_arr")).cast("int")
    on_the_way = F.coalesce((F.col("_arr") < F.lag("_dep").over(order)).cast("int"), F.lit(0))
    rows = rows.withColumns({"_n": F.count(F.lit(1)).over(journey), "_wraps": on_the_way + at_stop})
    rows = rows.where(F.col("_n") >= least_stops).withColumn("_days", F.sum("_wraps").over(order))
    return rows.select(
        *JOURNEY, "stop_no", "stop_point_id", "longitude", "latitude",
        (F.col("_arr") + (F.col("_days") - at_stop) * clock.DAY_S).cast("int").alias("arr_s"),
        (F.col("_dep") + F.col("_days") * clock.DAY_S).cast("int").alias("dep_s"),
        service_date(F.col("journey_id")).alias("service_date"),
    )


def trains_by_minute(paths: DataFrame) -> DataFrame:
    """Where every train is at each whole minute between its first departure and its last arrival.

    A train stands at a stop until its departure and then moves evenly, in a
    straight line, to the next one.  Each stop gives the minutes from its arrival
    until the next arrival, so no join with a table of minutes is needed.
    """
    order = Window.partitionBy(*JOURNEY).orderBy("stop_no")
    legs = timed_stops(paths).withColumns({
        "_first": F.lag("arr_s").over(order).isNull(), "_next": F.lead("arr_s").over(order),
        "_lon": F.lead("longitude").over(order), "_lat": F.lead("latitude").over(order)})
    start = F.ceil(F.when(F.col("_first"), F.col("dep_s")).otherwise(F.col("arr_s")) / 60).cast("int")
    end = F.floor(F.coalesce(F.col("_next") - 1, F.col("arr_s")) / 60).cast("int")
    rows = legs.withColumns({"_from": start, "_to": end}).where(F.col("_from") <= F.col("_to"))
    rows = rows.withColumn("minute", F.explode(F.sequence("_from", "_to")))
    gone = F.col("minute") * 60 - F.col("dep_s")
    share = F.when((gone > 0) & F.col("_next").isNotNull(), gone / (F.col("_next") - F.col("dep_s"))).otherwise(F.lit(0.0))

    def between(here: str, there: str):
        return F.when(share > 0, F.col(here) + (F.col(there) - F.col(here)) * share).otherwise(F.col(here))

    return rows.select(
        *JOURNEY, "minute", "service_date", "stop_no",
        between("longitude", "_lon").alias("longitude"), between("latitude", "_lat").alias("latitude"))


def earliest_arrivals(paths: DataFrame, origins: DataFrame, start_s: int = 8 * 3600) -> DataFrame:
    """Earliest arrival at every stop that a rider can reach from each line's origin, per service date.

    ``origins`` has one row per line: ``rer_line`` and ``origin_id``.  The rider is
    there at ``start_s`` on every date on which a train calls at it, and may change
    to any train of that date, on any line, that leaves the same stop no earlier
    than the rider arrives.

    Every round rides one more train from the stops whose arrival improved in the
    round before, and ends when none did: after as many rounds as the longest best
    trip has trains.  Results of a round are written to the shared scratch folder.
    """
    spark = paths.sparkSession
    folder = scratch_dir(spark, "earliest-arrivals")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    calls = timed_stops(paths).where(F.col("service_date").isNotNull())
    calls = stored(calls.select(*JOURNEY, "service_date", "stop_no", "stop_point_id", "arr_s", "dep_s"), "calls")
    trip = ["origin_line", "service_date", "stop_point_id"]
    origin = origins.select(F.col("rer_line").alias("origin_line"), F.col("origin_id").alias("stop_point_id"))
    served = calls.select("service_date", "stop_point_id").distinct()
    reached = stored(origin.join(served, "stop_point_id").select(
        *trip, F.lit(int(start_s)).alias("arrival_s"), F.lit(True).alias("improved")), "round-0")
    rides = calls.select(*JOURNEY, "service_date", F.col("stop_no").alias("_no"), F.col("stop_point_id"), "arr_s")
    count = 0
    while not (front := reached.where("improved")).isEmpty():
        count += 1
        boarded = (
            front.join(calls, ["service_date", "stop_point_id"]).where(F.col("dep_s") >= F.col("arrival_s"))
            .groupBy("origin_line", "service_date", *JOURNEY).agg(F.min("stop_no").alias("_board"))
        )
        found = boarded.join(rides, [*JOURNEY, "service_date"]).where(F.col("_no") > F.col("_board")).select(
            *trip, F.col("arr_s").alias("arrival_s"), F.lit(None).cast("int").alias("_known"))
        known = reached.select(*trip, "arrival_s", F.col("arrival_s").alias("_known"))
        best = known.unionByName(found).groupBy(*trip).agg(F.min("arrival_s").alias("arrival_s"), F.min("_known").alias("_known"))
        improved = F.col("_known").isNull() | (F.col("arrival_s") < F.col("_known"))
        reached = stored(best.select(*trip, "arrival_s", improved.alias("improved")), f"round-{count}")
    return reached.join(origins.select(F.col("rer_line").alias("origin_line"), "origin_id"), "origin_line").select(
        F.col("origin_line").alias("rer_line"), "service_date", "stop_point_id", "origin_id", "arrival_s")
