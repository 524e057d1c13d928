"""Journey paths with as few points as a map needs, within a stated distance of the full path."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.analytics import EARTH_RADIUS_KM, JOURNEY


def fewest_points(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Places of the fewest points, both ends included, that keep all others within ``tolerance`` of the lines between.

    Of equally small choices the one with the earlier points is taken.  It is a shortest
    path: from each point, lines may lead to those later points that pass close enough to
    all between.
    """
    size = len(x)
    lines = np.zeros(size, np.int64)  # fewest lines from each point to the end
    step = np.full(size, size - 1)
    for i in range(size - 2, -1, -1):
        dx, dy = x[i + 1 :] - x[i], y[i + 1 :] - y[i]
        length = dx**2 + dy**2
        # Row k, column j: where point k comes closest to the line from i to j, as a share of that line.
        share = np.clip((dx[:, None] * dx + dy[:, None] * dy) / np.where(length > 0, length, 1), 0, 1)
        off = np.hypot(dx[:, None] - share * dx, dy[:, None] - share * dy)
        close = np.triu(off, 1).max(axis=0) <= tolerance
        ahead = np.where(close, lines[i + 1 :], size)
        step[i] = i + 1 + int(ahead.argmin())
        lines[i] = 1 + ahead.min()
    kept = [0]
    while kept[-1] < size - 1:
        kept.append(int(step[kept[-1]]))
    return np.array(kept)


def simplified_paths(paths: DataFrame, metres: float = 50.0) -> DataFrame:
    """The fewest stops of each journey that keep every dropped one within ``metres`` of the drawn line.

    Distances are measured on a plane that touches the earth at the journey's first
    latitude.  The first and last stop stay.  A journey is one row while it is simplified.
    """
    radius = EARTH_RADIUS_KM * 1000

    def keep(longitudes: pa.Array, latitudes: pa.Array) -> pa.Array:
        kept = []
        for lon, lat in zip(longitudes, latitudes):
            lon, lat = (np.radians(v.values.to_numpy(zero_copy_only=False)) for v in (lon, lat))
            kept.append(fewest_points(lon * np.cos(lat[0]) * radius, lat * radius, metres))
        return pa.array(kept, pa.list_(pa.int32()))

    whole = paths.groupBy(*JOURNEY).agg(F.array_sort(F.collect_list(F.struct("stop_no", "longitude", "latitude"))).alias("stops"))
    places = F.arrow_udf(keep, "array<int>")("stops.longitude", "stops.latitude")
    stops = whole.withColumn("place", F.explode(places)).withColumn("stop", F.get("stops", F.col("place")))
    return stops.select(*JOURNEY, "stop.stop_no", "stop.longitude", "stop.latitude")
