"""Building small snapshot tables inside tests."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from railyard.schemas import SNAPSHOT_FILES


def journeys_doc(journeys: list[dict]) -> str:
    return json.dumps({"pagination": {"total_result": len(journeys), "items_on_page": len(journeys)},
                       "context": {"current_datetime": "20260302T080000"}, "vehicle_journeys": journeys})


def stops_doc(points: list[dict], total: int | None = None) -> str:
    return json.dumps({"pagination": {"total_result": total or len(points), "items_on_page": len(points)},
                       "context": {"current_datetime": "20260302T080000"}, "stop_points": points})


def journey(jid: str, stops: list[tuple]) -> dict:
    """A journey with stop times given as (stop_id, arrival, departure); stop_id None means a null stop point."""
    return {"id": jid, "stop_times": [
        {"stop_point": None if s is None else {"id": s, "name": None}, "arrival_time": a, "departure_time": d}
        for s, a, d in stops]}


def point(sid: str, name: str, lon: str = "2.35", lat: str = "48.85") -> dict:
    return {"id": sid, "name": name, "coord": {"lon": lon, "lat": lat}}


def snapshot_table(spark, files: list[tuple[str, str, str]]):
    """Rows (path, saved_at 'YYYY-mm-dd HH:MM:SS', body) as a snapshot table."""
    rows = [(p, datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), len(b.encode()), b) for p, t, b in files]
    return spark.createDataFrame(rows, SNAPSHOT_FILES)


def multiset(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())
