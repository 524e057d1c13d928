"""Each saved file is reported once, with the refresh that published it in time, whichever stream is ahead."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from helpers import multiset
from railyard.schemas import SNAPSHOT_FILES
from railyard.streaming import publication

START = datetime(2026, 3, 2, 8)


def after(minutes):
    return START + timedelta(minutes=minutes)


def saved(name, minute, body="{}"):
    return (name, after(minute), len(body or ""), body)


@pytest.mark.parametrize("order", [("files", "log"), ("log", "files")])
def test_publications_in_either_order(spark, workdir, order):
    def name(line, minute, feed="stop_points"):
        return f"data/x/{feed}_{line}-2026-03-02-08-{minute:02}.json"

    parts = {
        "files": [
            [saved(name("A", 0), 0), saved(name("A", 14), 14), saved(name("B", 5), 5), saved(name("A", 1), 1, '{"cut'), saved(name("A", 2, "lines"), 2)],
            [saved(name("A", 40), 40), saved(name("a", 41), 41)],
            [saved("end", 600, None)],
        ],
        "log": [
            # Equal publications, a slow batch, one that failed, and one that starts as a file is saved.
            [(3, "A", after(0), after(9)), (2, "A", after(3), after(9)), (1, "A", after(4), after(30)), (4, "B", after(6), None), (5, "B", after(7), after(21))],
            [(6, "A", after(29), after(29)), (7, "A", after(55), after(55))],
            [(8, None, after(600), None)],
        ],
    }
    schemas = {"files": SNAPSHOT_FILES, "log": publication.REFRESH_LOG}
    roots = [f"{workdir}/files", f"{workdir}/log"]
    for root, kind in zip(roots, ("files", "log")):
        spark.createDataFrame([], schemas[kind]).write.parquet(f"{root}/none")

    def read(*rows):
        for kind, i in rows:
            spark.createDataFrame(parts[kind][i], schemas[kind]).coalesce(1).write.parquet(f"{workdir}/{kind}/{i}")
        publication.stream_publications(spark, *roots, f"{workdir}/out", f"{workdir}/progress").awaitTermination()

    # One stream is read before the other one starts; in the last run, both move on.
    for kind in order:
        read((kind, 0))
        read((kind, 1))
    read(("files", 2), ("log", 2))
    assert multiset(publication.read_publications(spark, f"{workdir}/out")) == Counter([
        (name("A", 0), "A", after(0), 2, after(9)), (name("A", 14), "A", after(14), 6, after(29)), (name("B", 5), "B", after(5), None, None),
        (name("A", 40), "A", after(40), 7, after(55)), (name("a", 41), "a", after(41), None, None)])
