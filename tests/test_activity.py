"""Streams of line activity, with restarts midway, against plain computations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
from helpers import multiset

from railyard.schemas import MESSAGES
from railyard.streaming import activity

START = datetime(2026, 3, 2, 8)


def after(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def write(spark, rows, schema, root, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/part-{part}")


def test_spells_end_with_silence(spark, workdir):
    rng = np.random.default_rng(4)
    times = sorted([0, 5, 15, 25.5, 26, *np.cumsum(rng.integers(1, 14, 60)) + 40])
    sent = [(i, after(float(t)), "AB"[i % 2] if i > 4 else "A", "not parsed") for i, t in enumerate(times)]
    rows = sorted([*sent, *sent[::7]], key=lambda r: r[1] + timedelta(minutes=float(rng.random() * 59)))
    cuts = [0, 20, 45, len(rows)]
    for part, (lo, hi) in enumerate(zip(cuts, cuts[1:])):
        write(spark, rows[lo:hi], MESSAGES, f"{workdir}/in", part)
        activity.stream_line_spells(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/c").awaitTermination()
    write(spark, [(-1, after(5000), None, "")], MESSAGES, f"{workdir}/in", "end")
    activity.stream_line_spells(spark, f"{workdir}/in", f"{workdir}/out", f"{workdir}/c").awaitTermination()
    expected = Counter()
    for line in "AB":
        spell = []
        for moment in [*(r[1] for r in sent if r[2] == line), None]:
            if spell and (moment is None or moment - spell[-1] > timedelta(minutes=10)):
                expected[line, spell[0], spell[-1], len(spell)] += 1
                spell = []
            spell.append(moment)
    assert multiset(activity.read_line_spells(spark, f"{workdir}/out")) == expected


def test_rates_set_late_messages_aside(spark, workdir):
    def row(n, delivered, clock_time, date="2026-03-02", line="A"):
        return (n, after(delivered), "A", f"s, n:x:{date}:1, , {clock_time}, Stop, 2.0, 48.0, {line}")

    parts = [[row(1, 0, "080000"), row(2, 0, "075000"), row(3, 0, "074959"), row(1, 0, "080000"), row(4, 0, "", line="A"), row(5, 0, "080000", "no")],
             [row(1, 0, "080000"), row(6, 20, "080500"), row(7, 20, "043900"), row(8, 20, "080000", line=""), row(9, 26, "082600", line="B")]]
    out, late = f"{workdir}/out", f"{workdir}/late"
    for part, rows in enumerate(parts):
        write(spark, rows, MESSAGES, f"{workdir}/in", part)
        activity.stream_line_rates(spark, f"{workdir}/in", out, late, f"{workdir}/c").awaitTermination()
    expected = defaultdict(lambda: [0, 0])
    for line, minute, is_late in [("A", 0, 0), ("A", -10, 0), ("A", -11, 1), ("A", 5, 1), ("A", 24 * 60 - 201, 0), ("B", 26, 0)]:
        for start in range(minute - 9, minute + 1):
            expected[line, after(start)][is_late] += 1
    found = activity.line_rates(spark, out, late)
    assert multiset(found.drop("final")) == Counter((*k, *v) for k, v in expected.items())
    assert found.where("final").agg({"window_start": "max"}).first()[0] == after(5)
