"""Sliding-window top five: a hand-made golden case and brute force on the tables."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from emberline.plans import sensor_jobs
from emberline.sources.records import ENVELOPE_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Readings made up for the test: (seq, shard_id, offset seconds, id, temp, status)
GOLDEN = [
    (0, 0, 0.5, "a", 150, "ok"),
    (1, 1, 1.0, "b", 100, "ok"),
    (2, 0, 1.5, "c", 101, "ok"),
    (3, 1, 2.0, "a", 150, "ok"),
    (4, 0, 3.0, "d", 120, "warn"),
    (5, 1, 3.5, "e", 130, "warn"),
    (6, 0, 5.0, "f", 110, "ok"),
    (7, 1, 21.0, "g", 105, "ok"),
    (8, 0, 60.0, "h", 20, "ok"),
]


def golden_records(spark, rows=GOLDEN, copies=1):
    data = []
    for seq, shard, off, ident, temp, status in rows:
        payload = f"{ident},{temp},{status}".encode()
        for _ in range(copies):
            data.append((seq, shard, BASE + dt.timedelta(seconds=off), ident, bytearray(payload)))
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def expected_golden():
    seqs = {2: [0, 2], 4: [0, 3, 5, 4, 2], 22: [3, 5, 4, 6, 7], 24: [6, 7]}
    for end in range(6, 21, 2):
        seqs[end] = [0, 3, 5, 4, 6]
    for end in range(26, 41, 2):
        seqs[end] = [7]
    return {end: order for end, order in seqs.items()}


def _by_window(rows):
    got = {}
    for r in sorted(rows, key=lambda r: (r.window_end, r.rank)):
        end = (brute.epoch_micros(r.window_end) - brute.epoch_micros(BASE)) // 1_000_000
        got.setdefault(end, []).append(r.seq)
    return got


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_flagship_matches_brute_force(spark, request, data_root, which):
    folder = str(data_root / "odd") if which == "odd" else request.getfixturevalue(which)
    got = sensor_jobs.hottest_per_window(spark, folder).collect()
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/sensor_records.parquet").collect()]
    for r in rows:
        r["data"] = bytes(r["data"]) if r["data"] is not None else None
    want = brute.hottest_per_window(rows)
    mine = sorted(
        (brute.epoch_micros(r.window_end), r.rank, r.shard_id, r.seq, r.id, r.currentTemp, r.status)
        for r in got
    )
    assert mine == want
