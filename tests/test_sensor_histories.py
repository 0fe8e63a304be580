"""Streaks, silences, sensors per window and read lag against plain-Python statements; all records are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

import brute
from emberline.operators import histories, sensors
from emberline.plans import sensor_jobs
from emberline.sources import records as rec

BASE = dt.datetime(2025, 6, 2, 8, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def records(spark):
    """Two hours of records; one sensor sends half of them, some are malformed, and some come twice."""
    rng = random.Random(11)
    rows = []
    for seq in range(3000):
        at = BASE + dt.timedelta(microseconds=rng.randrange(0, 7200 * 10**6, 250_000))
        ident = "s0" if rng.random() < 0.5 else rng.choice(["s1", "S1", "", " s1", "s2"])
        temp = rng.choice(["99", "100", "101", "130", "130", "130", "x"])
        row = (seq, rng.randrange(3), at, ident, f"{ident},{temp},ok".encode())
        rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return spark.createDataFrame(rows, rec.ENVELOPE_SCHEMA).repartition(5)


def plain(df):
    return [r.asDict() for r in df.collect()]


def by_sensor(rows):
    out = defaultdict(list)
    for r in brute.readings(rows):
        if r["valid"]:
            out[r["id"]].append(r)
    for own in out.values():
        own.sort(key=lambda r: (r["arrival_ts"], r["shard_id"], r["seq"]))
    return out


def plain_streaks(rows):
    out = []
    for ident, own in by_sensor(rows).items():
        run = []
        for r in [*own, None]:
            if r is not None and r["currentTemp"] > 100:
                run.append(r)
            elif run:
                out.append((run[0]["shard_id"], run[0]["seq"], ident, run[0]["arrival_ts"], run[-1]["arrival_ts"], len(run), max(x["currentTemp"] for x in run)))
                run = []
    return sorted(out)


@pytest.mark.parametrize("stretch", ["5 seconds", "10 minutes", "1 day"])
def test_streaks_join_up_across_stretches(records, stretch):
    got = histories.hot_streaks(sensors.valid_readings(records), stretch=stretch)
    assert sorted(tuple(r) for r in got.collect()) == plain_streaks(plain(records))


@pytest.mark.parametrize("gap, stretch", [("1 minute", "30 seconds"), ("30 seconds", "10 minutes")])
def test_silences(records, gap, stretch):
    rows = plain(records)
    latest, least = max(r["arrival_ts"] for r in rows), dt.timedelta(microseconds=sensors.parse_duration_micros(gap))
    want = []
    for ident, own in by_sensor(rows).items():
        for r, after in zip(own, [*own[1:], None]):
            until = after["arrival_ts"] if after else None
            if (until or latest) - r["arrival_ts"] > least:
                want.append((r["shard_id"], r["seq"], ident, r["currentTemp"], r["arrival_ts"], until))
    got = histories.silences(sensors.valid_readings(records), latest, gap, stretch)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_read_lag(spark, records):
    rng = random.Random(4)
    at = lambda s: BASE + dt.timedelta(seconds=s)
    fetches = []
    for shard in range(2):  # nothing of the third shard was read
        for end in range(0, 7000, 2):
            shift = rng.choice([0, 0, 0, 1.5])
            fetches += [(shard, at(end + shift), at(end + rng.choice([2, 4, 60]))) for _ in range(rng.choice([0, 1, 1, 1, 2]))]
    want = defaultdict(lambda: [0, 0, None])
    for r in brute.distinct_records(plain(records)):
        arrival = r["arrival_ts"].replace(tzinfo=dt.timezone.utc)
        ends = sorted({b for s, e, b in fetches if s == r["shard_id"] and e - dt.timedelta(seconds=2) <= arrival < e})
        for i, end in enumerate(ends or [None]):
            row = want[r["shard_id"], end]
            row[min(i, 1)] += 1
            if end and not i:
                row[2] = max(row[2] or -(10**12), brute.epoch_micros(end) - brute.epoch_micros(r["arrival_ts"]))
    table = spark.createDataFrame(fetches, "shard_id int, slice_end timestamp, batch_end timestamp")
    got = rec.read_lag(rec.records_by_batch(records, table))
    assert {(r.shard_id, r.batch_end and r.batch_end.replace(tzinfo=dt.timezone.utc)): [r.records, r.reread, r.max_lag_us] for r in got.collect()} == dict(want)


def test_history_jobs_on_tables(spark, data_root):
    odd = str(data_root / "odd")
    rows = [r.asDict() for r in sensor_jobs.records(spark, odd).collect()]
    assert sorted(tuple(r) for r in sensor_jobs.hot_sensor_streaks(spark, odd).collect()) == plain_streaks(rows)
    lag = sensor_jobs.monitor_read_lag(spark, odd)
    assert lag.agg({"records": "sum"}).first()[0] == sensor_jobs.sensor_records_dedup(spark, odd).count()
    assert not sensor_jobs.sensor_silences(spark, odd, "1 minute").isEmpty()
