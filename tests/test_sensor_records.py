"""Payload parsing, quarantine, dedup and the per-record sensor jobs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import brute
from emberline.functions.payload import with_parsed_payload
from emberline.operators import sensors
from emberline.plans import sensor_jobs
from emberline.sources import records as rec
from emberline.sources.records import ENVELOPE_SCHEMA

BASE = dt.datetime(2025, 6, 2, 8, 0, tzinfo=dt.timezone.utc)

# Payloads made up for the test, some deliberately corrupted (bad bytes, wrong
# field counts): payload, then (id, temp, status) or the rejection reason.
PAYLOADS = [
    (b"s1,101,ok", ("s1", 101, "ok")),
    (b"s2,100,ok", ("s2", 100, "ok")),
    (b"s3,-5,cold", ("s3", -5, "cold")),
    (b"s4,+120,ok", ("s4", 120, "ok")),
    (b"s12,007,ok", ("s12", 7, "ok")),
    (b"s5,130,ok,,", ("s5", 130, "ok")),
    (b",140,ok", ("", 140, "ok")),
    (b"s13,150,ok\n", ("s13", 150, "ok\n")),
    ("s14,١٢٣,ok".encode(), ("s14", 123, "ok")),
    (b"s15\xff\xfe,111,OK ", ("s15��", 111, "OK ")),
    (b"s16,-2147483648,ok", ("s16", -(2**31), "ok")),
    (b"s6,150,", "field_count"),
    (b"s7,150", "field_count"),
    (b"s8,150,ok,x", "field_count"),
    (b"s9, 150,ok", "temperature"),
    (b"s10,101.5,ok", "temperature"),
    (b"s11,2147483648,ok", "temperature"),
    (b"s17,+-1,ok", "temperature"),
    (b"s18,,ok", "temperature"),
    (b"", "field_count"),
    (b",,,", "field_count"),
    (b'{"id":"s","temp":120}', "field_count"),
]


def _records(spark, payloads, copies=1):
    rows = []
    for i, (data, _) in enumerate(payloads):
        for _ in range(copies):
            rows.append((i, i % 3, BASE + dt.timedelta(milliseconds=300 * i), f"k{i}", bytearray(data)))
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_payload_rules(spark):
    got = {r.seq: r for r in with_parsed_payload(_records(spark, PAYLOADS)).collect()}
    for i, (data, want) in enumerate(PAYLOADS):
        r = got[i]
        if isinstance(want, tuple):
            assert (r.id, r.currentTemp, r.status, r.valid, r.reason) == (*want, True, None), data
        else:
            assert (r.id, r.currentTemp, r.status, r.valid, r.reason) == (None, None, None, False, want), data


def test_payload_rules_agree_with_brute_force(spark):
    for data, want in PAYLOADS:
        ident, temp, status, reason = brute.parse_payload(data)
        if isinstance(want, tuple):
            assert (ident, temp, status) == want
        else:
            assert reason == want


def _table_rows(spark, folder):
    rows = [r.asDict() for r in spark.read.parquet(f"{folder}/sensor_records.parquet").collect()]
    for r in rows:
        r["data"] = bytes(r["data"]) if r["data"] is not None else None
    return rows


@pytest.fixture(scope="module")
def odd_folder(data_root):
    return str(data_root / "odd")


def test_sensor_parse_matches_brute_force(spark, odd_folder):
    got = {(r.shard_id, r.seq): r for r in sensor_jobs.sensor_parse(spark, odd_folder).collect()}
    want = brute.readings(_table_rows(spark, odd_folder))
    assert len(got) == len(want)
    for w in want:
        g = got[(w["shard_id"], w["seq"])]
        assert (g.id, g.currentTemp, g.status, g.valid) == (w["id"], w["currentTemp"], w["status"], w["valid"])


def test_quarantine_matches_brute_force(spark, odd_folder):
    got = sensor_jobs.malformed_payload_quarantine(spark, odd_folder).collect()
    want = {(w["shard_id"], w["seq"]): w for w in brute.readings(_table_rows(spark, odd_folder)) if not w["valid"]}
    assert {(r.shard_id, r.seq) for r in got} == set(want)
    for r in got:
        w = want[(r.shard_id, r.seq)]
        assert bytes(r.data) == w["data"] and r.reason == w["reason"]


def test_dedup_keeps_one_row_per_record(spark, odd_folder):
    rows = _table_rows(spark, odd_folder)
    got = sensor_jobs.sensor_records_dedup(spark, odd_folder)
    assert got.count() == len({(r["shard_id"], r["seq"]) for r in rows})
    assert got.groupBy("shard_id", "seq").count().where("count > 1").count() == 0


def test_shard_union_keeps_every_copy(spark, odd_folder):
    got = sensor_jobs.shard_union(spark, odd_folder)
    src = spark.read.parquet(f"{odd_folder}/sensor_records.parquet")
    assert got.count() == src.count()
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_strict_parse_fails_naming_the_record(spark):
    bad = _records(spark, PAYLOADS)
    with pytest.raises(PySparkException) as err:
        sensors.parse_records_strict(bad).collect()
    assert "shard_id=" in str(err.value) and "seq=" in str(err.value)
    good = _records(spark, [p for p in PAYLOADS if isinstance(p[1], tuple)], copies=2)
    assert sensors.parse_records_strict(good).count() == sum(isinstance(p[1], tuple) for p in PAYLOADS)


def test_hot_jobs_match_brute_force(spark, odd_folder):
    rows = _table_rows(spark, odd_folder)
    hot = brute.hot(rows)
    got = sensor_jobs.hot_sensor_filter(spark, odd_folder).collect()
    assert sorted((r.shard_id, r.seq) for r in got) == sorted((h["shard_id"], h["seq"]) for h in hot)
    alerts = {(r.shard_id, r.seq): r.alert for r in sensor_jobs.hot_sensor_alerts(spark, odd_folder).collect()}
    for h in hot:
        assert alerts[(h["shard_id"], h["seq"])] == f"Sensor id {h['id']} has temp of {h['currentTemp']}"
    top = sensor_jobs.hottest_readings(spark, odd_folder).collect()
    want = sorted(hot, key=brute.order_key)[:5]
    assert [(r.rank, r.shard_id, r.seq) for r in top] == [
        (i + 1, h["shard_id"], h["seq"]) for i, h in enumerate(want)
    ]


def test_micro_batches_match_brute_force(spark, odd_folder):
    rows = brute.readings(_table_rows(spark, odd_folder))
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        end = (brute.epoch_micros(r["arrival_ts"]) // 2_000_000 + 1) * 2_000_000
        want[end][0] += 1
        want[end][1] += r["valid"]
        want[end][2] += bool(r["valid"] and r["currentTemp"] > 100)
    got = {
        brute.epoch_micros(r.batch_end): [r.records, r.valid_readings, r.hot_readings]
        for r in sensor_jobs.sensor_micro_batches(spark, odd_folder).collect()
    }
    assert got == dict(want)


def test_first_hot_per_batch_matches_brute_force(spark, odd_folder):
    hot = brute.hot(_table_rows(spark, odd_folder))
    want = {}
    for h in hot:
        end = (brute.epoch_micros(h["arrival_ts"]) // 2_000_000 + 1) * 2_000_000
        key = (brute.epoch_micros(h["arrival_ts"]), h["shard_id"], h["seq"])
        if end not in want or key < want[end]:
            want[end] = key
    got = {
        brute.epoch_micros(r.batch_end): (brute.epoch_micros(r.arrival_ts), r.shard_id, r.seq)
        for r in sensor_jobs.hot_batch_first_reading(spark, odd_folder).collect()
    }
    assert got == want


def test_recent_readings_window(spark, odd_folder):
    rows = brute.readings(_table_rows(spark, odd_folder))
    raw = _table_rows(spark, odd_folder)
    as_of = max(brute.epoch_micros(r["arrival_ts"]) for r in raw)
    want = {
        (r["shard_id"], r["seq"])
        for r in rows
        if r["valid"] and as_of - 60_000_000 < brute.epoch_micros(r["arrival_ts"]) <= as_of
    }
    got = sensor_jobs.recent_readings(spark, odd_folder).collect()
    assert {(r.shard_id, r.seq) for r in got} == want and len(got) == len(want)


def test_resume_from_leases(spark, odd_folder, data_root):
    rows = _table_rows(spark, odd_folder)
    leases = spark.read.parquet(f"{odd_folder}/shard_leases.parquet").where("app_name = 'sensor-monitor'").collect()
    start = {}
    for lease in leases:
        if lease.checkpoint.isdigit():
            start[lease.shard_id] = int(lease.checkpoint)
        elif lease.checkpoint == "TRIM_HORIZON":
            start[lease.shard_id] = -1
    want = {
        (r["shard_id"], r["seq"]) for r in rows if r["shard_id"] in start and r["seq"] > start[r["shard_id"]]
    }
    got = sensor_jobs.stream_resume_from_lease(spark, odd_folder).collect()
    assert {(r.shard_id, r.seq) for r in got} == want and len(got) == len(want)


def test_lease_rules_on_made_up_leases(spark):
    recs = _records(spark, PAYLOADS)
    # made-up leases for the test: one per start position
    leases = spark.createDataFrame(
        [
            ("app/shardId-000000000000", "app", 0, "5", None, None, 1),
            ("app/shardId-000000000001", "app", 1, "TRIM_HORIZON", None, None, 1),
            ("app/shardId-000000000002", "app", 2, "LATEST", None, None, 1),
            ("other/shardId-000000000002", "other", 2, "TRIM_HORIZON", None, None, 1),
        ],
        "lease_key string, app_name string, shard_id int, checkpoint string, checkpoint_ts timestamp, lease_owner string, lease_counter bigint",
    )
    got = sorted((r.shard_id, r.seq) for r in rec.records_to_resume(recs, leases, "app").collect())
    want = sorted((i % 3, i) for i in range(len(PAYLOADS)) if (i % 3 == 0 and i > 5) or i % 3 == 1)
    assert got == want
    moved = {r.shard_id: r.checkpoint for r in rec.advanced_leases(
        rec.records_to_resume(recs, leases, "app"), leases, "app").collect()}
    assert moved[0] == str(max(i for i in range(len(PAYLOADS)) if i % 3 == 0))
    assert moved[2] == "LATEST"


def test_hot_sliding_window_rows(spark, odd_folder):
    hot = brute.hot(_table_rows(spark, odd_folder))
    got = sensor_jobs.hot_sliding_window(spark, odd_folder)
    assert got.count() == 10 * len(hot)
    assert got.where(F.col("arrival_ts") >= F.col("window_end")).count() == 0
