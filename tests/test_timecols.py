"""Window and calendar arithmetic at its edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_end, parse_duration_micros, utc_day, utc_hour, utc_month


@pytest.mark.parametrize(
    "text, micros",
    [("2 seconds", 2_000_000), ("20 s", 20_000_000), ("1 minute", 60_000_000), ("5 minutes", 300_000_000),
     ("0 seconds", 0), ("250 ms", 250_000), (3, 3_000_000)],
)
def test_durations(text, micros):
    assert parse_duration_micros(text) == micros


def test_bucket_end_edges(spark):
    us = [0, 1, 1_999_999, 2_000_000, -1, -2_000_000, -2_000_001, 1748851201999999, 1748851202000000]
    df = spark.createDataFrame([(u,) for u in us], "us bigint").select(
        "us", F.unix_micros(bucket_end(F.timestamp_micros("us"), 2_000_000)).alias("end")
    )
    got = {r.us: r.end for r in df.collect()}
    assert got == {u: (u // 2_000_000 + 1) * 2_000_000 for u in us}


def test_calendar_fields_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1738375140000000,)], "us bigint").select(F.timestamp_micros("us").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(utc_month("t").alias("m"), utc_day("t").alias("d"), utc_hour("t").alias("h")).first()
            assert (r.m, r.d, r.h) == (2, 1, 1)  # 2025-02-01 01:59 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
