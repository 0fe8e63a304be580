"""Jobs against their DuckDB statements, on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from emberline.plans import duckdb_sql as sql
from emberline.plans import sensor_jobs, trip_jobs

PAIRS = {
    "sensor_records_dedup": (sensor_jobs.sensor_records_dedup, sql.DISTINCT_RECORDS_SQL),
    "shard_union": (sensor_jobs.shard_union, sql.ALL_SHARDS_SQL),
    "stream_resume_from_lease": (sensor_jobs.stream_resume_from_lease, sql.RECORDS_TO_RESUME_SQL),
    "saved_model_centers": (trip_jobs.saved_model_centers, sql.CURRENT_MODEL_CENTERS_SQL),
    "csv_glob_scan": (trip_jobs.csv_glob_scan, sql.CSV_ROWS_SQL),
    "trips_typed": (trip_jobs.trips_typed, sql.TYPED_TRIPS_SQL),
    "trip_line_quarantine": (trip_jobs.trip_line_quarantine, sql.TRIP_LINE_QUARANTINE_SQL),
    "train_test_split": (trip_jobs.train_test_split, sql.HASH_SPLIT_SQL),
    "trip_features": (trip_jobs.trip_features, sql.TRIP_FEATURES_SQL),
    "kmeans_assign": (trip_jobs.kmeans_assign, sql.SCORED_PICKUPS_SQL),
    "trips_calendar_parts": (trip_jobs.trips_calendar_parts, sql.CALENDAR_PARTS_SQL),
    "pickups_by_calendar_cluster": (trip_jobs.pickups_by_calendar_cluster, sql.PICKUPS_BY_CALENDAR_CLUSTER_SQL),
    "pickups_by_hour_cluster": (trip_jobs.pickups_by_hour_cluster, sql.PICKUPS_BY_HOUR_CLUSTER_SQL),
    "pickups_by_cluster": (trip_jobs.pickups_by_cluster, sql.PICKUPS_BY_CLUSTER_SQL),
    "pickups_by_cluster_sql": (trip_jobs.pickups_by_cluster_sql, sql.PICKUPS_BY_CLUSTER_SQL),
    "pickups_by_hour_sql": (trip_jobs.pickups_by_hour_sql, sql.PICKUPS_BY_HOUR_SQL),
    "calendar_report_sorted": (trip_jobs.calendar_report_sorted, sql.CALENDAR_REPORT_SORTED_SQL),
    "hour_report_ranked": (trip_jobs.hour_report_ranked, sql.HOUR_REPORT_RANKED_SQL),
    "busiest_cluster_by_hour": (trip_jobs.busiest_cluster_by_hour, sql.BUSIEST_CLUSTER_BY_HOUR_SQL),
    "busiest_cluster_by_calendar_hour": (trip_jobs.busiest_cluster_by_calendar_hour, sql.BUSIEST_CLUSTER_BY_CALENDAR_HOUR_SQL),
    "trips_preview": (trip_jobs.trips_preview, sql.TRIPS_PREVIEW_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def con(sf_mid):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in ("sensor_records", "pickup_lines", "saved_centers", "shard_leases"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, sf_mid, con, name):
    job, text = PAIRS[name]
    got = _rows(job(spark, sf_mid).collect())
    want = _rows(con.execute(text).fetchall())
    assert len(got) == len(want)
    assert got == want
