"""Trip loading, typing, splitting, scoring and the pickup reports."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F

import brute
from emberline.operators import clustering, reports, trips
from emberline.plans import trip_jobs
from emberline.sources.centers import Center
from emberline.sources.pickups import csv_rows, read_csv_folder

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, text string"

# Pickup exports made up for the test.
A_CSV = [
    "2014-08-01 08:15:00,40.7500,-73.9900,B01",
    "2014-08-01 08:45:00,40.7600,-73.9800,B01",
    "2014-08-01 17:05:00,40.6400,-73.7800,B02",
]
B_CSV = [
    "2014-09-01 08:30:00,40.7550,-73.9850,B02",
    "2014-09-02 23:59:59,40.6500,-73.7900,B01",
    "2014-08-02 00:00:00,40.4999,-73.4999,B03",
]
C_TXT = ["2014-09-01 08:30:00,40.7550,-73.9850,B02"]
GOLDEN_CENTERS = [Center(0, 40.755, -73.985), Center(1, 40.645, -73.785)]


def golden_lines(spark):
    rows, lid = [], 0
    for name, lines in (("a.csv", A_CSV), ("b.csv", B_CSV), ("c.txt", C_TXT)):
        for no, text in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, name, no, text))
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.fixture()
def golden_scored(spark):
    typed = trips.typed_trips(golden_lines(spark))
    return clustering.assign(trips.with_coordinates(typed), GOLDEN_CENTERS)


def test_glob_skips_other_files(spark):
    assert csv_rows(golden_lines(spark)).count() == 6


def test_golden_reports(spark, golden_scored):
    a1 = reports.calendar_sorted(reports.by_calendar_cluster(golden_scored)).orderBy("position").collect()
    assert [(r.month, r.day, r.hour, r.prediction, r["count"]) for r in a1] == [
        (8, 1, 8, 0, 2), (9, 1, 8, 0, 1), (8, 1, 17, 1, 1), (8, 2, 0, 1, 1), (9, 2, 23, 1, 1)
    ]
    a2 = reports.hour_ranked(reports.by_hour_cluster(golden_scored)).orderBy("position").collect()
    assert [(r.hour, r.prediction, r["count"]) for r in a2] == [(8, 0, 3), (0, 1, 1), (17, 1, 1), (23, 1, 1)]
    a3 = sorted((r.prediction, r["count"]) for r in reports.by_cluster(golden_scored).collect())
    a4 = sorted((r.prediction, r["count"]) for r in reports.by_cluster_sql(spark, golden_scored).collect())
    assert a3 == a4 == [(0, 3), (1, 3)]
    a5 = sorted((r.hr, r.ct) for r in reports.by_hour_sql(spark, golden_scored).collect())
    assert a5 == [(0, 1), (8, 3), (17, 1), (23, 1)]


def test_golden_legacy_precision(spark):
    legacy = trips.legacy_trips(golden_lines(spark)).collect()
    coords = sorted((int(r.lat), int(r.lon)) for r in legacy)
    assert coords == [(40, -73)] + [(41, -74)] * 5
    assert {r.dt for r in legacy} == {dt.date(2014, 8, 1), dt.date(2014, 9, 1), dt.date(2014, 9, 2), dt.date(2014, 8, 2)}


def test_dirty_lines(spark):
    # lines made up for the test, deliberately malformed
    rows = [
        (1, "d.csv", 1, "Date/Time,Lat,Lon,Base"),
        (2, "d.csv", 2, "8/1/2014 0:03:00,40.7000,-74.0000,B01"),
        (3, "d.csv", 3, "2014-08-01 09:00:00,,-73.9000,B01"),
        (4, "d.csv", 4, "2014-08-01 09:00:00,40.7000"),
        (5, "d.csv", 5, ""),
        (6, "d.csv", 6, '2014-02-30 09:00:00,"40,7", 40.5 ,"B""7, x"'),
        (7, "d.csv", 7, "2014-08-01 24:00:00,NaN,+40.5,"),
        (8, "_hidden.csv", 1, "2014-08-01 09:00:00,1,1,B"),
        (9, "E.CSV", 1, "2014-08-01 09:00:00,1,1,B"),
    ]
    typed = {r.line_id: r for r in trips.typed_trips(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert set(typed) == {1, 2, 3, 4, 6, 7}
    assert (typed[1].dt, typed[1].lat, typed[1].lon, typed[1].base) == (None, None, None, "Base")
    assert typed[2].dt is not None and typed[2].dt.hour == 0 and typed[2].dt.minute == 3
    assert typed[3].lat is None and typed[3].lon == -73.9
    assert (typed[4].lon, typed[4].base) == (None, None)
    assert (typed[6].dt, typed[6].lat, typed[6].lon, typed[6].base) == (None, None, 40.5, 'B"7, x')
    assert (typed[7].dt, typed[7].lat, typed[7].lon, typed[7].base) == (None, None, 40.5, None)
    quarantine = {r.line_id: (r.bad_dt, r.bad_lat, r.bad_lon) for r in trips.line_quarantine(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert quarantine == {1: (True, True, True), 3: (False, True, False), 4: (False, False, True), 6: (True, True, False), 7: (True, True, False)}


# ---- brute force over the odd tables -------------------------------------------------

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})")
US = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})")
NUM = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def _time(field):
    if field is None:
        return None
    m = ISO.fullmatch(field)
    if m:
        y, mo, d, h, mi, s = map(int, m.groups())
    else:
        m = US.fullmatch(field)
        if not m:
            return None
        mo, d, y, h, mi, s = map(int, m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _coord(field):
    if field is None:
        return None
    t = field.strip(" ")
    return float(t) if NUM.fullmatch(t) else None


def brute_typed(lines):
    out = {}
    for r in lines:
        name = r["file_name"]
        if not name.endswith(".csv") or name[:1] in ("_", ".") or r["text"] == "":
            continue
        fields = next(csv.reader([r["text"]]))
        fields = [(f if f != "" else None) for f in fields[:4]] + [None] * (4 - min(4, len(fields)))
        out[r["line_id"]] = (_time(fields[0]), _coord(fields[1]), _coord(fields[2]), fields[3])
    return out


def _lines(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/pickup_lines.parquet").collect()]


@pytest.fixture(scope="module")
def odd(data_root):
    return str(data_root / "odd")


def test_typed_trips_match_brute_force(spark, odd):
    want = brute_typed(_lines(spark, odd))
    got = {r.line_id: r for r in trip_jobs.trips_typed(spark, odd).collect()}
    assert set(got) == set(want)
    for lid, (t, lat, lon, base) in want.items():
        g = got[lid]
        gt = None if g.dt is None else brute.epoch_micros(g.dt)
        wt = None if t is None else brute.epoch_micros(t)
        assert (gt, g.lat, g.lon, g.base) == (wt, lat, lon, base), lid


def _is_train(line_id):
    return int(hashlib.md5(f"5043:{line_id}".encode()).hexdigest()[:8], 16) % 100 < 70


def test_hash_split_matches_md5(spark, odd):
    got = {r.line_id: r.is_train for r in trip_jobs.train_test_split(spark, odd).collect()}
    assert got == {lid: _is_train(lid) for lid in got}


def test_random_split_is_a_partition(spark, odd):
    got = trip_jobs.train_test_random_split(spark, odd)
    n = trip_jobs.trips_typed(spark, odd).count()
    assert got.count() == n and got.select("line_id").distinct().count() == n
    train = got.where("is_train").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)


def test_assignment_and_reports_match_brute_force(spark, odd):
    centers = trip_jobs.current_centers(spark, odd)
    want = {}
    for lid, (t, lat, lon, base) in brute_typed(_lines(spark, odd)).items():
        if _is_train(lid) or lat is None or lon is None:
            continue
        best = min(centers, key=lambda c: ((lat - c.lat) * (lat - c.lat) + (lon - c.lon) * (lon - c.lon), c.cluster))
        want[lid] = (t, best.cluster)
    got = {r.line_id: r.prediction for r in trip_jobs.kmeans_assign(spark, odd).collect()}
    assert got == {lid: p for lid, (_, p) in want.items()}
    hours = {}
    for t, p in want.values():
        h = None if t is None else t.hour
        hours[(h, p)] = hours.get((h, p), 0) + 1
    got_hours = {(r.hour, r.prediction): r["count"] for r in trip_jobs.pickups_by_hour_cluster(spark, odd).collect()}
    assert got_hours == hours
    busiest = {}
    for (h, p), n in hours.items():
        if h not in busiest or (n, -p) > (busiest[h][1], -busiest[h][0]):
            busiest[h] = (p, n)
    got_busy = {r.hour: (r.prediction, r["count"]) for r in trip_jobs.busiest_cluster_by_hour(spark, odd).collect()}
    assert got_busy == busiest
    saved = {r.line_id: r.prediction for r in trip_jobs.kmeans_save_load(spark, odd).collect()}
    assert saved == got


def test_lloyd_matches_plain_python(spark, odd):
    start = trip_jobs.current_centers(spark, odd)
    pts = [
        (lat, lon)
        for lid, (_, lat, lon, _) in brute_typed(_lines(spark, odd)).items()
        if _is_train(lid) and lat is not None and lon is not None
    ]
    centers = [(c.cluster, c.lat, c.lon) for c in start]
    sizes = {}
    for _ in range(3):
        groups = {}
        for lat, lon in pts:
            best = min(centers, key=lambda c: ((lat - c[1]) * (lat - c[1]) + (lon - c[2]) * (lon - c[2]), c[0]))
            groups.setdefault(best[0], []).append((lat, lon))
        sizes = {k: len(v) for k, v in groups.items()}
        centers = [
            (c, sum(p[0] for p in groups[c]) / len(groups[c]), sum(p[1] for p in groups[c]) / len(groups[c]))
            if c in groups else (c, la, lo)
            for c, la, lo in centers
        ]
    got = {r.cluster: r for r in trip_jobs.kmeans_fit_from_centers(spark, odd).collect()}
    for c, la, lo in centers:
        assert got[c].lat == pytest.approx(la, abs=1e-9) and got[c].lon == pytest.approx(lo, abs=1e-9)
        assert got[c].size == sizes.get(c, 0)




def test_kmeans_fit_laws(spark, odd):
    train = trip_jobs.training(trip_jobs.typed(spark, odd))
    fitted = trip_jobs.kmeans_fit(spark, odd).collect()
    assert 1 <= len(fitted) <= 10 and len({r.prediction for r in fitted}) == len(fitted)
    box = train.agg(F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    for r in fitted:
        assert box[0] <= r.lat <= box[1] and box[2] <= r.lon <= box[3]
    mine = clustering.clustering_cost(train, [Center(r.prediction, r.lat, r.lon) for r in fitted])
    theirs = clustering.clustering_cost(train, trip_jobs.current_centers(spark, odd))
    assert mine <= 1.5 * theirs
    again = sorted((r.prediction, r.lat, r.lon) for r in trip_jobs.kmeans_fit(spark, odd).collect())
    assert again == sorted((r.prediction, r.lat, r.lon) for r in fitted)


def test_json_export_round_trip(spark, odd):
    scored = trip_jobs.kmeans_assign(spark, odd).select("dt", "base", "prediction")
    back = trip_jobs.trip_scores_json_export(spark, odd)
    assert back.count() == scored.count()
    assert back.exceptAll(scored).count() == 0 and scored.exceptAll(back).count() == 0


def test_csv_load_twice_keeps_one_copy(spark, odd, scratch):
    typed = trip_jobs.typed(spark, odd)
    path = str(scratch / "trips")
    trip_jobs.load_trips_table(typed, path)
    trip_jobs.load_trips_table(typed, path)
    back = spark.read.parquet(path).select(*trips.TRIP_COLUMNS)
    assert back.count() == typed.count() and back.exceptAll(typed).count() == 0


def test_folder_reader_agrees_with_line_table(spark, scratch):
    folder = scratch / "exports"
    folder.mkdir()
    for name, lines in (("a.csv", A_CSV), ("b.csv", B_CSV), ("c.txt", C_TXT), ("_tmp.csv", A_CSV)):
        (folder / name).write_text("\n".join(lines) + "\n")
    from_files = read_csv_folder(spark, str(folder)).drop("file_name")
    from_lines = csv_rows(golden_lines(spark)).select("_c0", "_c1", "_c2", "_c3")
    assert from_files.exceptAll(from_lines).count() == 0 and from_lines.exceptAll(from_files).count() == 0


def test_scoring_with_thousands_of_centres(spark):
    from emberline.sources.centers import Center

    centers = [Center(i, i % 50 + 0.5, i // 50 + 0.25) for i in range(2000)]
    points = spark.createDataFrame([(3.4, 7.3), (49.9, 39.0), (0.0, 0.0)], "lat double, lon double")
    got = [r.prediction for r in clustering.assign(points, centers).collect()]
    want = [min(centers, key=lambda c: ((c.lat - a) ** 2 + (c.lon - b) ** 2, c.cluster)).cluster for a, b in [(3.4, 7.3), (49.9, 39.0), (0.0, 0.0)]]
    assert got == want


def test_legacy_coordinate_of_very_many_digits_is_null(spark):
    from emberline.functions.tripfields import coordinate_legacy

    rows = spark.createDataFrame([("9" * 40,), ("0" * 40 + "52.5",), ("-13.4",)], "text string")
    assert [r[0] if r[0] is None else int(r[0]) for r in rows.select(coordinate_legacy(F.col("text"))).collect()] == [None, 53, -13]


def test_clustering_run_writes_its_reports(spark, odd):
    run = trip_jobs.run_trip_clustering(spark, trip_jobs.typed(spark, odd))
    n = run.scored.count()
    for report in (run.by_calendar_cluster, run.by_hour_cluster, run.by_cluster, run.by_cluster_sql):
        assert report.agg({"count": "sum"}).first()[0] == n


def test_pickups_by_base_add_up_to_clusters(spark, odd):
    by_base = trip_jobs.pickups_by_base_cluster(spark, odd).groupBy("prediction").agg(F.sum("count").alias("count"))
    assert sorted(map(tuple, by_base.collect())) == sorted(map(tuple, trip_jobs.pickups_by_cluster(spark, odd).collect()))
