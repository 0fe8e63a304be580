"""Models over pickup files: saving and reloading, choosing k, very many centres, repeated files."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from emberline.operators import clustering, demand, proximity
from emberline.plans import trip_jobs
from emberline.sources.centers import Center
from emberline.sources.pickups import repeated_files


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return str(data_root / "odd")


def distance(r, c) -> float:
    return (r.lat - c.lat) ** 2 + (r.lon - c.lon) ** 2


def test_folder_scored_with_a_reloaded_model(spark, odd, tmp_path):
    files = defaultdict(list)
    for r in sorted(trip_jobs.lines(spark, odd).collect(), key=lambda r: (r.line_no, r.line_id)):
        files[r.file_name].append(r.text)
    exports = tmp_path / "exports"
    exports.mkdir()
    for name, texts in files.items():
        (exports / name).write_text("".join(t + "\n" for t in texts), encoding="utf-8")
    model = str(tmp_path / "model")
    for _ in range(2):  # the second fit replaces the model
        fitted = trip_jobs.fit_folder(spark, str(exports), model)
    got = trip_jobs.score_folder(spark, str(exports), model).collect()
    fields = ["file_name", "dt", "lat", "lon", "base"]
    want = trip_jobs.trips.with_coordinates(trip_jobs.typed(spark, odd)).select(*fields).collect()
    assert Counter(tuple(r[f] for f in fields) for r in got) == Counter(map(tuple, want))
    for r in got:
        own = fitted.centers[r.prediction]
        assert (own.lat, own.lon) == (r.center_lat, r.center_lon)
        assert distance(r, own) == min(distance(r, c) for c in fitted.centers)
    current = trip_jobs.current_centers(spark, odd)
    assert sum(distance(r, fitted.centers[r.prediction]) for r in got) <= 1.5 * sum(min(distance(r, c) for c in current) for r in got)


def test_every_k_is_measured_on_the_same_held_out_trips(spark, odd):
    ks = (2, 5, 12)
    rows = trip_jobs.kmeans_choose_k(spark, odd, ks).collect()
    held = trip_jobs.held_out(trip_jobs.typed(spark, odd)).collect()
    for k in ks:
        centers = sorted((r for r in rows if r.k == k), key=lambda r: r.prediction)
        assert 1 <= len(centers) <= k
        size, cost = Counter(), Counter()
        for r in held:
            d, best = min((distance(r, c), c.prediction) for c in centers)
            size[best] += 1
            cost[best] += d
        assert [(c.size, c.sq_distance) for c in centers] == [(size[c.prediction], pytest.approx(cost[c.prediction])) for c in centers]


def test_no_trips_no_models(spark, odd, tmp_path):
    trip_jobs.lines(spark, odd).where("false").write.parquet(str(tmp_path / "pickup_lines.parquet"))
    assert trip_jobs.kmeans_choose_k(spark, str(tmp_path)).isEmpty()


def test_grid_finds_the_same_centres(spark):
    rng = np.random.default_rng(2)
    at = np.round(rng.normal((40.7, -74), 0.2, (10_000, 2)), 3)  # rounded, so that some coincide
    centers = [Center(i, float(a), float(b)) for i, (a, b) in enumerate(at)]
    points = np.r_[np.round(rng.normal((40.7, -74), 0.3, (1500, 2)), 4), at[:300], [[0.0, 0.0], [-74.0, 40.7]]]
    d = (points[:, None, 0] - at[:, 0]) ** 2 + (points[:, None, 1] - at[:, 1]) ** 2
    trips = spark.createDataFrame([(float(a), float(b), i) for i, (a, b) in enumerate(points)], "lat double, lon double, i int")
    got = clustering.assign_by_grid(trips, centers).orderBy("i").collect()
    assert [r.prediction for r in got] == d.argmin(1).tolist()
    few = clustering.assign_by_grid(trips, centers[:1])
    assert {r.prediction for r in few.collect()} == {0}


def test_update_effect_adds_up_to_clusters(spark, odd):
    effect = trip_jobs.model_update_effect(spark, odd).collect()
    new = Counter()
    for r in effect:
        assert 0 <= r.closer <= r["count"]
        new[r.new_cluster] += r["count"]
    assert new == {r.prediction: r["count"] for r in trip_jobs.pickups_by_cluster(spark, odd).collect()}
    assert trip_jobs.model_update_effect(spark, odd, "pickup-zones-coarse").isEmpty()


def test_repeated_files(spark, odd):
    # made-up files; b holds a's lines in another row order, c lacks a line, d has one twice
    texts = {"a.csv": ["x", "", "y", "y"], "b.csv": ["x", "", "y", "y"], "c.csv": ["x", "", "y"], "_e.csv": ["x", "", "y", "y"], "f.csv": ["y", "", "x", "y"]}
    rows = [(name, i, t) for name, lines in texts.items() for i, t in enumerate(lines)] + [("d.csv", i, t) for i, t in [(0, "x"), (1, ""), (2, "y"), (2, "y")]]
    random.Random(1).shuffle(rows)
    made_up = spark.createDataFrame(rows, "file_name string, line_no int, text string").repartition(3)
    for table in (made_up, trip_jobs.lines(spark, odd)):
        content = defaultdict(list)
        for r in table.collect():
            if r.file_name.endswith(".csv") and r.file_name[0] not in "._":
                content[r.file_name].append((r.line_no, r.text))
        same = defaultdict(list)
        for name, own in content.items():
            same[tuple(sorted(own))].append(name)
        want = {(n, min(names), len(names), len(own)) for own, names in same.items() if len(names) > 1 for n in names}
        assert {tuple(r) for r in repeated_files(table).collect()} == want


def test_forecast_learns_only_from_the_past(spark, sf_small):
    start = datetime(2025, 6, 1, tzinfo=timezone.utc)
    rows = trip_jobs.zone_demand_forecast(spark, sf_small).selectExpr("unix_seconds(hour_start) s", "cluster", "forecast", "pickups").collect()
    centers = trip_jobs.current_centers(spark, sf_small)
    known = trip_jobs.trips.with_coordinates(trip_jobs.typed(spark, sf_small)).where("dt is not null")
    count, first = Counter(), int(start.timestamp())
    for r in clustering.assign(known, centers).selectExpr("floor(unix_seconds(dt) / 3600) * 3600 s", "prediction").collect():
        count[r.s, r.prediction] += 1
    assert sorted((r.s, r.cluster) for r in rows) == [(first + 3600 * h, c.cluster) for h in range(720) for c in centers]
    error = plain = 0.0
    for r in rows:
        assert r.pickups == count[r.s, r.cluster]
        past = [first + (r.s - first) % 86400 - 86400 * d for d in range(1, 152)]
        mean = sum(count[s, r.cluster] for s in past) / 151
        week = [count[s, r.cluster] for s in past if (r.s - s) % (7 * 86400) == 0]
        assert r.forecast == pytest.approx((sum(week) + demand.SHARED_DAYS * mean) / (len(week) + demand.SHARED_DAYS))
        error += (r.forecast - r.pickups) ** 2
        plain += (mean - r.pickups) ** 2
    assert error <= 1.1 * plain


def test_forecast_follows_weekdays(spark):
    start = datetime(2025, 6, 1)
    # made-up pickups: zone 1 has four every Monday at nine, zone 2 none
    mondays = [start - timedelta(days=6 + 7 * w, hours=-9) for w in range(21)]
    rows = spark.createDataFrame([(d.replace(tzinfo=timezone.utc), 1) for d in mondays for _ in range(4)], "dt timestamp, prediction int")
    clusters = spark.createDataFrame([(1,), (2,)], "cluster int")
    got = demand.forecast_pickups(rows, clusters, start, days=7).selectExpr("cluster", "unix_seconds(hour_start) s", "forecast", "pickups").collect()
    best = max(got, key=lambda r: r.forecast)
    assert (best.cluster, best.s) == (1, int(datetime(2025, 6, 2, 9, tzinfo=timezone.utc).timestamp())) and best.forecast > 2
    assert len(got) == 2 * 168 and not any(r.forecast for r in got if r.cluster == 2)
    assert demand.forecast_pickups(rows.where("false"), clusters, start).where("forecast != 0 or pickups != 0").isEmpty()


@pytest.mark.parametrize("tile_points", [100_000, 40])
def test_distance_to_training_is_exact(spark, odd, monkeypatch, tile_points):
    monkeypatch.setattr(proximity, "TILE_POINTS", tile_points)
    rows = trip_jobs.typed(spark, odd)
    train = np.array([(r.lat, r.lon) for r in trip_jobs.training(rows).collect()])
    held = Counter((r.line_id, r.lat, r.lon) for r in trip_jobs.held_out(rows).collect())
    got = trip_jobs.trip_distance_to_training(spark, odd).collect()
    assert Counter((r.line_id, r.lat, r.lon) for r in got) == held
    for r in got:
        assert r.distance == pytest.approx(np.sqrt(((train - (r.lat, r.lon)) ** 2).sum(1)).min(), rel=1e-12, abs=0)


def test_nearest_among_clusters_copies_and_far_points():
    rng = np.random.default_rng(5)
    points = np.r_[np.round(rng.normal((40.7, -74), 0.05, (3000, 2)), 3), np.zeros((500, 2)), [[-74.0, 40.7], [1e6, 1e6]]]
    asked = np.r_[np.round(rng.normal((40.7, -74), 0.1, (400, 2)), 4), points[:50], [[0.0, 0.0], [-73.0, 41.0], [-1e7, 5.0]]]
    want = ((asked[:, None] - points) ** 2).sum(2).min(1)
    assert proximity.nearest_distances(asked, points, np.full(len(asked), np.inf)).tolist() == want.tolist()


def test_no_training_trips_no_distance(spark):
    rows = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    assert proximity.distance_to_nearest(rows, rows.where("false")).first().distance is None
    assert proximity.distance_to_nearest(rows.where("false"), rows).isEmpty()
