"""Batch jobs of the trip-clustering pipeline, reading ``pickup_lines`` and ``saved_centers``.

The pipeline: read the ``*.csv`` files of a pickup export folder, type the
fields, split trips 70/30 by a hash of the line id, fit or load k-means
centres, score the held-out trips and count pickups by cluster and time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import clustering, demand, proximity, reports, trips
from emberline.session import read_table, run_dir
from emberline.sinks import read_written, write_table
from emberline.sources import centers as saved
from emberline.sources.pickups import csv_rows, read_csv_folder, repeated_files

LINES = "pickup_lines"
CENTERS = "saved_centers"
SCORED_COLUMNS = trips.TRIP_COLUMNS + ["prediction"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def typed(spark: SparkSession, folder: str) -> DataFrame:
    return trips.typed_trips(lines(spark, folder))


def current_centers(spark: SparkSession, folder: str, model_name: str = saved.DEFAULT_MODEL):
    return saved.collect_centers(saved.model_centers(read_table(spark, folder, CENTERS), model_name))


def held_out(trip_rows: DataFrame) -> DataFrame:
    """Held-out trips (hash split) that have both coordinates."""
    split = trips.hash_split(trip_rows)
    return trips.with_coordinates(split.where(~F.col("is_train"))).drop("is_train")


def training(trip_rows: DataFrame) -> DataFrame:
    """Training trips (hash split) that have both coordinates."""
    split = trips.hash_split(trip_rows)
    return trips.with_coordinates(split.where(F.col("is_train"))).drop("is_train")


def scored(spark: SparkSession, folder: str, model_name: str = saved.DEFAULT_MODEL) -> DataFrame:
    """Held-out trips scored against the current saved model."""
    centers = current_centers(spark, folder, model_name)
    return clustering.assign(held_out(typed(spark, folder)), centers).select(*SCORED_COLUMNS)


# ---- loading and typing -------------------------------------------------------------


def csv_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the visible ``*.csv`` files as four positional text fields."""
    return csv_rows(lines(spark, folder)).drop("text")


def trips_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Trips typed at full precision."""
    return typed(spark, folder)


def trips_legacy_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips typed at legacy precision: dates and whole-degree coordinates."""
    return trips.legacy_trips(lines(spark, folder))


def trip_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with an unusable time or coordinate, written as their own table."""
    cols = ["line_id", "file_name", "line_no", "text", "bad_dt", "bad_lat", "bad_lon"]
    path = write_table(
        trips.line_quarantine(lines(spark, folder)), f"{run_dir(spark, 'trip-quarantine')}/lines"
    )
    return read_written(spark, path, cols)


def load_trips_table(trip_rows: DataFrame, path: str) -> str:
    """Write typed trips to ``path`` partitioned by pickup month, replacing any earlier load."""
    return write_table(
        trips.with_pickup_month(trip_rows), path, mode="overwrite", partition_by=["pickup_month"]
    )


def trip_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export folder into a typed trips table partitioned by month."""
    path = load_trips_table(typed(spark, folder), f"{run_dir(spark, 'trip-load')}/trips")
    return read_written(spark, path, trips.TRIP_COLUMNS)


def trips_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first n trips in file and line order."""
    return trips.preview(typed(spark, folder), n)


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """``[lat, lon]`` feature arrays of the trips with both coordinates."""
    return trips.array_features(typed(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, is_train`` from the reproducible hash split."""
    return trips.hash_split(typed(spark, folder)).select("line_id", "is_train")


def train_test_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, is_train`` from a seeded random 0.7/0.3 split."""
    return trips.random_split_flags(typed(spark, folder))


# ---- models -------------------------------------------------------------------------


def _centers_rows(spark: SparkSession, centers, name: str = "prediction") -> DataFrame:
    return clustering.centers_frame(spark, centers).withColumnRenamed("cluster", name)


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit k = 10, at most 3 iterations, on the training trips; one row per centre."""
    fitted = clustering.fit_kmeans(training(typed(spark, folder)))
    return _centers_rows(spark, fitted.centers)


def kmeans_fit_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The same fit on whole-degree coordinates (training rows by line id)."""
    legacy = trips.legacy_trips(lines(spark, folder))
    fitted = clustering.fit_kmeans(training(legacy))
    return _centers_rows(spark, fitted.centers)


def kmeans_fit_from_centers(
    spark: SparkSession, folder: str, model_name: str = saved.DEFAULT_MODEL, iterations: int = 3
) -> DataFrame:
    """Three Lloyd iterations from the saved model's centres, with final cluster sizes."""
    start = current_centers(spark, folder, model_name)
    train = training(typed(spark, folder)).select("lat", "lon").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        final, sizes = clustering.lloyd_iterations(train, start, iterations)
    finally:
        train.unpersist()
    rows = [(c.cluster, c.lat, c.lon, sizes.get(c.cluster, 0)) for c in final]
    return spark.createDataFrame(rows, "cluster int, lat double, lon double, size bigint")


def saved_model_centers(
    spark: SparkSession, folder: str, model_name: str = saved.DEFAULT_MODEL, model_version: int | None = None
) -> DataFrame:
    """Centres of a saved model (default: the current version of pickup-zones)."""
    return saved.model_centers(read_table(spark, folder, CENTERS), model_name, model_version)


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out trips with the nearest centre of the current saved model."""
    return scored(spark, folder)


def kmeans_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Save the current model (twice, overwriting), load it back and score with it."""
    model = clustering.CentroidModel.from_frame(saved_model_centers(spark, folder))
    path = f"{run_dir(spark, 'kmeans-model')}/model"
    model.save(spark, path)
    model.save(spark, path)
    reloaded = clustering.CentroidModel.load(spark, path)
    return reloaded.transform(held_out(typed(spark, folder))).select("line_id", "prediction")


def kmeans_choose_k(spark: SparkSession, folder: str, ks: Sequence[int] = (2, 5, 10, 15, 20)) -> DataFrame:
    """Fit k-means for several k and measure each on the held-out trips: one row per centre.

    Lines are typed once, into a table of this run that all fits and the
    measurement read.
    """
    split = trips.with_coordinates(trips.hash_split(typed(spark, folder))).select("lat", "lon", "is_train")
    rows = spark.read.parquet(write_table(split, f"{run_dir(spark, 'choose-k')}/trips"))
    train = rows.where("is_train")
    models = {k: clustering.fit_kmeans(train, k).centers for k in ks} if not train.isEmpty() else {}
    return clustering.measure_models(rows.where("not is_train"), models)


def model_update_effect(spark: SparkSession, folder: str, model_name: str = saved.DEFAULT_MODEL) -> DataFrame:
    """How many held-out trips change zone with the newest version of a model, and how many come closer to their centre."""
    table = read_table(spark, folder, CENTERS)
    versions = table.where(F.col("model_name") == model_name).select("model_version").distinct().orderBy(F.desc("model_version")).limit(2).collect()
    if len(versions) < 2:
        return spark.createDataFrame([], "old_cluster int, new_cluster int, count bigint, closer bigint")
    new, old = (saved.collect_centers(saved.model_centers(table, model_name, v.model_version)) for v in versions)
    return clustering.compare_models(held_out(typed(spark, folder)), old, new)


def zone_demand_forecast(spark: SparkSession, folder: str, start: datetime = datetime(2025, 6, 1), model_name: str = saved.DEFAULT_MODEL) -> DataFrame:
    """Pickups to expect in each zone and hour of the 30 days from ``start``, beside those there were."""
    centers = current_centers(spark, folder, model_name)
    known = trips.with_coordinates(typed(spark, folder)).where("dt is not null")
    return demand.forecast_pickups(clustering.assign(known, centers), clustering.centers_frame(spark, centers), start)


def trip_distance_to_training(spark: SparkSession, folder: str) -> DataFrame:
    """How far each held-out trip is from the nearest training trip: far ones lie where the fitted zones know nothing."""
    split = trips.with_coordinates(trips.hash_split(typed(spark, folder))).select("line_id", "lat", "lon", "is_train")
    rows = spark.read.parquet(write_table(split, f"{run_dir(spark, 'distances')}/trips"))
    found = proximity.distance_to_nearest(rows.where("not is_train"), rows.where("is_train"))
    return found.select("line_id", "lat", "lon", "distance")


# ---- a folder of files ---------------------------------------------------------------


def folder_trips(spark: SparkSession, exports: str) -> DataFrame:
    """The trips in the ``*.csv`` files of the folder ``exports``, typed; a file's lines have no ids."""
    return trips.typed_fields(read_csv_folder(spark, exports))


def fit_folder(spark: SparkSession, exports: str, model_path: str, k: int = clustering.K, seed: int = clustering.FIT_SEED) -> clustering.FittedModel:
    """Fit k-means on a random 70 % of a folder's trips and save the model, replacing an earlier one."""
    rows = trips.with_coordinates(folder_trips(spark, exports))
    fitted = clustering.fit_kmeans(rows.where(F.rand(seed) < 0.7), k=k, seed=seed)
    fitted.save(model_path)
    return fitted


def score_folder(spark: SparkSession, exports: str, model_path: str) -> DataFrame:
    """A folder's trips with the nearest centre of the model saved at ``model_path``."""
    centers = clustering.FittedModel.load(model_path).centers
    rows = trips.with_coordinates(folder_trips(spark, exports))
    return clustering.with_center_coordinates(clustering.assign(rows, centers), centers)


def repeated_pickup_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of the pickup folder whose pickups would count twice, as another file has the same content."""
    return repeated_files(lines(spark, folder))


JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_scores_json(scored_rows: DataFrame, path: str) -> str:
    """Write ``dt, base, prediction`` as JSON lines, keeping microseconds and the offset."""
    scored_rows.select("dt", "base", "prediction").write.mode("overwrite").option(
        "timestampFormat", JSON_TIMESTAMP_FORMAT
    ).json(path)
    return path


def read_scores_json(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema("dt timestamp, base string, prediction int")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


def trip_scores_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Scored trips exported as JSON lines and read back with a declared schema."""
    path = export_scores_json(scored(spark, folder), f"{run_dir(spark, 'scores-json')}/scores")
    return read_scores_json(spark, path)


# ---- reports ------------------------------------------------------------------------


def trips_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calendar_parts(scored(spark, folder))


def pickups_by_calendar_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_calendar_cluster(scored(spark, folder))


def pickups_by_hour_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_hour_cluster(scored(spark, folder))


def pickups_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_cluster(scored(spark, folder))


def pickups_by_base_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Scored pickups per dispatch base and cluster."""
    return reports.by_base_cluster(scored(spark, folder))


def pickups_by_cluster_sql(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_cluster_sql(spark, scored(spark, folder))


def pickups_by_hour_sql(spark: SparkSession, folder: str) -> DataFrame:
    return reports.by_hour_sql(spark, scored(spark, folder))


def calendar_report_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.calendar_sorted(pickups_by_calendar_cluster(spark, folder))


def hour_report_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hour_ranked(pickups_by_hour_cluster(spark, folder))


def busiest_cluster_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_cluster(pickups_by_hour_cluster(spark, folder), ["hour"])


def busiest_cluster_by_calendar_hour(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busiest_cluster(
        pickups_by_calendar_cluster(spark, folder), ["month", "day", "hour"]
    )


def pickups_by_hour_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Per-hour counts at legacy precision: every known date gives hour 0."""
    legacy = trips.legacy_trips(lines(spark, folder))
    centers = current_centers(spark, folder, saved.LEGACY_MODEL)
    rows = held_out(legacy).withColumn("lat", F.col("lat").cast("double")).withColumn(
        "lon", F.col("lon").cast("double")
    )
    scored_rows = clustering.assign(rows, centers)
    hr = F.when(F.col("dt").isNotNull(), F.lit(0)).cast("int")
    return scored_rows.groupBy(hr.alias("hr")).agg(F.count("prediction").alias("ct"))


# ---- the whole job ------------------------------------------------------------------


@dataclass
class ClusteringRun:
    """Outputs of one run of the trip-clustering job."""

    centers: list
    scored: DataFrame
    by_calendar_cluster: DataFrame
    by_hour_cluster: DataFrame
    by_cluster: DataFrame
    by_cluster_sql: DataFrame
    by_hour_sql: DataFrame


def run_trip_clustering(
    spark: SparkSession,
    trip_rows: DataFrame,
    k: int = clustering.K,
    max_iter: int = clustering.MAX_ITER,
    seed: int = clustering.FIT_SEED,
    model_path: str | None = None,
    json_path: str | None = None,
) -> ClusteringRun:
    """Split, fit on the training trips, score the held-out ones and build the reports.

    Typed trips, scored rows and their counts are tables of this run.  With
    ``model_path`` the fitted model is saved there (overwriting); with
    ``json_path`` the scored rows are exported as JSON lines.
    """
    out = run_dir(spark, "trip-clustering")
    trip_rows = spark.read.parquet(write_table(trip_rows, f"{out}/trips"))  # typed once, read twice
    fitted = clustering.fit_kmeans(training(trip_rows), k=k, max_iter=max_iter, seed=seed)
    print("Final centres:")
    for c in fitted.centers:
        print(f"  {c.cluster}: [{c.lat}, {c.lon}]")
    scored_rows = clustering.with_center_coordinates(
        clustering.assign(held_out(trip_rows), fitted.centers), fitted.centers
    )
    # reports, export and caller read the scored rows from a table, so nothing stays cached
    scored_rows = spark.read.parquet(write_table(scored_rows, f"{out}/scored"))
    if model_path:
        fitted.save(model_path)
    if json_path:
        export_scores_json(scored_rows, json_path)
    # the one scan that all reports need; the others add up this small table
    calendar = spark.read.parquet(write_table(reports.by_calendar_cluster(scored_rows), f"{out}/by_calendar_cluster"))
    return ClusteringRun(fitted.centers, scored_rows, calendar, *reports.summed_reports(spark, calendar))


def trip_clustering_report(spark: SparkSession, folder: str) -> DataFrame:
    """The trip job end to end; returns the scored held-out trips with their centres."""
    run = run_trip_clustering(spark, typed(spark, folder))
    return run.scored.select(*SCORED_COLUMNS, "center_lat", "center_lon")
