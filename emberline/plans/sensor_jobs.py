"""Batch jobs of the sensor monitor, each reading the ``sensor_records`` table.

Defaults are the monitor's settings: hot above 100, 2-second batches and
20-second windows sliding every 2 seconds, the top five of each window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.payload import with_parsed_payload
from emberline.functions.timecols import parse_duration_micros
from emberline.operators import histories, sensors, windows
from emberline.session import read_table, run_dir
from emberline.sinks import read_written, write_table
from emberline.sources import records as rec

RECORDS = "sensor_records"
LEASES = "shard_leases"
FETCHES = "monitor_fetches"
WINDOW_COLUMNS = ["window_end", "rank", "shard_id", "seq", "id", "currentTemp", "status"]


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def sensor_records_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record; redelivered copies removed, retries kept."""
    return rec.distinct_records(records(spark, folder)).select(*rec.ENVELOPE_COLUMNS)


def shard_union(spark: SparkSession, folder: str) -> DataFrame:
    """All shards merged into one record set, every delivered copy kept."""
    return records(spark, folder).select(*rec.ENVELOPE_COLUMNS)


def stream_resume_from_lease(
    spark: SparkSession, folder: str, app_name: str = "sensor-monitor"
) -> DataFrame:
    """Records a restarted consumer of ``app_name`` processes, per its stored leases.

    The new checkpoints (each shard's highest processed seq) are written to a
    lease table of this run.
    """
    leases = read_table(spark, folder, LEASES)
    todo = rec.records_to_resume(records(spark, folder), leases, app_name)
    todo = todo.select("shard_id", "seq", "arrival_ts", "data")
    out = run_dir(spark, "stream-resume")
    todo_path = write_table(todo, f"{out}/to_process")
    processed = spark.read.parquet(todo_path)
    write_table(rec.advanced_leases(processed, leases, app_name), f"{out}/leases")
    return processed


def sensor_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record with its parsed fields; malformed payloads flagged."""
    return sensors.parse_records(records(spark, folder))


def sensor_parse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings; the job fails on a malformed payload, naming the record."""
    return sensors.parse_records_strict(records(spark, folder))


def malformed_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose payload does not parse, with raw bytes and reason, as a table."""
    cols = ["shard_id", "seq", "arrival_ts", "partition_key", "data", "reason"]
    path = write_table(
        sensors.malformed_records(records(spark, folder)),
        f"{run_dir(spark, 'quarantine')}/malformed_records",
    )
    return read_written(spark, path, cols)


def hot_sensor_filter(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Distinct readings strictly above ``threshold``."""
    return sensors.hot_readings(records(spark, folder), threshold)


def hot_sensor_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One ``Sensor id <id> has temp of <temp>`` message per hot reading."""
    return sensors.hot_alerts(records(spark, folder))


def hottest_readings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k hottest readings of the whole input."""
    return sensors.hottest_readings(records(spark, folder), k)


def sensor_micro_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Records, valid and hot readings per 2-second arrival batch."""
    return sensors.micro_batch_counts(records(spark, folder))


def hot_batch_first_reading(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest hot reading of each 2-second arrival batch."""
    return sensors.first_hot_per_batch(records(spark, folder))


def hot_sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every hot reading in each of the ten 20-second windows that contain it."""
    hot = sensors.hot_readings(records(spark, folder))
    return windows.sliding_windows(hot).select(
        "window_start", "window_end", "shard_id", "seq", "arrival_ts", "id", "currentTemp", "status"
    )


def hottest_per_window(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k hottest distinct readings above 100 of every sliding 20-second window."""
    hot = sensors.hot_rows(records(spark, folder))
    top = windows.top_k_per_window(
        hot, sensors.reading_order(), k=k, distinct_key=rec.RECORD_KEY
    )
    return top.select(*WINDOW_COLUMNS)


def hottest_shown_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """The two hottest readings of each window: ranks 1-2 of the top five."""
    return hottest_per_window(spark, folder, k=5).where(F.col("rank") <= 2)


def recent_readings(
    spark: SparkSession,
    folder: str,
    as_of_us: int | None = None,
    horizon: str = "1 minute",
) -> DataFrame:
    """Valid readings of the last ``horizon`` before ``as_of`` (default: latest arrival).

    Only readings of that time are parsed and appended to the retention table,
    which is partitioned by arrival hour, and read back from it.
    """
    recs = records(spark, folder)
    if as_of_us is None:
        as_of_us = recs.agg(F.max(F.unix_micros("arrival_ts")).alias("m")).first().m or 0
    start_us = as_of_us - parse_duration_micros(horizon)
    table = f"{run_dir(spark, 'recent-readings')}/readings"
    write_table(
        sensors.with_arrival_hour(sensors.valid_readings(sensors.readings_between(recs, start_us, as_of_us))),
        table,
        mode="append",
        partition_by=["arrival_hour"],
    )
    stored = spark.read.parquet(table)
    return sensors.readings_between(stored, start_us, as_of_us).select(*sensors.READING_COLUMNS)


def _readings_table(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Distinct valid readings, parsed once into a table of this run."""
    path = write_table(sensors.valid_readings(records(spark, folder)).drop("status"), f"{run_dir(spark, job)}/readings")
    return spark.read.parquet(path)


def hot_sensor_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's runs of consecutive hot readings, to tell overheating from single spikes."""
    return histories.hot_streaks(_readings_table(spark, folder, "streaks"))


def sensor_silences(spark: SparkSession, folder: str, gap: str = histories.SILENCE) -> DataFrame:
    """Sensors that stopped reporting for longer than ``gap``, and how hot they were last."""
    latest = records(spark, folder).agg(F.max("arrival_ts").alias("latest")).first().latest
    return histories.silences(_readings_table(spark, folder, "silences"), latest, gap)


def hot_sensors_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """How many sensors report and how many are hot in each sliding window."""
    parsed = with_parsed_payload(records(spark, folder)).where("valid")
    return windows.sensors_per_window(parsed, F.col("currentTemp") > sensors.HOT_THRESHOLD)


def monitor_read_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind each shard every batch of the monitor was; unread records become a table of this run."""
    out = run_dir(spark, "read-lag")
    read = rec.records_by_batch(records(spark, folder).select(*rec.ENVELOPE_COLUMNS), read_table(spark, folder, FETCHES))
    read = spark.read.parquet(write_table(read, f"{out}/read"))
    write_table(read.where(F.size("batches") == 0).drop("batches"), f"{out}/unread")
    return rec.read_lag(read)
