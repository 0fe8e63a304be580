"""Sensor readings: parsing, quarantine, hot readings, alerts and per-batch reports.

A reading is a parsed record: ``id``, ``currentTemp`` and ``status`` from the
payload, next to the record envelope.  A reading is hot when its temperature
is strictly above a threshold (100 by default).

Records are deduplicated on ``(shard_id, seq)``.  Operators that keep only a
small part of the input (hot readings, the quarantine) filter first and
deduplicate afterwards: parsing is deterministic per record, so the result is
the same while far fewer rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.payload import with_parsed_payload
from emberline.functions.timecols import bucket_end, parse_duration_micros
from emberline.sources.records import RECORD_KEY, distinct_records

HOT_THRESHOLD = 100
BATCH_INTERVAL = "2 seconds"

READING_COLUMNS = ["shard_id", "seq", "arrival_ts", "id", "currentTemp", "status"]


def reading_order() -> list[Column]:
    """Hottest first; ties by sensor id (code point order), then seq, then shard."""
    return [
        F.col("currentTemp").desc(),
        F.col("id").asc(),
        F.col("seq").asc(),
        F.col("shard_id").asc(),
    ]


def parse_records(records: DataFrame) -> DataFrame:
    """One row per distinct record with its parsed fields and a ``valid`` flag.

    Malformed payloads are flagged (``valid = false``, null fields) instead of
    failing the job.
    """
    return with_parsed_payload(distinct_records(records)).select(
        "shard_id", "seq", "arrival_ts", "partition_key", "id", "currentTemp", "status", "valid"
    )


def parse_records_strict(records: DataFrame) -> DataFrame:
    """Parsed readings, where any malformed payload fails the whole job.

    The failure is raised by the executor that meets the record and names its
    ``shard_id`` and ``seq``; no partial result is returned.
    """
    parsed = with_parsed_payload(records)
    checked = parsed.withColumn(
        "_ok",
        F.when(
            F.col("valid"),
            F.lit(True),
        ).otherwise(
            F.raise_error(
                F.format_string(
                    "malformed sensor payload (%s) in record shard_id=%s seq=%s",
                    F.col("reason"),
                    F.col("shard_id").cast("string"),
                    F.col("seq").cast("string"),
                )
            ).cast("boolean")
        ),
    )
    return distinct_records(
        checked.where(F.col("_ok")).select("shard_id", "seq", "id", "currentTemp", "status")
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Quarantine: one row per distinct record whose payload does not parse.

    Keeps the raw payload bytes unchanged and a ``reason``: ``field_count``
    when the payload does not split into three fields, else ``temperature``.
    """
    bad = with_parsed_payload(records).where(~F.col("valid"))
    return distinct_records(
        bad.select("shard_id", "seq", "arrival_ts", "partition_key", "data", "reason")
    )


def valid_readings(records: DataFrame) -> DataFrame:
    """One row per distinct record whose payload parses."""
    good = with_parsed_payload(records).where(F.col("valid"))
    return distinct_records(good.select(*READING_COLUMNS))


def hot_rows(records: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Hot readings of every delivered row, copies included (no shuffle)."""
    hot = with_parsed_payload(records).where(
        F.col("valid") & (F.col("currentTemp") > F.lit(threshold))
    )
    return hot.select(*READING_COLUMNS)


def hot_readings(records: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Distinct readings with ``currentTemp`` strictly above ``threshold``."""
    return distinct_records(hot_rows(records, threshold))


def alert_text(id_col: Column, temp_col: Column) -> Column:
    """``Sensor id <id> has temp of <temp>``, the temperature in plain decimal."""
    return F.concat(F.lit("Sensor id "), id_col, F.lit(" has temp of "), temp_col.cast("string"))


def hot_alerts(records: DataFrame, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """One alert message per distinct hot reading: ``shard_id, seq, alert``."""
    return hot_readings(records, threshold).select(
        "shard_id", "seq", alert_text(F.col("id"), F.col("currentTemp")).alias("alert")
    )


def hottest_readings(
    records: DataFrame, k: int = 5, threshold: int = HOT_THRESHOLD
) -> DataFrame:
    """The ``k`` hottest distinct readings of the whole input, ranked 1..k.

    One sensor may hold several places.  Copies are removed among the k best
    readings of each 2-second batch only, then a single top-k
    (``TakeOrderedAndProject``) ranks the survivors.
    """
    from emberline.operators.windows import top_k_overall

    top = top_k_overall(hot_rows(records, threshold), reading_order(), k, distinct_key=RECORD_KEY)
    return top.select("rank", *READING_COLUMNS)


def micro_batch_counts(
    records: DataFrame,
    interval: str = BATCH_INTERVAL,
    threshold: int = HOT_THRESHOLD,
) -> DataFrame:
    """Per arrival batch ``[T - interval, T)``: distinct records, valid and hot readings.

    Two aggregations: the first merges copies on the record key (partial on
    the map side, no skew since keys are unique), the second counts per
    batch from at most one row per record and partition.
    """
    length = parse_duration_micros(interval)
    parsed = with_parsed_payload(records).select(
        bucket_end(F.col("arrival_ts"), length).alias("batch_end"),
        "shard_id",
        "seq",
        F.col("valid").cast("int").alias("v"),
        (F.col("valid") & (F.col("currentTemp") > F.lit(threshold))).cast("int").alias("h"),
    )
    per_record = parsed.groupBy("batch_end", *RECORD_KEY).agg(
        F.max("v").alias("v"), F.max("h").alias("h")
    )
    return per_record.groupBy("batch_end").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("v").cast("bigint").alias("valid_readings"),
        F.sum("h").cast("bigint").alias("hot_readings"),
    )


def first_hot_per_batch(
    records: DataFrame,
    interval: str = BATCH_INTERVAL,
    threshold: int = HOT_THRESHOLD,
) -> DataFrame:
    """Per arrival batch, the earliest hot reading (ties: lower shard, then seq).

    A ``min`` over a struct led by the arrival time: partial aggregation on
    the map side, so even a batch holding most of the input costs one row per
    partition in the shuffle.  Copies are identical, so no deduplication is
    needed.
    """
    length = parse_duration_micros(interval)
    hot = with_parsed_payload(records).where(
        F.col("valid") & (F.col("currentTemp") > F.lit(threshold))
    )
    first = hot.groupBy(bucket_end(F.col("arrival_ts"), length).alias("batch_end")).agg(
        F.min(F.struct(*[F.col(c) for c in ["arrival_ts", "shard_id", "seq", "id", "currentTemp", "status"]])).alias("r")
    )
    return first.select(
        "batch_end",
        F.col("r.shard_id").alias("shard_id"),
        F.col("r.seq").alias("seq"),
        F.col("r.arrival_ts").alias("arrival_ts"),
        F.col("r.id").alias("id"),
        F.col("r.currentTemp").alias("currentTemp"),
        F.col("r.status").alias("status"),
    )


def with_arrival_hour(readings: DataFrame) -> DataFrame:
    """Adds ``arrival_hour``: whole hours since the epoch, the retention partition key."""
    return readings.withColumn(
        "arrival_hour", F.floor(F.unix_seconds("arrival_ts") / F.lit(3600)).cast("bigint")
    )


def readings_between(readings: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Readings with ``start < arrival_ts <= end`` (epoch microseconds).

    When ``readings`` is a table partitioned by ``arrival_hour`` the hour
    bounds prune partitions and the timestamp bounds reach the Parquet scan.
    """
    lo_hour, hi_hour = start_us // 3_600_000_000, end_us // 3_600_000_000
    cond = (F.col("arrival_ts") > F.timestamp_micros(F.lit(start_us))) & (
        F.col("arrival_ts") <= F.timestamp_micros(F.lit(end_us))
    )
    if "arrival_hour" in readings.columns:
        cond = cond & F.col("arrival_hour").between(lo_hour, hi_hour)
    return readings.where(cond)
