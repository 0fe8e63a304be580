"""Typed pickup trips, their quarantine, features, train/test splits and preview.

A trip is one read CSV line typed as ``dt`` (pickup time), ``lat``, ``lon``
and ``base``.  Two typings exist: full precision (timestamps and doubles, the
default) and legacy precision (dates and whole degrees), which reproduces the
loss of the original job's bare ``to_date`` and ``decimal`` casts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import tripfields as tf
from emberline.sources.pickups import csv_rows

TRIP_COLUMNS = ["line_id", "file_name", "line_no", "dt", "lat", "lon", "base"]
SPLIT_SEED = 5043
TRAIN_PERCENT = 70


def typed_trips(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Full-precision trips: ``line_id, file_name, line_no, dt, lat, lon, base``."""
    rows = csv_rows(lines)
    typed = rows.select(
        "line_id",
        "file_name",
        "line_no",
        tf.pickup_time(F.col("_c0")).alias("dt"),
        tf.coordinate(F.col("_c1")).alias("lat"),
        tf.coordinate(F.col("_c2")).alias("lon"),
        F.col("_c3").alias("base"),
        *(["text"] if keep_text else []),
    )
    return typed


def typed_fields(rows: DataFrame) -> DataFrame:
    """CSV fields ``_c0.._c3`` of files typed at full precision: ``file_name, dt, lat, lon, base``."""
    return rows.select(
        "file_name",
        tf.pickup_time(F.col("_c0")).alias("dt"),
        tf.coordinate(F.col("_c1")).alias("lat"),
        tf.coordinate(F.col("_c2")).alias("lon"),
        F.col("_c3").alias("base"),
    )


def legacy_trips(lines: DataFrame) -> DataFrame:
    """Legacy-precision trips: ``dt`` a date, ``lat``/``lon`` decimal(10,0) whole degrees."""
    return csv_rows(lines).select(
        "line_id",
        "file_name",
        "line_no",
        tf.pickup_date_legacy(F.col("_c0")).alias("dt"),
        tf.coordinate_legacy(F.col("_c1")).alias("lat"),
        tf.coordinate_legacy(F.col("_c2")).alias("lon"),
        F.col("_c3").alias("base"),
    )


def with_coordinates(trips: DataFrame) -> DataFrame:
    """Trips whose latitude and longitude are both known (the others are skipped)."""
    return trips.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Read lines unusable for clustering or time reports, with what is wrong.

    One row per typed trip whose ``dt``, ``lat`` or ``lon`` is null, with the
    raw line and one flag per field.
    """
    typed = typed_trips(lines, keep_text=True)
    flagged = typed.select(
        "line_id",
        "file_name",
        "line_no",
        "text",
        F.col("dt").isNull().alias("bad_dt"),
        F.col("lat").isNull().alias("bad_lat"),
        F.col("lon").isNull().alias("bad_lon"),
    )
    return flagged.where(F.col("bad_dt") | F.col("bad_lat") | F.col("bad_lon"))


def array_features(trips: DataFrame) -> DataFrame:
    """``line_id, features`` with ``features = [lat, lon]`` unscaled, null coordinates skipped."""
    return with_coordinates(trips).select(
        "line_id", F.array(F.col("lat"), F.col("lon")).alias("features")
    )


def is_train(key, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT):
    """Reproducible split flag from a key: first 8 hex digits of MD5('<seed>:<key>') mod 100.

    Depends only on the key, so partitioning and order never change it.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(100)
    return bucket < F.lit(train_percent)


def hash_split(trips: DataFrame, key: str = "line_id", seed: int = SPLIT_SEED) -> DataFrame:
    """Trips plus ``is_train`` from the hash rule (about 70/30)."""
    return trips.withColumn("is_train", is_train(F.col(key), seed))


def random_split_flags(
    trips: DataFrame, weights=(0.7, 0.3), seed: int = SPLIT_SEED, key: str = "line_id"
) -> DataFrame:
    """``key, is_train``: each trip is drawn for training with its share of ``weights``, in one pass.

    Random and reproducible only for the same partitioning of the input.
    """
    return trips.select(key, (F.rand(seed) < weights[0] / sum(weights)).alias("is_train"))


def preview(trips: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` trips by file name (code point order) and line number, with position."""
    first = trips.orderBy(F.col("file_name").asc(), F.col("line_no").asc()).limit(n)
    order = Window.orderBy(F.col("file_name").asc(), F.col("line_no").asc())
    return first.select(F.row_number().over(order).cast("int").alias("position"), *TRIP_COLUMNS)


def with_pickup_month(trips: DataFrame) -> DataFrame:
    """Adds ``pickup_month`` (``yyyy-MM`` in UTC, null for a null ``dt``)."""
    from emberline.functions.timecols import utc_date

    d = utc_date(F.col("dt"))
    return trips.withColumn(
        "pickup_month", F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))
    )
