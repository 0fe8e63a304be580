"""Pickup counts of scored trips by cluster and time.

All reports read the scored held-out trips (``dt`` and ``prediction``);
calendar fields are taken in UTC, and a null ``dt`` forms its own group with
null time fields.  Each report is one partial/final hash aggregation, so the
shuffle carries at most one row per group and map task.

Ordered reports number their rows with ``position``.  They rank the result
of an aggregation whose size is bounded by the calendar and the number of
clusters (at most 366 days x 25 hours x k), never by the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import utc_day, utc_hour, utc_month

SCORED_VIEW = "scored_pickups"

# Pickups per cluster, as SQL text over the scored-trips view.
PICKUPS_BY_CLUSTER_SQL = f"""
SELECT prediction, COUNT(prediction) AS count
FROM {SCORED_VIEW}
GROUP BY prediction
"""

# Pickups per hour of day (UTC) across clusters, as SQL text over the view.
PICKUPS_BY_HOUR_SQL = f"""
SELECT CAST(pmod(floor(unix_seconds(dt) / 3600), 24) AS INT) AS hr,
       COUNT(prediction) AS ct
FROM {SCORED_VIEW}
GROUP BY 1
"""


def calendar_parts(scored: DataFrame) -> DataFrame:
    """``line_id, month, day, hour, prediction`` of each scored trip (UTC)."""
    dt = F.col("dt")
    return scored.select(
        "line_id",
        utc_month(dt).alias("month"),
        utc_day(dt).alias("day"),
        utc_hour(dt).alias("hour"),
        "prediction",
    )


def by_calendar_cluster(scored: DataFrame) -> DataFrame:
    """Counts per month, day, hour and cluster."""
    dt = F.col("dt")
    return scored.groupBy(
        utc_month(dt).alias("month"),
        utc_day(dt).alias("day"),
        utc_hour(dt).alias("hour"),
        "prediction",
    ).agg(F.count("prediction").alias("count"))


def by_hour_cluster(scored: DataFrame) -> DataFrame:
    """Counts per hour of day and cluster."""
    return scored.groupBy(utc_hour(F.col("dt")).alias("hour"), "prediction").agg(
        F.count("prediction").alias("count")
    )


def by_cluster(scored: DataFrame) -> DataFrame:
    """Counts per cluster, null ``dt`` included."""
    return scored.groupBy("prediction").count()


def by_base_cluster(scored: DataFrame) -> DataFrame:
    """Counts per dispatch base and cluster; trips without a base form a group of their own."""
    return scored.groupBy("base", "prediction").count()


def register_scored(scored: DataFrame, view: str = SCORED_VIEW) -> str:
    """Expose the scored trips to SQL as a session view."""
    scored.createOrReplaceTempView(view)
    return view


def by_cluster_sql(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Counts per cluster, answered from SQL text over the scored-trips view."""
    register_scored(scored)
    return spark.sql(PICKUPS_BY_CLUSTER_SQL)


# The same for pickup times without a time zone (TIMESTAMP_NTZ): the wall-clock hour.
PICKUPS_BY_HOUR_WALL_CLOCK_SQL = f"""
SELECT hour(dt) AS hr, COUNT(prediction) AS ct
FROM {SCORED_VIEW}
GROUP BY hour(dt)
"""


def by_hour_sql(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """Counts per hour of day across clusters, from SQL text over the view."""
    from pyspark.sql.types import TimestampNTZType

    register_scored(scored)
    wall_clock = isinstance(scored.schema["dt"].dataType, TimestampNTZType)
    return spark.sql(PICKUPS_BY_HOUR_WALL_CLOCK_SQL if wall_clock else PICKUPS_BY_HOUR_SQL)


COUNTS_VIEW = "pickup_counts"


def summed_reports(spark: SparkSession, calendar_counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The counts by hour and cluster, by cluster, and the two SQL reports, summed up from :func:`by_calendar_cluster`."""
    total = F.sum("count").alias("count")
    calendar_counts.createOrReplaceTempView(COUNTS_VIEW)
    return (
        calendar_counts.groupBy("hour", "prediction").agg(total),
        calendar_counts.groupBy("prediction").agg(total),
        spark.sql(f"SELECT prediction, sum(count) AS count FROM {COUNTS_VIEW} GROUP BY prediction"),
        spark.sql(f"SELECT hour AS hr, sum(count) AS ct FROM {COUNTS_VIEW} GROUP BY hour"),
    )


def calendar_sorted(calendar_counts: DataFrame) -> DataFrame:
    """Calendar counts numbered by day, hour, cluster, then month (nulls first)."""
    order = Window.orderBy(
        F.col("day").asc_nulls_first(),
        F.col("hour").asc_nulls_first(),
        F.col("prediction").asc_nulls_first(),
        F.col("month").asc_nulls_first(),
    )
    return calendar_counts.select(
        F.row_number().over(order).cast("int").alias("position"),
        "month",
        "day",
        "hour",
        "prediction",
        "count",
    )


def hour_ranked(hour_counts: DataFrame) -> DataFrame:
    """Hour-and-cluster counts numbered from the most pickups down."""
    order = Window.orderBy(
        F.col("count").desc(), F.col("hour").asc_nulls_first(), F.col("prediction").asc()
    )
    return hour_counts.select(
        F.row_number().over(order).cast("int").alias("position"), "hour", "prediction", "count"
    )


def busiest_cluster(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``, the cluster with the most pickups (ties: lowest cluster).

    A ``max`` over ``(count, -prediction)`` structs, aggregated partially on
    the map side.
    """
    best = counts.groupBy(*keys).agg(
        F.max(F.struct(F.col("count"), (-F.col("prediction")).alias("neg"))).alias("b")
    )
    return best.select(
        *keys,
        (-F.col("b.neg")).cast("int").alias("prediction"),
        F.col("b.count").alias("count"),
    )
