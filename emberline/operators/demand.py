"""Forecasts of how many pickups each zone will have, hour by hour.

Pickups are summed up by zone and hour first, so whatever follows works on a
table whose size depends on the number of zones and days, not on the trips.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import run_dir
from emberline.sinks import write_table

#: A weekday's own average counts as much as that of all days once it has been seen so often.
SHARED_DAYS = 20


def forecast_pickups(scored: DataFrame, clusters: DataFrame, start: datetime, days: int = 30, past_days: int = 151) -> DataFrame:
    """``hour_start, cluster, forecast, pickups`` for every row of ``clusters`` and every hour of ``days`` from ``start``.

    ``scored`` has ``dt`` and ``prediction``.  Only pickups of the ``past_days``
    before ``start`` shape the forecast: a zone's average for that hour and
    weekday, drawn towards its average for the hour on any day, hours without
    pickups included.  ``pickups`` counts what there really was.  ``start`` is a
    full hour; without a time zone it is taken as UTC.
    """
    start = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    first, rest = divmod(int(start.timestamp()), 3600)
    if rest or past_days < 7:
        raise ValueError("a forecast starts at a full hour and needs a week or more before it")
    hour = F.floor(F.unix_seconds("dt") / 3600)
    counted = (
        scored.select(hour.alias("hour"), F.col("prediction").alias("cluster"))
        .where(F.col("hour").between(first - 24 * past_days, first + 24 * days - 1))
        .groupBy("hour", "cluster").agg(F.count(F.lit(1)).alias("pickups"))
    )
    # read for the past and for the outcome, so trips are scored once
    spark = scored.sparkSession
    counted = spark.read.parquet(write_table(counted, f"{run_dir(spark, 'demand')}/hours"))
    # hours of a week, counted back from the start, so that each has whole weeks behind it
    week_hour = F.pmod(F.col("hour") - first, F.lit(168)).cast("int")
    past = counted.where(F.col("hour") < first).groupBy("cluster", week_hour.alias("week_hour")).agg(F.sum("pickups").alias("n"))
    by_zone = past.groupBy("cluster").agg(F.map_from_entries(F.collect_list(F.struct("week_hour", "n"))).alias("past"))
    hours = clusters.select("cluster", F.explode(F.sequence(F.lit(first), F.lit(first + 24 * days - 1))).alias("hour"))

    def seen(at):
        return F.coalesce(F.try_element_at("past", at), F.lit(0))

    day_hour = F.pmod(week_hour, F.lit(24))
    any_day = sum((seen(day_hour + 24 * day) for day in range(7)), F.lit(0)) / past_days
    weekdays = F.floor((past_days + F.floor(week_hour / 24)) / 7)
    return (
        hours.join(by_zone, "cluster", "left").join(counted, ["hour", "cluster"], "left")
        .select(
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "cluster",
            ((seen(week_hour) + SHARED_DAYS * any_day) / (weekdays + SHARED_DAYS)).alias("forecast"),
            F.coalesce("pickups", F.lit(0)).alias("pickups"),
        )
    )
