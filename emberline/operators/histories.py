"""What each sensor did over time: runs of hot readings, and silences.

One sensor may send half of all readings, so no task gets a sensor's whole
history.  Histories are cut into stretches of arrival time.  Each stretch is
ordered on its own and summed up in a few rows, and the summaries of
neighbouring stretches are joined up where a run or a silence crosses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.timecols import bucket_end, parse_duration_micros
from emberline.operators.sensors import HOT_THRESHOLD

STRETCH = "10 minutes"
SILENCE = "10 minutes"
IN_ORDER = ["arrival_ts", "shard_id", "seq"]


def _in_stretches(readings: DataFrame, stretch: str) -> DataFrame:
    return readings.withColumn("stretch", bucket_end(F.col("arrival_ts"), parse_duration_micros(stretch)))


def hot_streaks(readings: DataFrame, threshold: int = HOT_THRESHOLD, stretch: str = STRETCH) -> DataFrame:
    """Each sensor's longest runs of consecutive readings above ``threshold``, in order of arrival.

    ``readings`` are distinct, with ``shard_id, seq, arrival_ts, id,
    currentTemp``; they are read twice, so a table is best.  Returns
    ``shard_id, seq`` of the first reading, ``id, start_ts, end_ts, readings,
    peak_temp``.
    """
    cold = (F.col("currentTemp") <= F.lit(threshold)).cast("long")
    marked = _in_stretches(readings, stretch).withColumn("cold", cold)
    so_far = Window.partitionBy("id", "stretch").orderBy(*IN_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    run = [F.min(F.struct(*IN_ORDER)).alias("first"), F.max("arrival_ts").alias("end_ts"), F.max("currentTemp").alias("peak_temp")]
    pieces = marked.withColumn("colder", F.sum("cold").over(so_far)).where("cold = 0").groupBy("id", "stretch", "colder").agg(*run, F.count(F.lit(1)).alias("readings"))
    # a run is known by the cold readings before it in the sensor's whole history
    earlier = Window.partitionBy("id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.groupBy("id", "stretch").agg(F.sum("cold").alias("cold"))
    before = before.select("id", "stretch", F.coalesce(F.sum("cold").over(earlier), F.lit(0)).alias("before"))
    joined = pieces.join(before, ["id", "stretch"]).groupBy("id", (F.col("before") + F.col("colder")).alias("run"))
    runs = joined.agg(F.min("first").alias("first"), F.max("end_ts").alias("end_ts"), F.sum("readings").alias("readings"), F.max("peak_temp").alias("peak_temp"))
    return runs.select("first.shard_id", "first.seq", "id", F.col("first.arrival_ts").alias("start_ts"), "end_ts", "readings", "peak_temp")


def silences(readings: DataFrame, last_arrival, gap: str = SILENCE, stretch: str = STRETCH) -> DataFrame:
    """Where a sensor's next reading came more than ``gap`` later, or never did until ``last_arrival``.

    Returns the reading before the silence (``shard_id, seq, id, currentTemp,
    silent_from``) and ``silent_until``, null if the sensor stayed silent.
    ``last_arrival`` is a column or timestamp: the time until which sensors were heard.
    """
    marked = _in_stretches(readings, stretch)
    following = Window.partitionBy("id", "stretch").orderBy(*IN_ORDER)
    stepped = marked.withColumn("next", F.lead("arrival_ts").over(following))
    # the last reading of a stretch is followed by the first one of the sensor's next stretch
    first = marked.groupBy("id", "stretch").agg(F.min("arrival_ts").alias("first"))
    after = first.select("id", "stretch", F.lead("first").over(Window.partitionBy("id").orderBy("stretch")).alias("later"))
    gap_us = parse_duration_micros(gap)
    inside = stepped.where("next is not null").withColumn("later", F.col("next"))
    across = stepped.where("next is null").join(after, ["id", "stretch"])
    found = inside.unionByName(across)
    until = F.coalesce(F.col("later"), F.lit(last_arrival))
    long = F.unix_micros(until) - F.unix_micros("arrival_ts") > F.lit(gap_us)
    return found.where(long).select("shard_id", "seq", "id", "currentTemp", F.col("arrival_ts").alias("silent_from"), F.col("later").alias("silent_until"))
