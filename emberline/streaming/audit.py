"""Audit of the windowed stream: which top readings came too late for their windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.sensors import HOT_THRESHOLD, hot_rows, reading_order
from emberline.operators.windows import top_k_per_window
from emberline.sources.records import RECORD_KEY


def missed_readings(arrived: DataFrame, windows: DataFrame, k: int = 5, threshold: int = HOT_THRESHOLD) -> DataFrame:
    """Per shard and window, the readings that belong to its top ``k`` but are not in what the stream wrote.

    ``arrived`` are all records that were delivered, ``windows`` the closed
    windows of a run over them that has ended.  Returns ``shard_id, window_end,
    missed_readings, hottest_missed``.
    """
    due = top_k_per_window(hot_rows(arrived, threshold), reading_order(), k, distinct_key=RECORD_KEY)
    missed = due.join(windows.select("window_end", *RECORD_KEY), ["window_end", *RECORD_KEY], "left_anti")
    return missed.groupBy("shard_id", "window_end").agg(
        F.count(F.lit(1)).alias("missed_readings"), F.max("currentTemp").alias("hottest_missed")
    )
