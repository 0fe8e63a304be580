"""Generated inputs: a numeric range and the one-column map applied to it.

These read no table, so no job is built on them; they exist for smoke tests
of a session and as the simplest example of the library's style.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def number_range(spark: SparkSession, start: int = 1, end: int = 100) -> DataFrame:
    """``id`` from ``start`` to ``end - 1`` (the end is exclusive)."""
    return spark.range(start, end)


def increment(df: DataFrame, column: str = "id", by: int = 1) -> DataFrame:
    """Each value of ``column`` plus ``by``, as ``value``."""
    return df.select((F.col(column) + F.lit(by)).alias("value"))
