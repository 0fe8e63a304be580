"""Saved k-means models: centres stored as rows, one per cluster.

The ``saved_centers`` table keeps several models (``model_name``), each in
versions; the highest version of a name is its current model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MODEL = "pickup-zones"
LEGACY_MODEL = "pickup-zones-legacy"


@dataclass(frozen=True)
class Center:
    cluster: int
    lat: float
    lon: float


def model_centers(
    saved: DataFrame, model_name: str = DEFAULT_MODEL, model_version: int | None = None
) -> DataFrame:
    """Centres ``cluster, lat, lon`` of one model (default: its highest version).

    Identical centres stay separate rows.
    """
    named = saved.where(F.col("model_name") == F.lit(model_name))
    if model_version is None:
        # a scalar subquery: the highest version is found by the executors
        latest = named.agg(F.max("model_version").alias("_v"))
        chosen = named.join(F.broadcast(latest), F.col("model_version") == F.col("_v"), "left_semi")
    else:
        chosen = named.where(F.col("model_version") == F.lit(model_version))
    return chosen.select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
    )


def collect_centers(centers: DataFrame) -> list[Center]:
    """The centres of a model, one row per cluster, as a list sorted by cluster."""
    rows = centers.orderBy("cluster").collect()
    if not rows:
        raise ValueError("the model has no centres")
    return [Center(int(r.cluster), float(r.lat), float(r.lon)) for r in rows]
