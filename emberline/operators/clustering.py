"""k-means over pickup coordinates: fitting, exact Lloyd iterations, scoring, models.

Scoring needs no join: a model's centres stand in the plan as one constant array and each row picks the centre with
the least squared Euclidean distance, ties to the lowest cluster index
(``array_min`` over ``(distance, cluster)`` structs), so nothing pairs rows with
centres.  A model with very many centres is scored through a grid instead
(:class:`CenterGrid`), where a row meets only the centres near its cell.

Fitting uses MLlib's ``KMeans`` (k-means|| start, fixed seed).  When the start
is given, :func:`lloyd_iterations` runs the plain Lloyd steps as one grouped
average per iteration, which makes the result exactly checkable.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.sources.centers import Center, collect_centers

K = 10
MAX_ITER = 3
FIT_SEED = 5043

CENTER_SCHEMA = T.StructType(
    [
        T.StructField("cluster", T.IntegerType(), False),
        T.StructField("lat", T.DoubleType(), False),
        T.StructField("lon", T.DoubleType(), False),
    ]
)


def squared_distance(lat: Column, lon: Column, c: Column) -> Column:
    dlat, dlon = lat - c["lat"], lon - c["lon"]
    return dlat * dlat + dlon * dlon


def center_array(centers: Sequence[Center]) -> Column:
    """The centres as one constant array, so that a plan has the same size for any number of them."""
    rows = [{"cluster": c.cluster, "lat": c.lat, "lon": c.lon} for c in centers]
    return F.from_json(F.lit(json.dumps(rows)), T.ArrayType(CENTER_SCHEMA))


def nearest_center(lat: Column, lon: Column, centers: Sequence[Center]) -> Column:
    """Squared distance ``d`` and index ``c`` of the nearest centre; ties go to the lowest index."""
    if not centers:
        raise ValueError("no centres to score against")

    def distance(c: Column) -> Column:
        return F.struct(squared_distance(lat, lon, c).alias("d"), c["cluster"].alias("c"))

    return F.array_min(F.transform(center_array(centers), distance))


def nearest_cluster(lat: Column, lon: Column, centers: Sequence[Center]) -> Column:
    """Index of the nearest centre; ties go to the lowest cluster index."""
    return nearest_center(lat, lon, centers).getField("c").cast("int")


def assign(trips: DataFrame, centers: Sequence[Center], out: str = "prediction") -> DataFrame:
    """Trips plus the nearest centre's cluster index as ``out``."""
    return trips.withColumn(out, nearest_cluster(F.col("lat"), F.col("lon"), centers))


def with_center_coordinates(scored: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Adds ``center_lat, center_lon`` of each row's assigned cluster."""
    own = F.get(F.filter(center_array(centers), lambda c: c["cluster"] == F.col("prediction")), F.lit(0))
    return scored.withColumns({"center_lat": own["lat"], "center_lon": own["lon"]})


def centers_frame(spark: SparkSession, centers: Sequence[Center]) -> DataFrame:
    """A small DataFrame ``cluster, lat, lon`` of a model's centres."""
    return spark.createDataFrame([(c.cluster, c.lat, c.lon) for c in centers], CENTER_SCHEMA)


@dataclass
class FittedModel:
    """A fitted MLlib model and its centres in cluster order."""

    model: KMeansModel
    centers: list[Center]

    @classmethod
    def of(cls, model: KMeansModel) -> FittedModel:
        return cls(model, [Center(i, float(v[0]), float(v[1])) for i, v in enumerate(model.clusterCenters())])

    def save(self, path: str) -> str:
        """Save the model in MLlib's own format, replacing an earlier one at ``path``."""
        self.model.write().overwrite().save(path)
        return path

    @classmethod
    def load(cls, path: str) -> FittedModel:
        """A model that :meth:`save`, or any MLlib job, has saved."""
        return cls.of(KMeansModel.load(path))


def fit_kmeans(
    trips: DataFrame,
    k: int = K,
    max_iter: int = MAX_ITER,
    seed: int = FIT_SEED,
    lat: str = "lat",
    lon: str = "lon",
) -> FittedModel:
    """Fit Euclidean k-means on unscaled ``[lat, lon]`` with MLlib.

    Rows with a null coordinate are skipped.  Fewer than k centres come back
    when the data has fewer distinct points.  The seed is always explicit, so
    reruns give the same centres.
    """
    coords = trips.select(F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))
    vectors = VectorAssembler(
        inputCols=["lat", "lon"], outputCol="features", handleInvalid="skip"
    ).transform(coords)
    return FittedModel.of(KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vectors))


def lloyd_iterations(
    trips: DataFrame, start: Sequence[Center], iterations: int = MAX_ITER
) -> tuple[list[Center], dict[int, int]]:
    """Run Lloyd's k-means steps from given centres.

    Each step assigns every row to its nearest centre (ties to the lowest
    cluster) and moves each centre that got rows to the mean of its rows; a
    centre without rows stays.  Returns the final centres and the sizes of the
    last assignment.  One grouped average per step; only the k centre rows
    reach the driver.
    """
    coords = trips.select("lat", "lon")
    centers = list(start)
    sizes: dict[int, int] = {}
    for _ in range(iterations):
        stats = (
            assign(coords, centers, "cluster")
            .groupBy("cluster")
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"), F.count(F.lit(1)).alias("n"))
            .collect()
        )
        moved = {r.cluster: r for r in stats}
        sizes = {r.cluster: int(r.n) for r in stats}
        centers = [
            Center(c.cluster, float(moved[c.cluster].lat), float(moved[c.cluster].lon))
            if c.cluster in moved
            else c
            for c in centers
        ]
    return centers, sizes


class CentroidModel:
    """A k-means model given by its centres, saved as a small Parquet table.

    ``save`` overwrites whatever model the folder held; ``load`` reads the
    centres back, so a model can be scored in another job or a stream.
    """

    def __init__(self, centers: Sequence[Center]):
        self.centers = sorted(centers, key=lambda c: c.cluster)

    @classmethod
    def from_frame(cls, centers: DataFrame) -> "CentroidModel":
        return cls(collect_centers(centers))

    def save(self, spark: SparkSession, path: str) -> str:
        centers_frame(spark, self.centers).coalesce(1).write.mode("overwrite").parquet(path)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentroidModel":
        return cls.from_frame(spark.read.schema(CENTER_SCHEMA).parquet(path))

    def transform(self, trips: DataFrame, out: str = "prediction") -> DataFrame:
        return assign(trips, self.centers, out)


def clustering_cost(trips: DataFrame, centers: Sequence[Center]) -> float:
    """Sum over rows of the squared distance to the nearest centre."""
    nearest = F.array_min(
        F.transform(center_array(centers), lambda c: squared_distance(F.col("lat"), F.col("lon"), c))
    )
    return float(trips.select(F.sum(nearest).alias("s")).first().s or 0.0)


def measure_models(trips: DataFrame, models: Mapping[int, Sequence[Center]]) -> DataFrame:
    """``k, prediction, lat, lon, size, sq_distance`` for every centre of several models.

    All models are measured in one pass over ``trips``: each row adds its
    squared distance to its nearest centre of every model, summed up before
    the shuffle.  Centres without rows have zeros.
    """
    spark = trips.sparkSession
    nearest = []
    for k, centers in models.items():
        found = nearest_center(F.col("lat"), F.col("lon"), centers)
        nearest.append(F.struct(F.lit(k).alias("k"), found["c"].cast("int").alias("prediction"), found["d"].alias("d")))
    if not models:
        return spark.createDataFrame([], "k int, prediction int, lat double, lon double, size bigint, sq_distance double")
    sums = trips.select(F.inline(F.array(*nearest))).groupBy("k", "prediction").agg(F.count(F.lit(1)).alias("size"), F.sum("d").alias("sq_distance"))
    rows = [(k, c.cluster, c.lat, c.lon) for k, centers in models.items() for c in centers]
    every = spark.createDataFrame(rows, "k int, prediction int, lat double, lon double")
    return every.join(F.broadcast(sums), ["k", "prediction"], "left").fillna(0, ["size", "sq_distance"])


def compare_models(trips: DataFrame, old: Sequence[Center], new: Sequence[Center]) -> DataFrame:
    """``old_cluster, new_cluster, count, closer``: where trips go when one model replaces another.

    ``closer`` counts those that lie strictly nearer to their new centre.
    """
    both = trips.select(*[nearest_center(F.col("lat"), F.col("lon"), m).alias(name) for name, m in (("old", old), ("new", new))])
    return both.groupBy(F.col("old.c").alias("old_cluster"), F.col("new.c").alias("new_cluster")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if(F.col("new.d") < F.col("old.d")).alias("closer")
    )


class CenterGrid:
    """Finds the nearest of very many centres.

    The centres' bounding box is divided into about as many cells as there are
    centres.  For each cell, the centres that can be nearest to some point in it
    are known: those whose least distance to the cell is no more than the
    smallest greatest distance of any centre.  Points outside are compared with
    all centres.  Answers, ties included, equal those of :func:`assign`.
    """

    def __init__(self, centers: Sequence[Center]):
        centers = sorted(centers, key=lambda c: c.cluster)
        self.cluster = np.array([c.cluster for c in centers], np.int32)
        self.at = np.array([(c.lat, c.lon) for c in centers])
        self.low, high = self.at.min(0), self.at.max(0)
        self.side = max(1, int(len(centers) ** 0.5))
        self.step = np.maximum((high - self.low) / self.side, 1e-9)
        self.near = [self._candidates(i, j) for i in range(self.side) for j in range(self.side)]

    def _candidates(self, i: int, j: int) -> np.ndarray:
        low = self.low + self.step * (i, j)
        high = low + self.step
        least = np.maximum(0, np.maximum(low - self.at, self.at - high))
        most = np.maximum(np.abs(self.at - low), np.abs(self.at - high))
        bound = (most**2).sum(1).min() * (1 + 1e-9) + 1e-18  # room for rounding
        return np.flatnonzero((least**2).sum(1) <= bound)

    def nearest(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """The cluster of each point's nearest centre; ties go to the lowest cluster."""
        points = np.stack([lat, lon], 1)
        place = np.floor((points - self.low) / self.step)
        inside = ((place >= 0) & (place < self.side)).all(1)
        cell = np.where(inside, place[:, 0] * self.side + place[:, 1], -1).astype(np.int64)
        out = np.empty(len(points), np.int32)
        order = np.argsort(cell, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1) if len(order) else []:
            near = self.near[cell[part[0]]] if cell[part[0]] >= 0 else np.arange(len(self.at))
            for few in np.array_split(part, 1 + len(part) * len(near) // 1_000_000):
                d = points[few, None] - self.at[near]
                out[few] = self.cluster[near[(d[..., 0] * d[..., 0] + d[..., 1] * d[..., 1]).argmin(1)]]
        return out


def assign_by_grid(trips: DataFrame, centers: Sequence[Center], out: str = "prediction") -> DataFrame:
    """:func:`assign` for models with thousands of centres; rows need both coordinates."""
    grid = CenterGrid(centers)

    @F.pandas_udf("int")
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series(grid.nearest(lat.to_numpy(), lon.to_numpy()))

    return trips.withColumn(out, nearest("lat", "lon"))
