"""Exact distances from points to the nearest of very many others.

The others are dealt to tiles with about equally many points each.  A point is
first compared inside the tile that lies nearest to it, which gives a distance
that the answer cannot exceed, and then only inside those other tiles that begin
within that distance: for most points there are none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import run_dir
from emberline.sinks import write_table

#: Tiles hold about so many points, and more only if there would be too many tiles.
TILE_POINTS = 100_000
#: Every point is compared with the outlines of all tiles, which the tasks carry.
MOST_TILES = 1024
#: So few points are compared one by one.
LEAF = 64
FOUND = "lat double, lon double, tile int, distance double"


def nearest_distances(asked: np.ndarray, points: np.ndarray, within: np.ndarray) -> np.ndarray:
    """The squared distance of each row of ``asked`` to the nearest row of ``points``, or ``within`` if that is less.

    Points are halved again and again along their longer side; the half on the
    other side of the cut is searched only for those that lie nearer to the cut
    than to what they have found.
    """
    best = within.copy()
    todo = [(points, np.arange(len(asked)), None)]
    while todo:
        some, who, gap = todo.pop()
        if gap is not None:
            who = who[gap < best[who]]
        if not len(who):
            continue
        side = np.ptp(some, axis=0)
        if len(some) <= LEAF or not side.any():
            some = some if side.any() else some[:1]
            for few in np.array_split(who, 1 + len(who) // 10_000):
                d = asked[few, None] - some
                best[few] = np.minimum(best[few], (d[..., 0] * d[..., 0] + d[..., 1] * d[..., 1]).min(1))
            continue
        axis = int(side.argmax())
        half = len(some) // 2
        some = some[np.argpartition(some[:, axis], half)]
        cut = some[half, axis]
        low = asked[who, axis] < cut
        gap = (asked[who, axis] - cut) ** 2
        # the last one is searched first: each point's own half comes before the other one
        todo += [(some[half:], who[low], gap[low]), (some[:half], who[~low], gap[~low]), (some[:half], who[low], None), (some[half:], who[~low], None)]
    return best


def _coordinates(table: pa.Table) -> np.ndarray:
    return np.stack([table.column(name).to_numpy() for name in ("lat", "lon")], 1)


def _search_tile(asked: pa.Table, points: pa.Table) -> pa.Table:
    """The points asked for in one tile with the distance to the nearest there, or the one they came with if less."""
    within = asked.column("distance").to_numpy() ** 2 * (1 + 1e-12)  # a root squared may fall short
    found = np.sqrt(nearest_distances(_coordinates(asked), _coordinates(points), within))
    least = np.minimum(found, asked.column("distance").to_numpy())
    return asked.set_column(asked.column_names.index("distance"), "distance", pa.array(least))


def _tile_chooser(tiles: np.ndarray, outlines: np.ndarray, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send each point to the nearest tile, or to all others that begin within its distance."""
    low, high = outlines[:, :2], outlines[:, 2:]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                at = _coordinates(part)[:, None]
                away = np.maximum(0, np.maximum(low - at, at - high))
                away = np.sqrt((away * away).sum(2))
                if first:
                    row, tile = np.arange(len(at)), away.argmin(1)
                    distance = np.full(len(at), np.inf)
                else:
                    known = part.column("distance").to_numpy()
                    row, tile = np.nonzero((away <= known[:, None]) & (known[:, None] > 0) & (tiles != part.column("tile").to_numpy()[:, None]))
                    distance = known[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lat").take(pa.array(row)), part.column("lon").take(pa.array(row)), pa.array(tiles[tile], pa.int32()), pa.array(distance)],
                    ["lat", "lon", "tile", "distance"],
                )

    return choose


def _tiled(points: DataFrame, count: int) -> DataFrame:
    """``points`` with a ``tile``: strips with equally many points, each cut into as many tiles."""
    wanted = min(MOST_TILES, count // TILE_POINTS + 1)
    strips = int(wanted**0.5)
    shares = [i / strips for i in range(1, strips)]
    cuts = points.approxQuantile("lat", shares, 0.1 / strips) if shares else []

    def place(value, bounds):
        return F.size(F.filter(bounds, lambda cut: cut <= value))

    points = points.withColumn("strip", place(F.col("lat"), F.array(*map(F.lit, cuts)).cast("array<double>")))
    across = wanted // strips
    if across == 1:
        return points.withColumnRenamed("strip", "tile")
    shares = F.array(*(F.lit(i / across) for i in range(1, across)))
    # one row for each strip
    bounds = points.groupBy("strip").agg(F.percentile_approx("lon", shares, 100 * across).alias("bounds"))
    return points.join(F.broadcast(bounds), "strip").select("lat", "lon", (F.col("strip") * across + place(F.col("lon"), F.col("bounds"))).alias("tile"))


def distance_to_nearest(rows: DataFrame, others: DataFrame) -> DataFrame:
    """``rows`` plus ``distance``: how far the nearest of ``others`` is, in the units of ``lat`` and ``lon``.

    Exact for any distance; 0 where another row has the same coordinates, null
    if there are no others.  Both need ``lat`` and ``lon`` without nulls.  Rows
    with equal coordinates are searched for once.
    """
    spark = rows.sparkSession
    out = run_dir(spark, "nearest")
    points = spark.read.parquet(write_table(others.select("lat", "lon").distinct(), f"{out}/points"))
    count = points.count()
    if not count:
        return rows.withColumn("distance", F.lit(None).cast("double"))
    points = spark.read.parquet(write_table(_tiled(points, count), f"{out}/tiles"))
    sides = points.groupBy("tile").agg(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon")).toPandas().to_numpy(np.float64)
    tiles, outlines = sides[:, 0].astype(np.int32), sides[:, 1:]

    def search(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInArrow(_tile_chooser(tiles, outlines, first), FOUND)
        # tiles that nobody asks for give no rows
        return sent.groupBy("tile").cogroup(points.groupBy("tile")).applyInArrow(_search_tile, FOUND)

    near = spark.read.parquet(write_table(search(rows.select("lat", "lon").distinct(), True), f"{out}/near"))
    least = near.unionByName(search(near, False)).groupBy("lat", "lon").agg(F.min("distance").alias("distance"))
    return rows.join(least, ["lat", "lon"])
