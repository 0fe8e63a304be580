"""Near-duplicate embeddings by hashing to points of the E8 lattice.

Each table projects a vector at random onto two spaces of eight dimensions and
rounds both to the nearest point of the E8 lattice, the densest packing there;
the two points name the vector's cell.  Vectors at a small angle share a cell
or lie in neighbouring ones, so each vector looks up its own cell and the
likeliest neighbours, in several tables.  Whatever is found is verified by the
cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.components import connected_components
from emberline.llm.frames import ODD, materialize

#: Size of a lattice cell; vectors have length one.
CELL = 0.7
#: At a cosine of 0.93 one table finds about four pairs in five, so six miss one in ten thousand.
TABLES = 6
#: Cells that a vector looks up in each table.
PROBES = 32
#: Neighbours of each lattice point that take part in choosing the cells.
NEAR = 9


def _minimal_vectors() -> np.ndarray:
    """The 240 neighbours of a lattice point, in half units."""
    pairs = [np.bincount(ij, s, 8) * 2 for ij in combinations(range(8), 2) for s in product((1, -1), repeat=2)]
    halves = [s for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array([*pairs, *halves], np.int64)


STEPS = _minimal_vectors()


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point to every row of eight coordinates, in half units."""
    best, least = None, None
    for shift in (0.0, 0.5):
        point = np.rint(x - shift)
        gap = x - shift - point
        odd = point.sum(axis=1) % 2 != 0
        worst = np.abs(gap).argmax(axis=1)
        point[odd, worst[odd]] += np.where(gap[odd, worst[odd]] >= 0, 1, -1)
        point += shift
        far = ((x - point) ** 2).sum(axis=1)
        best = point if best is None else np.where((far < least)[:, None], point, best)
        least = far if least is None else np.minimum(far, least)
    return (2 * best).astype(np.int64)


def _key(points: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of every row of whole numbers."""
    key = np.full(points.shape[:-1], salt + 1, np.uint64)
    for i in range(points.shape[-1]):
        key = (key ^ points[..., i].astype(np.uint64)) * ODD
        key ^= key >> np.uint64(32)
    return key


def cells(unit: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every unit vector in a table, and the cells it looks up, its own first."""
    plane = np.random.default_rng([table, unit.shape[1]]).standard_normal((unit.shape[1], 16)) / 8**0.5
    x = unit @ plane / CELL
    options = []
    for part in (x[:, :8], x[:, 8:]):
        home = nearest_points(part)
        rest = part - home / 2
        far = 2 - rest @ STEPS.T
        near = np.argpartition(far, NEAR, axis=1)[:, :NEAR]
        points = np.concatenate([home[:, None], home[:, None] + STEPS[near]], axis=1)
        options.append((points, np.concatenate([np.zeros((len(x), 1)), np.take_along_axis(far, near, 1)], axis=1)))
    (a, far_a), (b, far_b) = options
    total = (far_a[:, :, None] + far_b[:, None]).reshape(len(x), -1)
    chosen = np.argsort(total, axis=1, kind="stable")[:, :PROBES]
    i, j = np.divmod(chosen, NEAR + 1)
    keys = _key(np.concatenate([np.take_along_axis(a, i[..., None], 1), np.take_along_axis(b, j[..., None], 1)], axis=2), table)
    return keys[:, 0], keys


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Two vectors of equal length and label are linked if their cosine is at
    least ``cosine``.  ``n_links`` counts the other vectors a vector is linked
    to, ``component_id`` is the smallest id reachable over links, and ``kept``
    says whether that is its own.  Equal vectors are compared once, however
    many there are.  Vectors that are null, zero or hold null, infinite or
    undefined numbers, and those without a label, link with nothing.  An empty
    table gives no rows; a null id is never the smallest of its links.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    sound = F.coalesce(sound & F.col("label").isNotNull(), F.lit(False))
    rows = rows.withColumn("group", F.when(sound, F.xxhash64("label", F.size("vector"))))
    classes = materialize(
        rows.where("group is not null").groupBy("group", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id is not null"), "vector-classes"
    )

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "id"))
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            flat, starts = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                for at in np.array_split(some := np.flatnonzero(sizes == size), len(some) // 2048 + 1):
                    x = flat[starts[at][:, None] + np.arange(size)]
                    x = x / np.abs(x).max(axis=1)[:, None]
                    x /= np.linalg.norm(x, axis=1)[:, None]
                    for table in range(TABLES):
                        home, probes = cells(x, table)
                        salted = groups[at].astype(np.uint64) * ODD
                        n = probes.shape[1]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array((probes ^ salted[:, None]).ravel().view(np.int64)), pa.array(np.repeat(ids[at], n)), pa.array(np.tile(np.arange(n) == 0, len(at)))],
                            ["cell", "id", "home"],
                        )

    visits = classes.mapInArrow(hash_all, "cell long, id long, home boolean")
    pairs = (
        visits.where("home").select("cell", F.col("id").alias("a")).join(visits.select("cell", F.col("id").alias("b")), "cell").where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )
    ends = [classes.select(F.col("id").alias(c), F.col("vector").alias(f"{c}_vector"), "group", F.col("copies").alias(f"{c}_copies")) for c in "ab"]
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)
    similarity = dot("a_vector", "b_vector") / F.sqrt(dot("a_vector", "a_vector")) / F.sqrt(dot("b_vector", "b_vector"))
    links = materialize(
        pairs.join(ends[0], "a").join(ends[1].drop("group"), "b").where(similarity >= cosine).select("a", "b", "a_copies", "b_copies"), "vector-links"
    )
    counts = links.select(F.col("a").alias("id"), F.col("b_copies").alias("n")).unionByName(links.select(F.col("b").alias("id"), F.col("a_copies").alias("n")))
    counts = counts.groupBy("id").agg(F.sum("n").alias("others"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    judged = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        "group", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    out = rows.join(judged, ["group", "vector"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
