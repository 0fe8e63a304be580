"""Connected components of a large graph by repeated star contraction.

Every step replaces each node's links by links to the smallest node it knows.
Chains halve, groups turn into stars around their smallest member, and the
loop ends when only stars are left.  A node with very many links is never
gathered in one place: minima are aggregated before they are shuffled, and
joins on a hot node are left to Spark's skew handling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import materialize


def local_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest node of its group)`` that connect what the links ``a``-``b`` connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        # hook the roots, not only the ends, so whole groups move at once
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new[new], new):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hi, lo = local_stars(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
        yield pa.RecordBatch.from_arrays([pa.array(hi), pa.array(lo)], ["hi", "lo"])


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link to another node.

    ``links`` has two long columns, one undirected link per row; repeated links
    and links of a node to itself do no harm.  ``component`` is the smallest
    node that can be reached.  No links give no rows.
    """
    a, b = links.columns
    stars = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("hi"), F.col(b).alias("lo"))
    stars = materialize(stars.mapInArrow(_contract, "hi long, lo long").distinct(), "stars")
    while not _only_stars(stars):
        both = stars.unionByName(stars.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least"))
        # larger neighbours move to the smallest node in reach
        large = (
            both.join(least, "hi")
            .where(F.col("lo") > F.col("hi"))
            .select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo"))
            .distinct()
        )
        # then smaller neighbours do
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (
            large.join(least, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))).alias("s"))
            .select("s.hi", "s.lo")
            .where(F.col("hi") != F.col("lo"))
            .distinct()
        )
        stars = materialize(small, "stars")
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )


def _only_stars(stars: DataFrame) -> bool:
    """Whether every node points to one centre, and no centre points on."""
    ends = stars.select(F.col("hi").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        stars.select(F.col("lo").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    per_node = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return per_node.where((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("into") > 0))).isEmpty()
