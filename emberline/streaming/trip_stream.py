"""Streaming trip scoring: pickup files are scored as they land in a folder.

New ``*.csv`` files are picked up once each (the file source's offsets live in
the checkpoint, so a restart does not read a file again).  The model's
centres are read once, when the query starts, and inlined into the plan;
each trip with both coordinates gets the nearest centre, and a running count
per cluster is kept in the state store.  Each batch writes the totals to a folder
of its own, so a reader always finds a whole set: that of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.operators.clustering import assign
from emberline.operators.trips import typed_fields, with_coordinates
from emberline.sources.centers import Center
from emberline.sources.pickups import read_csv_folder_stream

COUNTS_OUT = "prediction int, count long, batch_id long"


def cluster_counts_stream(rows: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Running pickup count per cluster of a stream of typed trips."""
    scored = assign(with_coordinates(rows), centers)
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def start_scoring(
    spark: SparkSession,
    folder: str,
    centers: Sequence[Center],
    out: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score files landing in ``folder``; ``<out>/counts`` holds the totals after each batch."""
    counts = cluster_counts_stream(
        typed_fields(read_csv_folder_stream(spark, folder, max_files_per_trigger)), centers
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts/batch_id={batch_id}")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoints/scoring")
        .trigger(**(trigger or {"processingTime": "2 seconds"}))
        .start()
    )


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """The totals after the latest batch."""
    counts = spark.read.schema(COUNTS_OUT).parquet(f"{out}/counts")
    latest = counts.agg(F.max("batch_id").alias("batch_id"))
    return counts.join(F.broadcast(latest), "batch_id", "left_semi").select("prediction", "count")
