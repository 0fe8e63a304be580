"""Sharded record streams: the record envelope and record-level operators.

A record is what a sharded stream delivers: ``seq`` (sequence number within
its shard), ``shard_id``, ``arrival_ts`` (when the stream accepted it),
``partition_key`` (the producer's key) and the opaque ``data`` payload.  A
record is identified by ``(shard_id, seq)``; a consumer restart redelivers
records, and those copies are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.timecols import parse_duration_micros

RECORD_KEY = ["shard_id", "seq"]

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard_id", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Start positions a stored consumer checkpoint may hold instead of a seq.
TRIM_HORIZON = "TRIM_HORIZON"
LATEST = "LATEST"
SHARD_END = "SHARD_END"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per distinct record ``(shard_id, seq)``, dropping redelivered copies.

    Producer retries carry a new seq and stay separate records.  The
    aggregation is partial on the map side, so copies inside a partition are
    merged before the shuffle on the (high-cardinality) record key.
    """
    return records.dropDuplicates(RECORD_KEY)


def lease_start_positions(leases: DataFrame, app_name: str) -> DataFrame:
    """Per shard, where the consumer ``app_name`` resumes.

    Returns ``shard_id, after_seq, read_all``: a decimal checkpoint resumes
    after that seq, ``TRIM_HORIZON`` reads the whole shard, and ``LATEST`` or
    ``SHARD_END`` read nothing already stored (``after_seq`` and ``read_all``
    both false/null).
    """
    cp = F.col("checkpoint")
    return leases.where(F.col("app_name") == F.lit(app_name)).select(
        "shard_id",
        F.when(cp.rlike(r"\A[0-9]+\z"), cp.try_cast("bigint")).alias("after_seq"),
        (cp == F.lit(TRIM_HORIZON)).alias("read_all"),
    )


def records_to_resume(records: DataFrame, leases: DataFrame, app_name: str) -> DataFrame:
    """Records a restarted consumer still has to process, one per distinct record.

    A shard with no lease row for the application starts at the tip, so none
    of its stored records are read.  The planner chooses the join by the
    measured size of the leases.
    """
    joined = records.join(lease_start_positions(leases, app_name), on="shard_id", how="inner")
    todo = joined.where(
        F.col("read_all") | (F.col("after_seq").isNotNull() & (F.col("seq") > F.col("after_seq")))
    )
    return distinct_records(todo.select(*ENVELOPE_COLUMNS))


def advanced_leases(processed: DataFrame, leases: DataFrame, app_name: str) -> DataFrame:
    """New lease rows for ``app_name``: each shard's highest processed seq.

    Shards without processed records keep their stored checkpoint.
    """
    highest = processed.groupBy("shard_id").agg(F.max("seq").alias("max_seq"))
    own = leases.where(F.col("app_name") == F.lit(app_name))
    return own.join(highest, on="shard_id", how="left").select(
        "lease_key",
        "app_name",
        "shard_id",
        F.coalesce(F.col("max_seq").cast("string"), F.col("checkpoint")).alias("checkpoint"),
        F.when(F.col("max_seq").isNotNull(), F.current_timestamp())
        .otherwise(F.col("checkpoint_ts"))
        .alias("checkpoint_ts"),
        "lease_owner",
        "lease_counter",
    )


def read_record_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of records landing as Parquet files in ``folder``.

    ``folder`` may be a pattern.  The envelope schema is declared, never inferred.  Every file is one
    input split, so shards are read in parallel by the file source's tasks.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


#: A fetch reads a slice of this length.
SLICE = "2 seconds"


def records_by_batch(records: DataFrame, fetches: DataFrame, length: str = SLICE) -> DataFrame:
    """Each distinct record with ``batches``, the ascending ends of all batches that read it (empty if none did).

    A row of ``fetches`` says that the batch ``batch_end`` read the records of
    ``shard_id`` that arrived in ``[slice_end - length, slice_end)``.  Slices may
    lie anywhere, so both sides are matched by the steps of ``length`` that
    they touch, which are at most two for a slice.
    """
    size = parse_duration_micros(length)
    end = F.unix_micros("slice_end")
    steps = F.array_distinct(F.array(F.floor((end - size) / size), F.floor((end - 1) / size)))
    slices = fetches.select(F.col("shard_id").alias("shard"), end.alias("until"), "batch_end", F.explode(steps).alias("step"))
    found = distinct_records(records).withColumn("at", F.unix_micros("arrival_ts"))
    inside = (F.col("shard") == F.col("shard_id")) & (F.col("step") == F.floor(F.col("at") / size)) & (F.col("at") < F.col("until")) & (F.col("at") >= F.col("until") - size)
    columns = [F.first(c).alias(c) for c in records.columns if c not in RECORD_KEY]
    read = found.join(slices, inside, "left").groupBy(*RECORD_KEY).agg(*columns, F.sort_array(F.collect_set("batch_end")).alias("batches"))
    return read.select(*records.columns, "batches")


def read_lag(read: DataFrame) -> DataFrame:
    """``shard_id, batch_end, records, reread, max_lag_us`` from :func:`records_by_batch`.

    ``records`` counts what no earlier batch had read and ``reread`` the rest;
    the lag is the longest time from arrival to batch among the former.  What no
    batch read is counted with a null ``batch_end``.
    """
    each = read.select("shard_id", "arrival_ts", F.posexplode_outer("batches").alias("place", "batch_end"))
    new = F.coalesce(F.col("place"), F.lit(0)) == 0
    lag = F.unix_micros("batch_end") - F.unix_micros("arrival_ts")
    return each.groupBy("shard_id", "batch_end").agg(
        F.count_if(new).alias("records"), F.count_if(~new).alias("reread"), F.max(F.when(new, lag)).alias("max_lag_us")
    )
