"""Pickup CSV exports: which files of a folder are read, and their lines as fields.

A folder of pickup exports is read the way Spark's file sources read it:
only files whose name matches ``*.csv`` exactly (case counts) are taken, and
names starting with ``_`` or ``.`` are hidden.  Re-uploaded copies such as
``... (1).csv`` are ordinary matches and are read too.  Empty lines are
skipped; header lines are data.

Two inputs are supported: a table of lines (``line_id, file_name, line_no,
text``), one row per line of each file, and a real folder of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.tripfields import FIELD_NAMES, FIELD_SCHEMA, csv_fields

CSV_GLOB = "*.csv"


def is_visible_csv(file_name: Column) -> Column:
    """True for a file name matched by ``*.csv`` and not hidden by ``_`` or ``.``."""
    return (
        file_name.endswith(".csv")
        & ~file_name.startswith("_")
        & ~file_name.startswith(".")
    )


def csv_lines(lines: DataFrame) -> DataFrame:
    """The lines of visible CSV files that are not empty."""
    return lines.where(is_visible_csv(F.col("file_name")) & (F.col("text") != F.lit("")))


def csv_rows(lines: DataFrame) -> DataFrame:
    """One row per read line: ``line_id, file_name, line_no, text, _c0.._c3``."""
    # ``inline`` of the one-element array yields the four fields as columns;
    # predicates on them stay above the generator, so each line is tokenized once.
    return csv_lines(lines).select(
        "line_id", "file_name", "line_no", "text", F.inline(F.array(csv_fields(F.col("text"))))
    )


def _file_name() -> Column:
    """The name of the file that a row comes from; Spark's metadata has it percent-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.csv`` file of ``folder`` as four positional text columns.

    A declared schema (no inference); ``file_name`` comes from the file
    metadata.  Spark's CSV reader applies the same quoting rules as
    :func:`csv_rows`.
    """
    df = (
        spark.read.schema(FIELD_SCHEMA)
        .option("header", "false")
        .option("escape", '"')
        .option("pathGlobFilter", CSV_GLOB)
        .csv(folder)
    )
    return df.select(_file_name(), *FIELD_NAMES)


def read_csv_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of ``*.csv`` files as they land in ``folder``.

    Each new file is picked up once; the source's offsets live in the
    query's checkpoint, so a restart does not read a file again.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", CSV_GLOB)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(folder).where(F.col("value") != F.lit(""))
    return lines.select(
        _file_name(),
        F.inline(F.array(csv_fields(F.col("value")))),
    )


TRIP_FIELD_NAMES = {"_c0": "dt", "_c1": "lat", "_c2": "lon", "_c3": "base"}


def named_fields(rows: DataFrame) -> DataFrame:
    """Positional CSV columns renamed to ``dt, lat, lon, base`` (still text)."""
    return rows.withColumnsRenamed(TRIP_FIELD_NAMES)


def repeated_files(lines: DataFrame) -> DataFrame:
    """The visible CSV files whose content repeats another's: ``file_name, first_name, files, lines``.

    Files repeat each other if they hold the same lines at the same line
    numbers, each as often.  A file's content is told by sums of its lines'
    hashes, which do not depend on order: each task adds up its share, so no
    task needs a whole file, and lines that come twice count twice.
    """
    digests = [F.sum(F.xxhash64("line_no", "text", F.lit(i)).cast("decimal(20,0)")).alias(f"digest{i}") for i in range(2)]
    files = lines.where(is_visible_csv(F.col("file_name"))).groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), *digests)
    same = Window.partitionBy("lines", "digest0", "digest1")
    found = files.select("file_name", F.min("file_name").over(same).alias("first_name"), F.count(F.lit(1)).over(same).alias("files"), "lines")
    return found.where(F.col("files") > 1)
