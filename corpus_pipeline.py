"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of input tables.  All but the last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import compression_quality, decontamination, packing, repeated_passages, simhash_dedup
from emberline.llm.frames import materialize
from emberline.session import read_table

#: Shorter repeats than this, about thirty words, are left in the texts: quotes, greetings, notices.
PASSAGE_BYTES = 160


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier does not reject."""
    model = compression_quality.fit(docs, read_table(spark, folder, "labels"))
    return compression_quality.keep_good(docs, model, least=0.3)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row that rises with the ids, and the name of that column.

    Ids that are all there and differ are such numbers themselves.  Ids may also
    repeat or be missing, as when a document is delivered twice; then new
    numbers are written with the rows, so that they stay the same, and rows
    without an id come last.
    """
    row = _free_name(docs, "row")
    count = docs.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if count.rows == count.ids:
        return docs.withColumn(row, F.col("doc_id").cast("long")), row
    by_id = F.col("doc_id").asc_nulls_last()
    ordered = docs.repartitionByRange(by_id, F.xxhash64("text")).sortWithinPartitions(by_id, F.xxhash64("text"))
    return materialize(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Texts without words resemble each other but are no copies of anything; they
    go as one group too, since nothing can be learned from them.
    """
    rows, row = _numbered(docs)
    groups = simhash_dedup.near_duplicate_groups(rows, shingle=3, max_bits=2, id_col=row)
    return rows.join(groups.where("doc_id != component_id").select(F.col("doc_id").alias(row)), row, "left_anti").select(docs.columns)


def _whole_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the bytes that were kept, without the characters that were cut in two."""
    for batch in batches:
        texts = [b.decode("utf-8", "ignore") for b in batch.column("kept").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that an earlier one holds; those with nothing left go."""
    rows, row = _numbered(docs)
    rest = _free_name(docs, "rest")
    kept = repeated_passages.without_repeats(rows, depth=PASSAGE_BYTES, id_col=row).where("n_removed > 0")
    changed = kept.select("doc_id", "kept").mapInArrow(_whole_characters, "doc_id long, text string")
    joined = rows.join(changed.select(F.col("doc_id").alias(row), F.col("text").alias(rest)), row, "left")
    joined = joined.where(F.col(rest).isNull() | (F.trim(rest) != ""))
    columns = {"text": F.coalesce(rest, "text"), "n_chars": F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(F.length(rest))}
    return joined.select(*(columns.get(c, F.col(c)).alias(c) for c in docs.columns))


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_test_items(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 1024 tokens."""
    return packing.pack(docs, length=1024, end_id=0)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each result written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
