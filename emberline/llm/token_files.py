"""Token ids as Parquet files that allow selective reads.

Each row holds one document's ids as a list of integers beside its metadata.
Files are in ascending id order, so their row groups and page indexes let a
reader skip to a range of documents, and the metadata columns can be read
without the ids.  Ids, lengths and starts are dictionary or delta encoded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.frames import id_and_text, slices
from emberline.llm.tokens import encoder, tokenizer_json

COLUMNS = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> str:
    """Encode every text, close it with ``end_id``, and write the ids to a new folder ``path``.

    Null and empty texts hold the end alone; rows with null ids come first, and
    rows with equal ids stand side by side.  ``tokenizer`` is the path of a
    tokenizer file.  ``row_group_bytes`` and ``page_bytes`` set how much a
    selective read has to fetch at least.
    """
    source = tokenizer_json(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, done = encoder(source), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            coded, ends = words.encode(batch.column("text"), end_id)
            size = np.diff(ends)
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(coded.view(np.int32)))
            columns = [batch.column("doc_id"), pa.array(np.full(len(size), part, np.int32)), pa.array(done + ends[:-1]), pa.array(size.astype(np.int32)), ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "part_start", "n_tokens", "ids"])
            done += int(ends[-1])

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    options = {
        "parquet.writer.version": "v2",  # delta encoding where a dictionary does not pay
        "parquet.enable.dictionary": "true",
        "parquet.block.size": str(row_group_bytes),
        "parquet.page.size": str(page_bytes),
        "parquet.dictionary.page.size": str(1 << 20),
    }
    ordered.mapInArrow(encode, COLUMNS).write.options(**options).parquet(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder with ``start``, the number of ids in all documents before each."""
    rows = spark.read.schema(COLUMNS).parquet(path)
    # one row for each file that was written, so a running total over them stays small
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("long").alias("n_tokens"), "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers, in place of ``ids``."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy().astype(np.int64)
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False)).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")
