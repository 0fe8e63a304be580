"""Corpus jobs over a folder of tables: each reads its table whole and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (
    compression_quality,
    context_tree_lm,
    decontamination,
    language_id,
    lattice_dedup,
    license_scan,
    packing,
    phrase_mining,
    repeated_passages,
    simhash_dedup,
    token_alignment,
    token_files,
    url_filter,
)
from emberline.session import read_table, run_dir


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id in decimal."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, max_bits=2)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a model of nine tenths of them."""
    scored = context_tree_lm.score_texts(read_table(spark, folder, "documents"), _fold(10) != 0)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read the files back and sum up each document's ids."""
    path = token_files.write_token_files(read_table(spark, folder, "documents"), run_dir(spark, "token-files"), end_id=2)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of at least 0.93."""
    return lattice_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow or block by their addresses."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = compression_quality.fit(docs, read_table(spark, folder, "labels").where(_fold(5) != 0))
    scored = compression_quality.score_quality(docs, model)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), length=1024, end_id=0)


def contained_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles that they hold."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte passages that earlier ones hold."""
    kept = repeated_passages.without_repeats(read_table(spark, folder, "documents"), depth=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that the documents mention."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document."""
    aligned = token_alignment.align_texts(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify_languages(docs, language_id.learn_languages(docs, _fold(4) != 2))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted", "bits")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return phrase_mining.mine_phrases(read_table(spark, folder, "documents"), longest=4, least=30, top=2000)
