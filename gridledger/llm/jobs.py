"""Runnable corpus jobs: each takes ``(spark, folder)`` and runs one operator over a whole table.

``folder`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<name>.parquet``. Model jobs learn from one part of the labels and report
which documents were held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import byte_pairs, decontamination, fingerprints, mixing, near_duplicates, page_text
from gridledger.llm import personal_data, quality, secret_scan, token_files, toxicity
from gridledger.sinks.workspace import run_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _remainder(parts: int) -> Column:
    """Deals documents to ``parts`` by the CRC-32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = _remainder(3) == 1
    model = quality.learn_quality(documents, labels.where(~held_out))
    return _scored(documents, held_out, quality.quality("text", model))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.scan_secrets(read(spark, folder, "documents"))


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "token_output")
    documents = read(spark, folder, "documents")
    token_files.write_token_files(documents, path, token_files.vocabulary_path(WORD_VOCABULARY))
    return token_files.token_spans(token_files.read_token_files(spark, path, documents.schema["doc_id"].dataType))


def learn_toxicity(spark: SparkSession, folder: str) -> toxicity.Grammar:
    """The grammar that both the report and the pipeline use; every fifth label stays unseen."""
    return toxicity.learn_grammar(read(spark, folder, "documents"), read(spark, folder, "labels").where(_remainder(5) != 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    score = toxicity.toxicity("text", learn_toxicity(spark, folder))
    return _scored(read(spark, folder, "documents"), _remainder(5) == 0, score)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_sources(read(spark, folder, "documents")).drop("content")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"), words_per_shingle=4, distance=4)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    return fingerprints.edited_fingerprints(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_digest(read(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return page_text.extract_pages(read(spark, folder, "pages"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return byte_pairs.round_trip_digest(read(spark, folder, "documents"), token_files.vocabulary_path(BYTE_VOCABULARY))
