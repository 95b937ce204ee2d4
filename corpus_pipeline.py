"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on;
``run`` stores every stage's result and reads it back as the next one's input,
so a lost executor costs at most one stage. The last stage returns where each
document lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.llm import jobs
from gridledger.llm.decontamination import without_benchmark_items
from gridledger.llm.mixing import mixed_documents
from gridledger.llm.near_duplicates import keep_one_per_group
from gridledger.llm.token_files import read_token_files, token_spans, vocabulary_path, write_token_files
from gridledger.llm.toxicity import without_toxic
from gridledger.sinks.workspace import run_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go; the grammar is learned from the labelled documents of ``folder``."""
    return without_toxic(docs, jobs.learn_toxicity(spark, folder))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays."""
    return keep_one_per_group(docs, words_per_shingle=4, distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_benchmark_items(docs, jobs.read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document is repeated, kept, cut or left out so that sources reach their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files in document order, and where each document lies in them."""
    path = run_folder(spark, "pipeline_tokens")
    write_token_files(docs, path, vocabulary_path(jobs.WORD_VOCABULARY))
    return token_spans(read_token_files(spark, path, docs.schema["doc_id"].dataType))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    root = run_folder(spark, "pipeline")
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
