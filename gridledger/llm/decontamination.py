"""Finding benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sinks.workspace import checkpoint_root

WORDS_PER_SHINGLE = 5
CONTAINMENT = 0.8
# Signature rows up to this number (24 bytes each) are sent to every executor.
MOST_BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case, so changed punctuation and line breaks do not hide a passage."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, *lengths: int) -> Column:
    """The distinct 64-bit hashes of a text's shingles of each of ``lengths`` words; empty when it has too few words."""

    def hashed(words: Column, length: int) -> Column:
        last = F.size(words) - length
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))

    # Binding the words through a one-element array computes them once a text.
    return F.array_distinct(F.flatten(F.transform(
        F.array(words_of(text)), lambda words: F.concat(*[hashed(words, n) for n in lengths or (WORDS_PER_SHINGLE,)])
    )))


def item_signatures(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``item_id, size, needed, hash``: the MinHash signature of each item.

    Items fall into size classes by powers of two. A document may lack up to
    ``(1 - containment)`` of an item's shingles, so a signature of twice that
    number of smallest hashes, plus one, must share at least ``needed`` of them
    with any document that contains the item: no contained item is missed.
    The number is that of the largest item of the class, and no more than the
    item has.
    """
    class_top = F.pow(F.lit(2.0), F.ceil(F.log2("size"))).cast("int")
    spare = F.floor(class_top * (1 - containment) + 1e-9)
    missing = F.floor(F.col("size") * (1 - containment) + 1e-9)
    return (
        items.withColumn("length", F.least(2 * spare + 1, F.col("size")).cast("int"))
        .select(
            "item_id", "size", (F.col("length") - missing).cast("int").alias("needed"),
            F.explode(F.slice(F.array_sort("hashes"), F.lit(1), F.col("length"))).alias("hash"),
        )
    )


def contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    most_broadcast_rows: int = MOST_BROADCAST_ROWS,
) -> DataFrame:
    """``doc_id, item_id, containment`` for documents that hold at least that share of an item's shingles.

    The documents' shingles are first matched with the items' short MinHash
    signatures; only documents with enough matches are compared with all of an
    item's shingles. Signatures, and the ids of those documents, are broadcast
    when they are counted to be few and joined by hash otherwise. An item shorter than a shingle is a
    single one of its own length, which is then looked for as well. Texts
    without words hold nothing and are held by nothing. Repeated rows give one
    result; rows without an id are not reported.
    """
    checkpoint_root(documents.sparkSession)
    count = F.size(words_of(F.col("text")))
    short = benchmark.where(F.col("item_id").isNotNull() & count.between(1, words_per_shingle - 1)).select(count.alias("words")).distinct()
    lengths = (words_per_shingle, *sorted(r["words"] for r in short.collect()))
    own = F.when(count < words_per_shingle, F.array(F.xxhash64(words_of(F.col("text"))))).otherwise(shingle_hashes(F.col("text"), words_per_shingle))
    items = (
        benchmark.where(F.col("item_id").isNotNull() & (count > 0)).select("item_id", own.alias("hashes")).withColumn("size", F.size("hashes"))
    )
    signatures = item_signatures(items, containment)
    few = signatures.count() <= most_broadcast_rows
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    hashes = texts.select("doc_id", F.explode(shingle_hashes(F.col("text"), *lengths)).alias("hash"))
    candidates = (
        hashes.join(F.broadcast(signatures) if few else signatures, "hash")
        .groupBy("doc_id", "item_id", "needed").agg(F.count_distinct("hash").alias("found"))
        .where("found >= needed").select("doc_id", "item_id")
    ).checkpoint()
    # Few candidates are sent to where the texts are, so that only their texts move.
    named = candidates.select("doc_id").distinct()
    asked = texts.join(F.broadcast(named) if named.count() <= most_broadcast_rows else named, "doc_id", "left_semi")
    compared = candidates.join(items, "item_id").join(asked, "doc_id")
    shared = F.size(F.array_intersect("hashes", shingle_hashes(F.col("text"), *lengths)))
    return (
        compared.select("doc_id", "item_id", (shared / F.col("size")).alias("containment"))
        .where(F.col("containment") >= containment - 1e-9)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )


def without_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT, least_words: int = WORDS_PER_SHINGLE
) -> DataFrame:
    """The documents that hold no benchmark item; columns and other rows stay as they are.

    Items of fewer than ``least_words`` words remove nothing: an answer such as a
    city's name stands in many documents that have never seen the benchmark.
    """
    telling = benchmark.where(F.size(words_of(F.col("text"))) >= least_words)
    found = contained_items(documents, telling, containment).select("doc_id").distinct()
    return documents.join(found, documents["doc_id"] == found["doc_id"], "left_anti")
