"""Mixing sources to target weights in blocks of equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.joins import spread_join
from gridledger.sinks.workspace import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 32
DOCUMENTS_PER_SHARD = 2_000
SEED = 17


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """Sources with their place in code point order, NULL last.

    Ranges of sources are counted first, so no task sorts them all.
    """
    sliced = sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("slice", F.spark_partition_id()).checkpoint()
    sizes = sliced.groupBy("slice").agg(F.count("*").alias("n"))
    before = sizes.select("slice", (F.sum("n").over(Window.orderBy("slice")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("slice").orderBy(F.col("source").asc_nulls_last()))
    return sliced.withColumn("place", within).join(before, "slice").withColumn(
        "place", F.col("place") + F.col("before") - 1
    ).drop("slice", "before")


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_repeats: float = MOST_REPEATS
) -> DataFrame:
    """Adds ``target``, the words to take, to ``sources`` with ``source, source_size``.

    Sources in code point order (NULL last) weigh ``weights`` in turn and
    divide ``share`` times all words between them. A target stops at
    ``most_repeats`` times its source's size and the excess goes to the others
    by weight, until none is above. Each round fixes the sources above their
    limit and needs only three sums from the cluster.
    """
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = _ranked(sources).select(
        "source", "source_size",
        turn[(F.col("place") % len(weights)).cast("int")].alias("weight"),
        (F.col("source_size") * F.lit(float(most_repeats))).alias("limit"),
    ).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    wanted, rate, full = min(share, most_repeats) * total, 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(rate) >= F.col("limit")
        taken, open_weight, count = weighed.agg(
            F.sum(F.when(at_limit, F.col("limit"))), F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)
        ).first()
        if count == full or not open_weight:
            break
        rate, full = (wanted - (taken or 0.0)) / open_weight, count
    return weighed.withColumn("target", F.least("limit", F.col("weight") * F.lit(rate))).drop("limit", "weight")


def apportion(shards: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``quota``, whole blocks to take, to shards with ``source, shard, shard_size, source_size, target``.

    Blocks go one by one to the source, and within it to the shard, with the
    highest quotient ``share / (2 * blocks so far + 1)`` (Sainte-Laguë). Giving
    blocks to sources while a quotient is worth half a block or more rounds
    every target to whole blocks, so no source waits for another. Within a
    source all but the last few blocks follow from rounding each shard's exact
    share; the quotients next in line settle the rest.
    """
    whole = F.round(F.col("target") / block_words)
    share = F.try_divide(F.col("target") * F.col("shard_size"), F.col("source_size") * F.lit(float(block_words)))
    shards = shards.withColumn("share", F.coalesce(share, F.lit(0.0))).withColumn("quota", F.floor(F.col("share") + 0.5))
    source = Window.partitionBy("source")
    missing = whole - F.sum("quota").over(source)
    gains = F.row_number().over(source.orderBy(F.desc(F.col("share") / (2 * F.col("quota") + 1)), "shard"))
    losses = F.row_number().over(source.orderBy(F.expr("IF(quota = 0, double('inf'), share / (2 * quota - 1))"), "shard"))
    return (
        shards.withColumn("missing", missing).withColumn("gain", gains).withColumn("loss", losses)
        .withColumn("quota", (
            F.col("quota") + (F.col("gain") <= F.col("missing")).cast("int") - (F.col("loss") <= -F.col("missing")).cast("int")
        ).cast("long"))
        .drop("missing", "gain", "loss", "share")
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_repeats: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row: the words a weighted mix takes of it.

    Each source's documents are dealt to shards, laid end to end in an order
    drawn by ``seed``, and cut into blocks of ``block_words`` words. A shard's
    quota of blocks takes every block as often as it fits and the rest from
    the front, so most documents are taken whole, ``taken / size`` times, and
    at most one per shard in part. Large sources have many shards, so no task
    holds a source. NULL texts have size 0 and are taken 0 times; repeated rows
    count as often as they occur.
    """
    checkpoint_root(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"))
    sized = sized.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "content")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, share, most_repeats)
    # NULL is a source of its own; equality joins need a value for it.
    named = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    shard_counts = sources.select(named.alias("source"), F.ceil(F.col("documents") / DOCUMENTS_PER_SHARD).alias("shards"))
    dealt = spread_join(sized.withColumn("source", named), shard_counts, ["source"], ["turn"]).withColumn(
        "shard", F.pmod(F.xxhash64("turn"), "shards")
    ).drop("shards")
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards.join(targets.withColumn("source", named), "source"), block_words)
    order = Window.partitionBy("source", "shard").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("before", F.sum("size").over(order) - F.col("size"))
    blocks = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    rounds = F.floor(F.col("quota") / blocks)
    front = (F.col("quota") - rounds * blocks) * block_words - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(front, F.col("size")))
    return placed.join(quotas, ["source", "shard"]).select(
        "doc_id", "size", "source_size", "target",
        F.least(taken, F.floor(F.col("size") * most_repeats)).cast("long").alias("taken"),
        "content",
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its word number ``count``, spacing kept."""
    pattern = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), count.cast("string"), F.lit("}+"))
    return F.call_function("regexp_extract", text, pattern, F.lit(0))


def mixed_documents(documents: DataFrame, **mix) -> DataFrame:
    """The mix itself: each document as often as it is taken, a last partial repeat cut after a whole word.

    Columns are those of ``documents``. Takes the parameters of ``mix_sources``.
    """
    plan = mix_sources(documents, **mix).where("taken > 0").groupBy("doc_id", "content").agg(
        F.first("size").alias("size"), F.max("taken").alias("taken")
    )
    names = documents.columns
    inner = documents.select(F.struct("*").alias("row"))
    keyed = inner.select("row", F.col("row.doc_id").alias("id"), F.xxhash64("row.text").alias("key"))
    chosen = keyed.join(plan, keyed["id"].eqNullSafe(plan["doc_id"]) & (keyed["key"] == plan["content"]))
    copies = chosen.select(
        "row", F.explode(F.expr("transform(sequence(0L, ceil(taken / size) - 1), i -> least(size, taken - i * size))")).alias("words"), "size"
    )

    text = F.when(F.col("words") < F.col("size"), first_words(F.col("row.text"), F.col("words"))).otherwise(F.col("row.text"))
    return copies.withColumn("text", text).select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in names])
