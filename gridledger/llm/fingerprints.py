"""128-bit SimHash fingerprints built and searched with column functions only."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.sinks.workspace import checkpoint_root

HALVES = 2
BITS = 64 * HALVES
# Sixteen-bit counters, four to a long: bit j of each 16-bit group goes to counter column j.
LANES = 0x0001000100010001
COUNTED_TOGETHER = 4096
HEAVIEST = 15


def _bits(votes: Sequence[Column], total: Column) -> Column:
    """The long whose bit ``i`` is set when ``votes[i]`` is over half of ``total``."""
    out = F.lit(0).cast("long")
    for i, vote in enumerate(votes):
        bit = 1 << i if i < 63 else -(1 << 63)
        out = out.bitwiseOR(F.when(vote * 2 > total, F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return out


def fingerprint_texts(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys``, then ``high`` and ``low``, the halves of each text's fingerprint.

    Every distinct lower-case word votes on each bit with the bits of its hash
    and a weight that grows with its length (up to 15), so that function words
    count for little. Votes are summed four to a long, over at most 4,096
    words at a time so that no counter overflows. Equal texts have equal
    fingerprints. Rows must be distinct in ``keys``; rows that repeat them
    would vote together. Texts without words get zero.
    """
    words = F.array_distinct(F.split(F.lower(F.col(text)), r"[\x09-\x0D\x20]+"))
    terms = texts.select(*keys, F.posexplode(words).alias("place", "term"))
    weight = F.least(F.length("term"), F.lit(HEAVIEST)).cast("long")
    hashed = terms.select(
        *keys, F.shiftright("place", 12).alias("part"), weight.alias("weight"),
        *[F.xxhash64("term", F.lit(h)).alias(f"hash{h}") for h in range(HALVES)],
    )
    counters = hashed.groupBy(*keys, "part").agg(
        F.sum("weight").alias("weight"),
        *[
            F.sum(F.shiftrightunsigned(f"hash{h}", j).bitwiseAND(F.lit(LANES)) * F.col("weight")).alias(f"c{h}_{j}")
            for h in range(HALVES) for j in range(16)
        ],
    )

    def vote(half: int, bit: int) -> Column:
        lane = F.shiftrightunsigned(f"c{half}_{bit % 16}", 16 * (bit // 16)).bitwiseAND(F.lit(0xFFFF))
        return F.sum(lane).alias(f"v{half}_{bit}")

    votes = counters.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), *[vote(h, b) for h in range(HALVES) for b in range(64)]
    )
    high, low = (_bits([F.col(f"v{h}_{b}") for b in range(64)], F.col("weight")) for h in range(HALVES))
    return votes.select(*keys, high.alias("high"), low.alias("low"))


def hexadecimal(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def differing_bits(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Bits in which two fingerprints, given as ``(high, low)``, differ."""
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b)), F.lit(0))


def likeness(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """The cosine similarity that two fingerprints suggest, 0 when they are unrelated."""
    angle = differing_bits(a, b) * F.lit(3.141592653589793 / BITS)
    return F.greatest(F.lit(0.0), F.cos(angle))


def permuted_blocks(high: Column, low: Column, radius: int, shared: int = 2) -> Column:
    """Hashes of every choice of ``shared`` blocks out of ``radius + shared``.

    Fingerprints within ``radius`` bits differ in at most that many blocks, so
    they agree on at least one choice; each choice is the leading key of one
    permuted table.
    """
    blocks = radius + shared
    bounds = [round(BITS * i / blocks) for i in range(blocks + 1)]
    text = F.concat(F.lpad(F.bin(high), 64, "0"), F.lpad(F.bin(low), 64, "0"))
    parts = [F.substring(text, a + 1, b - a) for a, b in zip(bounds, bounds[1:])]
    return F.array(*[F.xxhash64(F.lit(n), *[parts[i] for i in c]) for n, c in enumerate(combinations(range(blocks), shared))])


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 6) -> DataFrame:
    """``query_high, query_low, high, low, distance`` for all fingerprints within ``radius`` bits of a query.

    Both sides hold each fingerprint once, as ``high, low``. Only
    fingerprints that share a permuted block table's key are compared, and the
    exact distance decides.
    """
    filed = fingerprints.select("high", "low", F.explode(permuted_blocks(F.col("high"), F.col("low"), radius)).alias("key"))
    asked = queries.select(
        F.col("high").alias("query_high"), F.col("low").alias("query_low"),
        F.explode(permuted_blocks(F.col("high"), F.col("low"), radius)).alias("key"),
    )
    distance = differing_bits([F.col("query_high"), F.col("query_low")], [F.col("high"), F.col("low")])
    return (
        asked.join(filed, (asked["key"] == filed["key"]) & (distance <= radius))
        .select("query_high", "query_low", "high", "low", distance.alias("distance")).distinct()
    )


def _followers(documents: DataFrame) -> DataFrame:
    """``doc_id, next_id, quarter``: each id's successor (the first after the last) and how much it lends.

    Ids are ordered within ranges; only the first id of each range is ordered
    across them. The stored ranges keep both steps on the same cut.
    """
    sizes = documents.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 4)).alias("quarter"))
    ranged = sizes.repartitionByRange("doc_id").withColumn("slice", F.spark_partition_id()).checkpoint()
    firsts = ranged.groupBy("slice").agg(F.min("doc_id").alias("first"))
    everything = Window.orderBy("slice")
    after = firsts.select(
        "slice",
        F.coalesce(F.lead("first").over(everything), F.min("first").over(Window.partitionBy())).alias("next_slice"),
    )
    follower = F.lead("doc_id").over(Window.partitionBy("slice").orderBy("doc_id"))
    return ranged.withColumn("next_id", follower).join(F.broadcast(after), "slice").select(
        "doc_id", F.coalesce("next_id", "next_slice").alias("next_id"), "quarter"
    )


def edited_fingerprints(documents: DataFrame, radius: int = 6, every: int = 50) -> DataFrame:
    """How each document's fingerprint moves when its last quarter is replaced by its successor's start.

    One row per document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next`` and, for ids divisible by
    ``every``, ``near_documents``: the documents (itself included) within
    ``radius`` bits. The successor is the next larger ``doc_id``; the last
    one's is the first. A NULL text is empty. Rows that repeat an id and text
    are one document; of several texts under one id the smallest is lent to
    the predecessor. Rows without an id are left out, as they have no place in
    the order.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    followers = _followers(texts).checkpoint()
    lent = texts.join(
        followers.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), "quarter"), "doc_id"
    ).select(F.col("to").alias("doc_id"), F.expr("left(text, int(quarter))").alias("start")).groupBy("doc_id").agg(F.min("start").alias("start"))
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    joined = texts.join(lent, "doc_id").select(
        "doc_id", "text", size.cast("long").alias("n_chars"),
        F.concat(F.substring(F.col("text"), F.lit(1), size - quarter), F.substring(F.col("start"), F.lit(1), quarter)).alias("edited"),
    )
    versions = joined.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.xxhash64("text").alias("content"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    keys = ["doc_id", "n_chars", "edited_sha256", "content"]
    found = fingerprint_texts(versions, [*keys, "version"])
    own = [F.max(F.when(F.col("version") == v, F.col(h))).alias(f"{n}{h}") for v, n in ((0, ""), (1, "edited_")) for h in ("high", "low")]
    prints = found.groupBy(*keys).agg(*own).checkpoint()
    following = followers.select("doc_id", "next_id").join(
        prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min(F.struct("content", "high", "low")).alias("next")), "next_id"
    ).select("doc_id", "next")
    counted = prints.groupBy("high", "low").agg(F.count("*").alias("documents")).checkpoint()
    asked = prints.where(F.col("doc_id") % every == 0).select("high", "low").distinct()
    near = (
        within_radius(asked, counted, radius).join(counted, ["high", "low"])
        .groupBy(F.col("query_high").alias("high"), F.col("query_low").alias("low"))
        .agg(F.sum("documents").alias("near_documents"))
    )
    here, edited = (F.col("high"), F.col("low")), (F.col("edited_high"), F.col("edited_low"))
    return prints.join(following, "doc_id").join(near, ["high", "low"], "left").select(
        "doc_id", "n_chars", "edited_sha256", hexadecimal(*here).alias("fingerprint"), hexadecimal(*edited).alias("edited_fingerprint"),
        likeness(here, edited).alias("near_edited"), likeness(here, (F.col("next.high"), F.col("next.low"))).alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("near_documents")).alias("near_documents"),
    )
