"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.joins import spread_join
from gridledger.llm.components import connected_components
from gridledger.sinks.workspace import checkpoint_root

BITS = 64
HASH_SEED = 42
# Shingles whose bits are counted at a time: bounds memory for very long texts.
COUNTED_AT_ONCE = 65_536
# Buckets up to this many fingerprints are compared inside one task; larger
# ones are linked through shared points instead (see ``_links_by_shared_points``).
LARGEST_COMPARED = 20_000
# Blocks are chosen so that buckets of unrelated fingerprints hold no more than this on average.
USUAL_BUCKET = 100


def shingle_fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(words_per_shingle)]
    if len(words) < words_per_shingle:
        shingles = iter([tuple(words)])
        total = 1
    else:
        shingles = zip(*shifted)
        total = len(words) - words_per_shingle + 1
    counts = np.zeros(BITS, dtype=np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, COUNTED_AT_ONCE):
        size = min(COUNTED_AT_ONCE, total - start)
        hashes = np.fromiter(
            (digest(join(s), HASH_SEED) for s, _ in zip(shingles, range(size))), dtype="<u8", count=size
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(counts * 2 > total, bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprint_documents(documents: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [shingle_fingerprint(t.as_py(), words_per_shingle) for t in batch.column(1)]
            signed = pa.array(np.array(prints, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def block_masks(blocks: int, differing: int) -> list[int]:
    """For each choice of ``differing`` blocks, the signed mask that keeps the other blocks.

    Two fingerprints that differ in at most ``differing`` bits differ in at
    most that many blocks, so they agree under at least one of the masks.
    """
    edges = np.linspace(0, BITS, blocks + 1).round().astype(int)
    parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = []
    for gone in combinations(range(blocks), differing):
        kept = sum(p for i, p in enumerate(parts) if i not in gone)
        masks.append(kept - (1 << BITS) if kept >> (BITS - 1) else kept)
    return masks


def blocks_for(count: int, distance: int) -> int:
    """Into how many blocks to cut ``count`` fingerprints: at least two more than ``distance``, more for larger tables."""
    blocks = distance + 2
    while blocks < BITS and count / 2 ** (BITS * (blocks - distance) // blocks) > USUAL_BUCKET:
        blocks += 1
    return blocks


def _spanning_links(distance: int):
    """A column function: fingerprints of one bucket to links that connect all its close pairs."""

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: pd.Series) -> pd.Series:
        found = []
        for bucket in buckets:
            left = np.unique(np.asarray(bucket, dtype=np.int64))
            tree, waiting = [], []
            while len(left):
                if waiting:
                    here = waiting.pop()
                else:
                    here, left = left[0], left[1:]
                close = np.bitwise_count((left ^ here).view(np.uint64)) <= distance
                if close.any():
                    tree += [(int(here), int(x)) for x in left[close]]
                    waiting += list(left[close])
                    left = left[~close]
            found.append(tree)
        return pd.Series(found)

    return links


def _links_by_shared_points(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links among ``fingerprints`` of one huge bucket, linear in their number.

    Two fingerprints are within ``distance`` bits exactly when some 64-bit
    point lies within half the distance (rounded down) of one and within the
    rest of the other. Every fingerprint is joined to the smallest one that
    is that near to a shared point.
    """

    def points(radius: int) -> DataFrame:
        out = fingerprints.select("fingerprint", F.col("fingerprint").alias("point"), F.lit(0).alias("bit"))
        for _ in range(radius):
            flip = F.expr("if(bit = 64, 0L, shiftleft(1L, bit))")
            out = out.withColumn("bit", F.explode(F.sequence("bit", F.lit(BITS)))).select(
                "fingerprint", F.col("point").bitwiseXOR(flip).alias("point"), "bit"
            )
        return out.select("fingerprint", "point")

    near, far = points(distance // 2), points(distance - distance // 2)
    centres = near.groupBy("point").agg(F.min("fingerprint").alias("centre"))
    return spread_join(far, centres, ["point"], ["fingerprint"]).select(
        F.col("fingerprint").alias("a"), F.col("centre").alias("b")
    ).where("a <> b").distinct()


def close_links(
    fingerprints: DataFrame, distance: int, blocks: int | None = None, largest_compared: int = LARGEST_COMPARED
) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``distance`` bits.

    ``fingerprints`` holds each value once. The bits are cut into ``blocks``
    (chosen by their number by default); close values agree on at least
    two whole blocks, so each value is filed under every choice of blocks and
    only values filed together are compared. Every link returned is within the
    distance, and all close pairs are connected through such links, without
    listing all pairs of a group.
    """
    masks = block_masks(blocks or blocks_for(fingerprints.count(), distance), distance)
    filed = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array([F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("choice", "block"),
    )
    buckets = filed.groupBy("choice", "block").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    ).where("n > 1")
    pairs = buckets.where("n = 2 AND bit_count(a ^ b) <= " + str(int(distance))).select("a", "b")
    crowded = spread_join(filed, buckets.where("n > 2").select("choice", "block", "n"), ["choice", "block"], ["fingerprint"])
    compared = (
        crowded.where(F.col("n") <= largest_compared)
        .groupBy("choice", "block").agg(F.collect_list("fingerprint").alias("bucket"))
        .select(F.explode(_spanning_links(distance)("bucket")).alias("link")).select("link.a", "link.b")
    )
    huge = crowded.where(F.col("n") > largest_compared).select("fingerprint").distinct()
    return pairs.union(compared).union(_links_by_shared_points(huge, distance)).distinct()


def near_duplicate_groups(
    documents: DataFrame, words_per_shingle: int = 4, distance: int = 4, blocks: int | None = None
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that can be
    reached over such links. Equal fingerprints are treated as one, so copies
    cost nothing beyond their own row. NULL and empty texts share fingerprint
    zero. Repeated rows keep their repeats; a row without a ``doc_id`` gets its
    group's smallest known one (NULL when there is none).
    """
    checkpoint_root(documents.sparkSession)
    prints = fingerprint_documents(documents, words_per_shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    roots = connected_components(close_links(distinct.select("fingerprint"), distance, blocks))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = spread_join(
        rooted, rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), ["root"], ["fingerprint"]
    )
    return spread_join(prints, named.select("fingerprint", "component_id"), ["fingerprint"], ["doc_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    Rows that share a ``doc_id`` are one document and stay or go together;
    rows without one stay.
    """
    groups = near_duplicate_groups(documents, words_per_shingle, distance)
    repeats = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(repeats, documents["doc_id"] == repeats["doc_id"], "left_anti")
