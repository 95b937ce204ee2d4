"""Hard negatives for contrastive training, by inner-product search with coordinate pruning.

Rows are filed in buckets of similar length. A bucket keeps every coordinate
as a sorted list, so the values with which a row can still reach a wanted
score are one stretch of each list. The stretches of an anchor's largest
coordinates are intersected, and only the rows left are multiplied out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.sinks.workspace import checkpoint_root

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Negatives score between these shares of the positive's score, in percent.
LEAST_SHARE = 30
MOST_SHARE = 90

BUCKET_ROWS = 2_048
# Rows and queries that one task compares at a time.
CELL_ROWS = 8_192
CELL_QUERIES = 8_192
QUERIES_AT_ONCE = 1_024
# Coordinates of an anchor whose lists are consulted: its largest ones.
FOCUS = 4
# Lists that leave more than this share of a bucket cost more than they save.
MOST_LEFT = 0.5

HIT = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector, length``: the rows that can take part, components as ``floor(scale * x)``.

    Rows without an id or a label, and vectors that are NULL or hold a NULL or
    non-finite component, are left out. Of rows that share an id the smallest
    by label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    once = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
    square = F.aggregate("row.vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return once.select("vec_id", "row.*", F.sqrt(square).alias("length"))


def as_matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list, short ones filled up with zeros."""
    lists = lists.combine_chunks()
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


@dataclass
class Queries:
    """Anchors with the scores they ask for; ``least`` rises as better rows are found."""

    anchors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def __post_init__(self) -> None:
        self.lengths = np.sqrt((self.anchors.astype(float) ** 2).sum(axis=1))
        self.focus = np.argsort(-np.abs(self.anchors), axis=1, kind="stable")[:, :FOCUS]


class Bucket:
    """Rows of similar length, with every coordinate's values in ascending order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.longest = math.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())

    def feasible(self, queries: Queries, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each chosen query: whether any row can reach its least score, and the
        smallest and largest value that such a row can have at each focus coordinate.

        A row at most ``longest`` long reaches the score only within the angle
        ``reach`` of the anchor, which bounds its angle to every axis.
        """
        size = queries.lengths[chosen] * self.longest
        cosine = np.divide(queries.least[chosen], size, out=np.full(len(chosen), -1.0), where=size > 0)
        possible = (cosine <= 1 + 1e-9) & ((size > 0) | (queries.least[chosen] <= 0))
        reach = np.arccos(np.clip(cosine, -1, 1))[:, None]
        focused = np.take_along_axis(queries.anchors[chosen], queries.focus[chosen], axis=1)
        angle = np.arccos(np.clip(focused / np.maximum(queries.lengths[chosen], 1e-300)[:, None], -1, 1))
        # Shorter rows only reach a positive score within that angle; others are not bounded.
        bounded = (cosine > 0)[:, None]
        low = np.where(bounded, self.longest * np.cos(np.minimum(np.pi, angle + reach)), -np.inf)
        high = np.where(bounded, self.longest * np.cos(np.maximum(0, angle - reach)), np.inf)
        slack = 1e-6 * self.longest + 1e-6
        return possible, low - slack, high + slack

    def scores(self, queries: Queries, chosen: np.ndarray, number: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, row, score)`` of all rows that may reach the least score of their query, and of some others."""
        possible, low, high = self.feasible(queries, chosen)
        chosen, low, high = chosen[possible], low[possible], high[possible]
        first, last = np.zeros(low.shape, dtype=int), np.zeros(low.shape, dtype=int)
        focus = queries.focus[chosen]
        for axis in np.unique(focus):
            at = focus == axis
            first[at] = np.searchsorted(self.values[:, axis], low[at])
            last[at] = np.searchsorted(self.values[:, axis], high[at], side="right")
        left = last - first
        listed = left.min(axis=1, initial=len(self.ids)) <= MOST_LEFT * len(self.ids)
        parts = []
        for i in np.flatnonzero(listed):
            query, shortest = chosen[i], left[i].argmin()
            rows = self.order[first[i, shortest] : last[i, shortest], focus[i, shortest]]
            values = self.vectors[np.ix_(rows, focus[i])]
            rows = rows[((values >= low[i]) & (values <= high[i])).all(axis=1)]
            parts.append((np.full(len(rows), query), rows, self.vectors[rows] @ queries.anchors[query]))
        whole = chosen[~listed]
        product = queries.anchors[whole].astype(number) @ self.vectors.astype(number).T
        query, row = np.nonzero((product >= queries.least[whole, None]) & (product <= queries.most[whole, None]))
        parts.append((whole[query], row, product[query, row].astype(np.int64)))
        return tuple(np.concatenate(p) for p in zip(*parts))


def best(found: tuple[np.ndarray, ...], take: int) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """The ``take`` best of each query's ``(query, id, score)``, and where a query's last place is."""
    query, ids, score = found
    order = np.lexsort((ids, -score, query))
    query = query[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(starts, np.diff([*starts, len(query)]))
    return tuple(a[order][rank < take] for a in found), (rank[rank < take] == take - 1)


def search(rows: tuple[np.ndarray, ...], queries: Queries, take: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """``(query, id, score)`` of the best rows of each query; ``rows`` are ids, labels and vectors, longest first.

    Only rows with the anchor's label count, or only others. The anchor itself never does.
    """
    buckets = [Bucket(*(a[i : i + BUCKET_ROWS] for a in rows)) for i in range(0, len(rows[0]), BUCKET_ROWS)]
    longest = max((b.longest for b in buckets), default=0) * max(queries.lengths, default=0)
    number = float if longest < 2**53 else np.int64
    out = []
    for start in range(0, len(queries.ids), QUERIES_AT_ONCE):
        chosen = np.arange(start, min(start + QUERIES_AT_ONCE, len(queries.ids)))
        found = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
        for bucket in buckets:
            query, row, score = bucket.scores(queries, chosen, number)
            ids = bucket.ids[row]
            fits = (bucket.labels[row] == queries.labels[query]) == same_label
            fits &= (ids != queries.ids[query]) & (score >= queries.least[query]) & (score <= queries.most[query])
            found, full = best(tuple(np.concatenate(p) for p in zip(found, (query[fits], ids[fits], score[fits]))), take)
            queries.least[found[0][full]] = found[2][full]
        out.append(found)
    return tuple(np.concatenate(p) for p in zip(*out))


def _cell_search(take: int, same_label: bool, least_share: int, most_share: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "positive_score")
        if not len(rows) or not len(queries):
            return pa.table({n: pa.array([], pa.int64()) for n in (*names, "vec_id", "score")})
        rows = rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
        width = max(1, *(pc.max(pc.list_value_length(v)).as_py() for v in (rows["vector"], queries["anchor"])))
        if same_label:
            least, most = np.full(len(queries), -np.inf), np.full(len(queries), np.inf)
        else:
            positive = queries["positive_score"].to_numpy()
            least, most = -(-least_share * positive // 100).astype(float), (most_share * positive // 100).astype(float)
        asked = Queries(as_matrix(queries["anchor"], width), queries["anchor_id"].to_numpy(), queries["anchor_label"].to_numpy(), least, most)
        query, ids, score = search(
            (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), as_matrix(rows["vector"], width)), asked, take, same_label
        )
        return pa.table({**{n: queries[n].combine_chunks().take(pa.array(query)) for n in names}, "vec_id": ids, "score": score})

    return run


def best_rows(rows: DataFrame, queries: DataFrame, take: int, same_label: bool, shares: tuple[int, int] = (0, 0)) -> DataFrame:
    """The ``take`` best rows of every query with their ``rank``, ties by the smaller id.

    ``rows`` carry a ``cell`` number. Every block of queries meets every cell of
    rows once; both sides of such a meeting are bounded, whatever the tables' size.
    """
    cells = (rows.agg(F.max("cell")).first()[0] or 0) + 1
    blocks = queries.count() // CELL_QUERIES + 1
    asked = queries.select(
        "*", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"),
    )
    filed = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = filed.groupBy("cell", "block").cogroup(asked.groupBy("cell", "block")).applyInArrow(_cell_search(take, same_label, *shares), HIT)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= take)


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least_share: int = LEAST_SHARE, most_share: int = MOST_SHARE, scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels within a band.

    ``embeddings`` has ``vec_id, embedding, label``; ``is_anchor`` tells by
    ``vec_id`` which rows are anchors. A score is the inner product of the
    integer vectors; shorter vectors count as if filled up with zeros. An
    anchor's positives are its ``positives`` best rows of the same label. A
    negative's score lies between ``least_share`` and ``most_share`` percent of
    the positive's. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; nothing for anchors without positives or
    positives without such negatives.
    """
    checkpoint_root(embeddings.sparkSession)
    usable = integer_vectors(embeddings, scale)
    cells = usable.count() // CELL_ROWS + 1
    rows = usable.repartitionByRange(cells, F.desc("length"), F.xxhash64("vec_id")).withColumn("cell", F.spark_partition_id()).checkpoint()
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("vector").alias("anchor"))
    nothing = F.lit(None).cast("long")
    near = best_rows(rows, anchors.select("*", nothing.alias("positive_id"), nothing.alias("positive_score")), positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    return best_rows(rows, anchors.join(near, "anchor_id"), negatives, False, (least_share, most_share)).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
