"""Joins and groupings that stay balanced and small, however large the tables are."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "_join_part"
PARTS = "_join_parts"


def deal_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle ``rows`` by ``keys`` before they are grouped by them, over all of the session's shuffle partitions.

    For groups of few rows each. Grouping them before the shuffle hardly shrinks
    them, but holds nearly every row of an input file in one task's memory.
    Here a task holds only its share of the groups.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def heavy_keys(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Keys with more than one task's fair share of ``rows``, and how many such shares each holds.

    There are fewer of them than ``tasks``, however large the table is.
    """
    counted = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    share = counted.agg((F.sum("_rows") / tasks).alias("_share")).scalar()
    return counted.where(F.col("_rows") > share).select(*keys, F.ceil(F.col("_rows") / share).cast("int").alias(PARTS))


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one row per key, splitting heavy keys.

    Adaptive execution cannot split a skewed key when one side of the join is
    an aggregate on that same key, because the join reuses the aggregate's
    partitioning. Here keys are counted first. One that holds more than its
    share for one of ``tasks`` (the session's shuffle partitions by default) is
    split into as many parts as it holds shares: its lookup row is repeated that
    often, and each row picks a part by the hash of its ``spread_by`` columns,
    so a retried task makes the same choice. All other lookup rows stay single.
    Rows with a NULL key match nothing and are dealt to all tasks. The result holds the columns of ``rows``, then those of ``lookup``.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = F.broadcast(heavy_keys(rows, keys, tasks))
    parts = F.coalesce(PARTS, F.lit(1))
    repeats = lookup.join(heavy, [*keys], "left").withColumn(PART, F.explode(F.sequence(F.lit(0), parts - 1)))
    keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
    chosen = F.pmod(F.xxhash64(*spread_by), F.when(keyed, parts).otherwise(tasks)).cast("int")
    joined = rows.join(heavy, [*keys], "left").withColumn(PART, chosen).drop(PARTS).join(repeats.drop(PARTS), [*keys, PART], how)
    rest = [c for c in lookup.columns if c not in keys]
    return joined.select(*rows.columns, *rest)
