"""Previous-row lookups over per-key sequences that stay parallel for huge keys.

``lag`` over ``Window.partitionBy(key)`` sends every row of one key to one
task. When a single key (or the NULL key) may hold a large share of all rows,
that task becomes the whole job. ``previous_value`` computes the same result in
slices: the sequence of each key is cut by a slice column that never decreases
along the order (a month of the sequence's timestamp, say). The lag runs inside
each (key, slice); the first row of each slice then takes the last value of the
key's previous non-empty slice.

Both kinds of rows come from the same shuffle by (key, slice), which Spark runs
once; only the first row of each slice moves again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEYS = ["_k", "_k_null", "_s", "_s_null"]


def previous_value(
    df: DataFrame,
    key: str,
    slice_expr: Column,
    order: Sequence[str],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key``.

    Rows are ordered by ``order`` ascending with NULLs first; ``out`` is NULL on
    a key's first row. ``slice_expr`` must be non-decreasing along that order
    within a key (NULL sorting first), for example ``date_trunc('month', ts)``
    when ``order`` starts with ``ts``. NULL keys form one sequence.
    """
    ordering = [F.col(c).asc_nulls_first() for c in order]
    keyed = df.select(
        "*",
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("_k"),
        F.col(key).isNull().alias("_k_null"),
        F.coalesce(slice_expr.cast("string"), F.lit("")).alias("_s"),
        slice_expr.isNull().alias("_s_null"),
    )
    in_slice = Window.partitionBy(*_KEYS).orderBy(*ordering)
    whole_slice = in_slice.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sliced = keyed.select(
        "*",
        F.lag(value, 1).over(in_slice).alias("_prev"),
        F.row_number().over(in_slice).alias("_pos"),
        F.last(value).over(whole_slice).alias("_last"),
    )
    across = Window.partitionBy("_k", "_k_null").orderBy(slice_expr.asc_nulls_first())
    later = sliced.where(F.col("_pos") > 1).select(*df.columns, F.col("_prev").alias(out))
    first = sliced.where(F.col("_pos") == 1).select(*df.columns, F.lag("_last", 1).over(across).alias(out))
    return later.unionByName(first)
