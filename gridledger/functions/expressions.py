"""Column expressions shared by every job.

Each rule that more than one job relies on lives here once: which readings are
live, how text labels are compared, how money and energy are summed, how
percentages are rounded and how offender IDs are listed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Money and energy are doubles in storage. They are summed as decimals with six
# fractional digits so that a total does not depend on the order of the rows.
EXACT_TYPE = "decimal(28,6)"

# Text labels (statuses, line types) compare ignoring case and accents;
# leading and trailing spaces still make them differ.
LABEL_COLLATION = "UNICODE_CI_AI"

# How a reading's delete marker decides whether the reading is live.
LIVE_MARKERS = ("empty", "null", "either")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def live_filter(live: str = "empty", column: str = "deleted_at") -> Column:
    """Predicate for readings that are not soft-deleted.

    ``empty``: the marker is exactly ``''``. ``null``: the marker is NULL.
    ``either``: the marker is ``''`` or NULL. Any other text is a deletion.
    """
    marker = F.col(column)
    if live == "empty":
        return marker == F.lit("")
    if live == "null":
        return marker.isNull()
    if live == "either":
        return (marker == F.lit("")) | marker.isNull()
    raise ValueError(f"live must be one of {LIVE_MARKERS}, not {live!r}")


def label_in(column: str | Column, values: Iterable[str]) -> Column:
    """True when the text equals one of ``values`` ignoring case and accents."""
    collated = F.collate(col_of(column), LABEL_COLLATION)
    values = list(values)
    if not values:
        raise ValueError("at least one label value is needed")
    cond = collated == F.lit(values[0])
    for v in values[1:]:
        cond = cond | (collated == F.lit(v))
    return cond


def exact(column: str | Column) -> Column:
    """The value as a six-decimal exact number; NULL when it has none (NaN, infinity, 1e22 and beyond)."""
    return col_of(column).try_cast(EXACT_TYPE)


def exact_sum(column: str | Column) -> Column:
    """Sum of a double column, exact to six decimals, as a double.

    NULLs are ignored; the sum is NULL when every input is NULL. Values that
    have no exact form are added as doubles, so a NaN, an infinity or a huge
    value shows in the total.
    """
    value = col_of(column)
    total = F.sum(exact(value)).cast("double")
    rest = F.sum(F.when(exact(value).isNull(), value.cast("double")))
    return F.when(rest.isNull(), total).otherwise(F.coalesce(total, F.lit(0.0)) + rest)


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, ties to even.

    Scaling and ``rint`` keeps results identical across engines; adding 0.0
    turns a negative zero into zero.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def percent(part: Column, whole: Column, digits: int) -> Column:
    """``part / whole * 100`` rounded half-even; NULL when ``whole`` is 0 or NULL."""
    return round_half_even(F.try_divide(part, whole) * F.lit(100.0), digits)


def calendar_day(column: str | Column) -> Column:
    return F.to_date(col_of(column))


def month_text(column: str | Column) -> Column:
    """``YYYY-MM`` of a timestamp, NULL when it is NULL."""
    return F.date_format(col_of(column), "yyyy-MM")


def ntz(text: str) -> Column:
    """A timestamp-without-zone literal."""
    return F.lit(text).cast("timestamp_ntz")


MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-less timestamp, by its wall clock.

    Built from the date and time fields, so no session time zone (and no
    daylight-saving shift) enters the result.
    """
    c = col_of(ts)
    return (
        F.unix_date(F.to_date(c)).cast("long") * F.lit(MICROS_PER_DAY)
        + F.hour(c).cast("long") * F.lit(3_600_000_000)
        + F.minute(c).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long")
    )


def month_bounds(year: int, month: int) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` timestamps of a calendar month.

    Filtering on a range rather than on ``year()``/``month()`` lets the
    predicate reach the Parquet reader.
    """
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    return (
        ntz(f"{year:04d}-{month:02d}-01 00:00:00"),
        ntz(f"{nxt_year:04d}-{nxt_month:02d}-01 00:00:00"),
    )


def id_list_summary(
    offenders: DataFrame,
    id_column: str,
    max_ids: int = 512,
    max_chars: int = 1024,
) -> DataFrame:
    """One row: how many offenders there are, and a bounded list of their IDs.

    ``n`` counts every offender. ``ids`` joins the ``max_ids`` smallest IDs in
    byte order with ``'; '``, cut to ``max_chars`` characters, and is NULL when
    there are none. Only the bounded top list is gathered into one task: each
    partition keeps its own smallest IDs before they are merged.
    """
    ids = offenders.select(F.col(id_column).alias("_id"))
    # NULL IDs sort last and are dropped by collect_list; both branches read the
    # same subtree, so Spark can reuse its exchanges.
    smallest = ids.orderBy(F.col("_id").asc_nulls_last()).limit(max_ids)
    tagged = ids.select("_id", F.lit(False).alias("_listed")).unionByName(
        smallest.select("_id", F.lit(True).alias("_listed"))
    )
    listed = F.array_sort(F.collect_list(F.when(F.col("_listed"), F.col("_id"))))
    return tagged.agg(
        F.count_if(~F.col("_listed")).cast("bigint").alias("n"),
        F.when(
            F.size(listed) > 0,
            F.substring(F.array_join(listed, "; "), 1, max_chars),
        ).alias("ids"),
    )
