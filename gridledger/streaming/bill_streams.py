"""Unpaid bills, found while bills and payments arrive.

``start_unpaid_bills`` joins the two streams on the bill. A match is emitted
when its second half arrives, whichever stream runs ahead. A bill without a
match is emitted once no payment can come in time any more. What neither side
can still match leaves the state, so the state holds about three months of
bills and payments, however long the streams run.

Both streams arrive in order of time (``cuttoff_date``, ``paid_at``), give or
take ``lateness``; rows that come later than that are too late to count. The
slower stream decides how far time has come; after a restart, time moves on once
both have brought a row. ``closing_bills`` and
``closing_payments`` are rows for the end of a stream: they move time past
every bill, so that the last ones are decided too, and never reach the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridledger.functions.expressions import MICROS_PER_DAY, label_in, ntz, wall_clock_micros
from gridledger.operators.receivables import SUCCESS, owed
from gridledger.sources.tables import conform_columns
from gridledger.streaming.feed_streams import start_append

UNPAID_BILLS_SCHEMA = (
    "bill_id string, contract_id string, period string, cuttoff_date timestamp_ntz, total double, "
    "payment_id string, paid_at timestamp_ntz, estado string"
)


def event_time(column: str) -> Column:
    """A zone-less time as the instant of the same wall clock in UTC, as watermarks need instants."""
    return F.timestamp_micros(wall_clock_micros(column))


def unpaid_bills(
    bills: DataFrame, payments: DataFrame, days_before: int = 30, days_after: int = 60, lateness: str = "1 day"
) -> DataFrame:
    """Each owed bill with every successful payment near its cutoff ('pagada'), or alone ('impaga').

    A payment counts from ``days_before`` days before the cutoff to
    ``days_after`` days after it, both included. Bills without a cutoff or a
    positive total, or with status NULL, '' or 'cancelled', are left out.
    """
    due = (
        bills.where(owed() & F.col("cuttoff_date").isNotNull() & (F.col("total") > 0))
        .select(F.col("id").alias("bill_id"), "contract_id", "period", "cuttoff_date", "total", event_time("cuttoff_date").alias("_due"))
        .withWatermark("_due", lateness)
    )
    paid = (
        payments.where(label_in("status", SUCCESS) & F.col("paid_at").isNotNull())
        .select(F.col("id").alias("payment_id"), F.col("bill_id").alias("_bill"), "paid_at", event_time("paid_at").alias("_paid"))
        .withWatermark("_paid", lateness)
    )
    after = wall_clock_micros("paid_at") - wall_clock_micros("cuttoff_date")
    in_time = after.between(-days_before * MICROS_PER_DAY, days_after * MICROS_PER_DAY)
    # What the state may forget. A day wider, as clock changes in the session's time zone shift these bounds.
    remembered = (F.col("_paid") >= F.col("_due") - F.lit(timedelta(days=days_before + 1))) & (
        F.col("_paid") <= F.col("_due") + F.lit(timedelta(days=days_after + 1))
    )
    return due.join(paid, (F.col("bill_id") == F.col("_bill")) & in_time & remembered, "left").select(
        "bill_id", "contract_id", "period", "cuttoff_date", "total", "payment_id", "paid_at",
        F.when(F.col("payment_id").isNull(), F.lit("impaga")).otherwise(F.lit("pagada")).alias("estado"),
    )


def start_unpaid_bills(bills: DataFrame, payments: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return start_append(unpaid_bills(bills, payments), path, checkpoint, trigger)


def closing_bills(spark: SparkSession) -> DataFrame:
    """One row that ends a stream of bills."""
    row = spark.range(1).select(
        F.lit("").alias("id"), F.lit("closing").alias("status"), F.lit(1.0).alias("total"), ntz("9999-01-01").alias("cuttoff_date")
    )
    return conform_columns(row, "bills")


def closing_payments(spark: SparkSession) -> DataFrame:
    """One row that ends a stream of payments, too far from the closing bill to match it."""
    row = spark.range(1).select(
        F.lit("").alias("id"), F.lit("").alias("bill_id"), F.lit(SUCCESS[0]).alias("status"), ntz("9999-12-31").alias("paid_at")
    )
    return conform_columns(row, "payments")


# Reference SQL (DuckDB) for the result once both streams have ended.

STREAM_UNPAID_BILLS_SQL = """
SELECT b.id AS bill_id, b.contract_id, b.period, b.cuttoff_date, b.total, p.id AS payment_id, p.paid_at,
       CASE WHEN p.id IS NULL THEN 'impaga' ELSE 'pagada' END AS estado
FROM bills b LEFT JOIN payments p
  ON p.bill_id = b.id AND lower(strip_accents(p.status)) IN ('paid', 'completed')
 AND p.paid_at BETWEEN b.cuttoff_date - INTERVAL 30 DAY AND b.cuttoff_date + INTERVAL 60 DAY
WHERE b.cuttoff_date IS NOT NULL AND b.total > 0
  AND b.status IS NOT NULL AND lower(strip_accents(b.status)) NOT IN ('', 'cancelled')
"""
