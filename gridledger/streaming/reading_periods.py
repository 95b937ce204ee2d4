"""Uninterrupted reading periods per meter, from the feed while it arrives.

Repeated reading times are removed first, so a period's state is one row with
its bounds and count, and a busy meter costs at most one row an hour. A period
is written once no reading can extend it any more: a meter that fell silent
shows up as a period that has ended.

The feed arrives in order of ``received_at``. ``closing_feed`` is a row for the
end of the feed: it moves time past every reading, so that the last periods are
written too, and never reaches the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridledger.functions.expressions import ntz, wall_clock_micros
from gridledger.sources.feed import parse_feed_sql
from gridledger.sources.tables import conform_columns
from gridledger.streaming.feed_streams import MICROS_PER_DAY, MICROS_PER_HOUR, accepted_readings, start_append

READING_PERIODS_SCHEMA = "meter_id string, desde timestamp_ntz, hasta timestamp_ntz, horas_leidas bigint"


def reading_periods(feed: DataFrame, gap_hours: int = 24, max_delay_days: int = 45) -> DataFrame:
    """Runs of live readings of a meter that follow each other within ``gap_hours``.

    Readings received before the hour they measure, or more than
    ``max_delay_days`` after it, are left out, as are those without a meter,
    date or hour. ``horas_leidas`` counts distinct reading times.
    """
    hour_read = F.unix_date(F.to_date("date")).cast("long") * F.lit(MICROS_PER_DAY) + F.col("hour") * F.lit(MICROS_PER_HOUR)
    delay = wall_clock_micros("received_at") - F.col("_micros")
    live = accepted_readings(feed).where((F.col("deleted_at") == F.lit("")) & F.col("meter_id").isNotNull())
    read = (
        live.withColumn("_micros", hour_read)
        .where(delay.between(0, max_delay_days * MICROS_PER_DAY))
        .select("meter_id", F.timestamp_micros("_micros").alias("_read"))
        # A day more than the longest delay, as a row exactly at the watermark would be late.
        .withWatermark("_read", f"{max_delay_days + 1} days")
        .dropDuplicates(["meter_id", "_read"])
    )
    # Reading times are whole hours, so half an hour more includes a gap of exactly gap_hours.
    periods = read.groupBy("meter_id", F.session_window("_read", f"{gap_hours * 60 + 30} minutes")).agg(
        F.min("_read").alias("_from"), F.max("_read").alias("_to"), F.count(F.lit(1)).alias("horas_leidas")
    )
    return periods.select("meter_id", _wall_clock("_from").alias("desde"), _wall_clock("_to").alias("hasta"), "horas_leidas")


def _wall_clock(instant: str) -> Column:
    """The zone-less time that a UTC clock shows at ``instant``, whatever the session's time zone."""
    return ntz("1970-01-01 00:00:00") + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))


def start_reading_periods(feed: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return start_append(reading_periods(feed), path, checkpoint, trigger)


def closing_feed(spark: SparkSession) -> DataFrame:
    """One row that ends the reading feed."""
    row = spark.range(1).select(
        *[F.lit("").alias(c) for c in ("reading_id", "contract_id", "meter_id", "deleted_at")],
        F.lit("9999-12-31").alias("reading_date"), F.lit("0").alias("hour"), F.lit("0").alias("kwh"),
        ntz("9999-12-31").alias("received_at"),
    )
    return conform_columns(row, "meter_feed")


# Reference SQL (DuckDB) for the result once the feed has ended.

STREAM_READING_PERIODS_SQL = f"""
WITH r AS (
  SELECT DISTINCT meter_id, date_trunc('day', date) + to_hours(hour) AS t, received_at
  FROM ({parse_feed_sql(reject_repeats=False)}) x
  WHERE reject_reason IS NULL AND deleted_at = '' AND meter_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL
),
d AS (SELECT DISTINCT meter_id, t FROM r WHERE received_at BETWEEN t AND t + INTERVAL 45 DAY),
s AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts FROM d WINDOW w AS (PARTITION BY meter_id ORDER BY t)
),
p AS (SELECT *, SUM(starts) OVER (PARTITION BY meter_id ORDER BY t) AS period FROM s)
SELECT meter_id, MIN(t) AS desde, MAX(t) AS hasta, COUNT(*) AS horas_leidas FROM p GROUP BY meter_id, period
"""
