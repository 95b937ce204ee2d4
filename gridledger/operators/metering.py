"""What the sequence of a contract's readings shows: missing hours and lasting changes of level."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.expressions import calendar_day, exact_sum, live_filter

LEAST_DAYS = 7
CUT_COST = 3.0


def _hour_start(hours: Column) -> Column:
    """The time that lies a number of hours after 1970-01-01 00:00."""
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int")).cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.pmod(hours, F.lit(24)).cast("int"))


def metering_gaps(consumptions: DataFrame) -> DataFrame:
    """Runs of hours in which no meter of a contract has a live reading, between its first and last one.

    A contract's day is one row with a bit for each hour read, however many
    readings it has. Gaps that continue over days are found by looking back to
    the previous day with a reading, over as many rows as a contract has days.
    """
    read = consumptions.where(
        live_filter() & F.col("contract_id").isNotNull() & F.col("date").isNotNull() & F.col("hour").between(0, 23)
    )
    days = read.groupBy("contract_id", F.unix_date(calendar_day("date")).alias("_day")).agg(F.bit_or(F.expr("shiftleft(1, hour)")).alias("_bits"))
    hours = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("_bits", h) == 1), lambda h: F.col("_day").cast("long") * 24 + h
    )
    before = F.lag(F.element_at("_hours", -1)).over(Window.partitionBy("contract_id").orderBy("_day"))
    chained = days.withColumn("_hours", hours).withColumn("_before", before).withColumn(
        "_hours", F.when(F.col("_before").isNull(), F.col("_hours")).otherwise(F.concat(F.array("_before"), "_hours"))
    )
    gaps = F.zip_with("_hours", F.slice("_hours", F.lit(2), F.size("_hours")), lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    found = chained.select("contract_id", F.explode(F.filter(gaps, lambda g: g["last"] >= g["first"])).alias("_gap"))
    return found.select(
        "contract_id", _hour_start(F.col("_gap.first")).alias("desde"), _hour_start(F.col("_gap.last")).alias("hasta"),
        (F.col("_gap.last") - F.col("_gap.first") + 1).alias("horas_sin_lectura"),
    )


def cheapest_runs(values: np.ndarray, least: int = LEAST_DAYS, cut_cost: float = CUT_COST) -> list[int]:
    """Where the runs of the cheapest cutting start; empty when there are too few values for one.

    A cutting costs the squared distances of all values from the mean of their
    run, and ``cut_cost`` for each cut. Every place that a run may end at takes
    the best place for it to start.
    """
    size = len(values)
    if size < least:
        return []
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    best, start_of = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
    best[0] = -cut_cost
    places = np.arange(size + 1)
    for end in range(least, size + 1):
        starts = places[: end - least + 1]
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = best[starts] + spread + cut_cost
        start_of[end] = total.argmin()
        best[end] = total[start_of[end]]
    runs, end = [], size
    while end:
        end = int(start_of[end])
        runs.append(end)
    return runs[::-1]


def consumption_level_changes(consumptions: DataFrame, least_days: int = LEAST_DAYS, cut_cost: float = CUT_COST) -> DataFrame:
    """Each contract's history as runs of days on one level, with the change against the previous run.

    A day's value is the logarithm of its mean hourly kWh, so that doubling
    counts alike for small and large consumers. Readings are averaged per
    contract and day first; a contract's runs are then found from one number a
    day.
    """
    # Executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf("array<int>")
    def runs(days: pd.Series) -> pd.Series:
        return pd.Series([cheapest_runs(np.asarray(v, dtype=float), least_days, cut_cost) for v in days])

    positive = (F.col("kwh") > 0) & (F.col("kwh") < float("inf"))
    counted = consumptions.where(live_filter() & positive & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
    daily = counted.groupBy("contract_id", calendar_day("date").alias("day")).agg(F.log(exact_sum("kwh") / F.count("*")).alias("value"))
    series = daily.where(F.col("value").isNotNull()).groupBy("contract_id").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("days"))
    cut = series.withColumn("starts", runs(F.col("days.value")))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.size("days")))
    each = cut.where(F.size("starts") > 0).select(
        "contract_id", F.posexplode(F.zip_with("starts", ends, lambda a, b: F.slice("days", a + 1, b - a))).alias("run", "days")
    )
    level = F.exp(F.aggregate("days", F.lit(0.0), lambda total, d: total + d["value"]) / F.size("days"))
    levels = each.select(
        "contract_id", "run", F.col("days")[0]["day"].alias("desde"), F.element_at("days", -1)["day"].alias("hasta"),
        F.size("days").cast("long").alias("dias"), level.alias("kwh_nivel"),
    )
    previous = F.lag("kwh_nivel").over(Window.partitionBy("contract_id").orderBy("run"))
    return levels.select("contract_id", "desde", "hasta", "dias", "kwh_nivel", ((F.col("kwh_nivel") / previous - 1) * 100).alias("cambio_pct"))


# Reference SQL (DuckDB) over the tables registered as views.

METERING_GAPS_SQL = """
WITH h AS (
  SELECT DISTINCT contract_id, CAST(CAST(date AS DATE) AS TIMESTAMP) + to_hours(hour) AS t
  FROM consumptions WHERE deleted_at = '' AND contract_id IS NOT NULL AND date IS NOT NULL AND hour BETWEEN 0 AND 23
),
g AS (SELECT contract_id, t, lag(t) OVER (PARTITION BY contract_id ORDER BY t) AS p FROM h)
SELECT contract_id, p + INTERVAL 1 HOUR AS desde, t - INTERVAL 1 HOUR AS hasta, date_diff('hour', p, t) - 1 AS horas_sin_lectura
FROM g WHERE date_diff('hour', p, t) > 1
"""
