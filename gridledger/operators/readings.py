"""Reports that follow single readings: when they were loaded, what they repeat, which bill they support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import calendar_day, exact_sum, live_filter
from gridledger.functions.joins import deal_by
from gridledger.sources.history import READING_HISTORY_SQL

BILLED_DAYS = 30


def late_loaded_readings(consumptions: DataFrame, reading_loads: DataFrame, most_days: int = 1) -> DataFrame:
    """Per load day, how many readings were first loaded then and how many came late.

    A reading's load is its earliest; it is late when it happened more than
    ``most_days`` days after the day the reading measures. Readings without a
    load time or a date are left out, soft-deleted ones count.
    """
    first = (
        reading_loads.where(F.col("reading_id").isNotNull() & F.col("loaded_at").isNotNull())
        .groupBy(F.col("reading_id").alias("id")).agg(F.min("loaded_at").alias("_loaded"))
    )
    delay = F.date_diff("fecha_carga", calendar_day("date"))
    late = F.col("_delay") > F.lit(most_days)
    return (
        consumptions.where(F.col("date").isNotNull()).select("id", "date", "kwh").join(first, "id")
        .withColumn("fecha_carga", calendar_day("_loaded")).withColumn("_delay", delay)
        .groupBy("fecha_carga")
        .agg(
            F.count(F.lit(1)).alias("lecturas"),
            F.count_if(late).alias("lecturas_tardias"),
            F.max(F.when(late, F.col("_delay"))).alias("retraso_maximo_dias"),
            F.coalesce(exact_sum(F.when(late, F.col("kwh"))), F.lit(0.0)).alias("kwh_tardio"),
        )
    )


def billed_vs_metered(bills: DataFrame, consumptions: DataFrame, days: int = BILLED_DAYS) -> DataFrame:
    """For every bill, the live energy metered from ``days`` days before its cutoff to that day, and its price.

    Readings are summed per contract and day first. Bills meet those sums on
    the contract and on periods as long as the window, of which a window
    touches at most two, so a large contract is spread over its history.
    """
    def period(day: Column) -> Column:
        return F.floor(day / F.lit(days + 1))

    daily = (
        consumptions.where(live_filter() & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("contract_id", F.unix_date(calendar_day("date")).alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("kwh").alias("_kwh"))
        .withColumn("_period", period(F.col("_day")))
    )
    cutoff = F.unix_date(calendar_day("cuttoff_date"))
    windows = bills.where(F.col("contract_id").isNotNull() & F.col("cuttoff_date").isNotNull()).select(
        "id", "contract_id", cutoff.alias("_end"),
        F.explode(F.array_distinct(F.array(period(cutoff - days), period(cutoff)))).alias("_period"),
    )
    metered = (
        windows.join(daily, ["contract_id", "_period"])
        .where(F.col("_day").between(F.col("_end") - days, F.col("_end")))
        .groupBy("id").agg(F.sum("_n").alias("_readings"), exact_sum("_kwh").alias("kwh_medido"))
    )
    return bills.select("id", "contract_id", "period", "total").join(metered, "id", "left").select(
        F.col("id").alias("bill_id"), "contract_id", "period", "total",
        F.coalesce("_readings", F.lit(0)).cast("bigint").alias("lecturas"), "kwh_medido",
        F.try_divide("total", "kwh_medido").alias("precio_kwh"),
    )


def mark_repeated_readings(consumptions: DataFrame) -> DataFrame:
    """Live readings with ``repite_a``: the reading that stays in place of a repeated one, NULL for those that stay.

    Readings repeat each other when contract, day, hour and meter are equal
    (two missing meters are); the one with the largest id stays. Readings
    without contract, date or hour repeat nothing.
    """
    live = consumptions.where(live_filter())
    known = F.col("contract_id").isNotNull() & F.col("date").isNotNull() & F.col("hour").isNotNull()
    slot = ["contract_id", "_day", "hour", "_meter"]
    placed = live.withColumn("_day", calendar_day("date")).withColumn(
        "_meter", F.struct(F.col("meter_id").isNull(), F.coalesce("meter_id", F.lit("")))
    )
    repeated = placed.where(known).groupBy(*slot).agg(F.max("id").alias("_stays"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return placed.join(repeated, slot, "left").select(
        "id", "contract_id", "meter_id", "date", "hour", "kwh",
        F.when(F.col("_stays") != F.col("id"), F.col("_stays")).alias("repite_a"),
    )


LATE_LOADED_READINGS_SQL = """
WITH first AS (SELECT reading_id, MIN(loaded_at) AS loaded FROM reading_loads WHERE loaded_at IS NOT NULL GROUP BY 1),
r AS (
  SELECT loaded::DATE AS fecha_carga, date_diff('day', date::DATE, loaded::DATE) AS delay, kwh
  FROM consumptions JOIN first ON id = reading_id WHERE date IS NOT NULL
)
SELECT fecha_carga, COUNT(*) AS lecturas, COUNT(*) FILTER (delay > 1) AS lecturas_tardias,
  MAX(delay) FILTER (delay > 1) AS retraso_maximo_dias,
  COALESCE(SUM(kwh::DECIMAL(28,6)) FILTER (delay > 1), 0)::DOUBLE AS kwh_tardio
FROM r GROUP BY 1
"""

BILLED_VS_METERED_SQL = """
WITH d AS (
  SELECT contract_id, date::DATE AS day, COUNT(*) AS n, SUM(kwh::DECIMAL(28,6)) AS kwh
  FROM consumptions WHERE deleted_at = '' GROUP BY 1, 2
)
SELECT b.id AS bill_id, b.contract_id, b.period, b.total, COALESCE(SUM(n), 0)::BIGINT AS lecturas,
  SUM(kwh)::DOUBLE AS kwh_medido, b.total / NULLIF(SUM(kwh)::DOUBLE, 0) AS precio_kwh
FROM bills b LEFT JOIN d ON d.contract_id = b.contract_id
  AND day BETWEEN b.cuttoff_date::DATE - 30 AND b.cuttoff_date::DATE
GROUP BY b.id, b.contract_id, b.period, b.total
"""

DEDUPLICATE_READINGS_SQL = """
SELECT id, contract_id, meter_id, date, hour, kwh,
  CASE WHEN contract_id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL THEN
    NULLIF(MAX(id) OVER (PARTITION BY contract_id, date::DATE, hour, meter_id), id) END AS repite_a
FROM consumptions WHERE deleted_at = ''
"""


def rebilling_after_corrections(bills: DataFrame, history: DataFrame, days: int = BILLED_DAYS) -> DataFrame:
    """Bills whose metered energy has changed since they were billed, and what each should be adjusted by.

    ``history`` holds the readings' versions with the time each was valid. A
    live version adds its kWh when it becomes known and takes it away when the
    next one does. As a bill counts what was known at the end of the day after
    its cutoff, these changes are summed per contract, reading day and day of
    becoming known first; bills meet the sums on periods as long as the window.
    The changes are shuffled once, by contract and period, for both steps.
    """
    def period(day: Column) -> Column:
        return F.floor(day / F.lit(days + 1))

    # Versions known since ever count from before any bill.
    always = F.lit("0001-01-01").cast("date")
    live = history.where(live_filter() & F.col("contract_id").isNotNull() & F.col("date").isNotNull() & F.col("kwh").isNotNull())
    begin = F.struct(F.coalesce(calendar_day("valido_desde"), always).alias("_known"), F.col("kwh").alias("_change"))
    end = F.struct(calendar_day("valido_hasta").alias("_known"), (0 - F.col("kwh")).alias("_change"))
    day = F.unix_date(calendar_day("date"))
    changes = live.select("contract_id", day.alias("_day"), period(day).alias("_period"), F.inline(F.array(begin, end))).where(F.col("_known").isNotNull())
    daily = deal_by(changes, "contract_id", "_period").groupBy("contract_id", "_period", "_day", "_known").agg(exact_sum("_change").alias("_kwh"))
    cutoff = F.unix_date(calendar_day("cuttoff_date"))
    windows = bills.where(F.col("contract_id").isNotNull() & F.col("cuttoff_date").isNotNull()).select(
        "id", "contract_id", cutoff.alias("_end"), F.explode(F.array_distinct(F.array(period(cutoff - days), period(cutoff)))).alias("_period")
    )
    in_time = F.unix_date("_known") <= F.col("_end") + 1
    energy = (
        windows.join(daily, ["contract_id", "_period"]).where(F.col("_day").between(F.col("_end") - days, F.col("_end")))
        .groupBy("id").agg(
            F.coalesce(exact_sum(F.when(in_time, F.col("_kwh"))), F.lit(0.0)).alias("kwh_facturado"), exact_sum("_kwh").alias("kwh_actual")
        ).where("kwh_facturado <> kwh_actual")
    )
    return bills.select("id", "contract_id", "period", "total").join(energy, "id").select(
        F.col("id").alias("bill_id"), "contract_id", "period", "total", "kwh_facturado", "kwh_actual",
        (F.try_divide(F.col("total") * F.col("kwh_actual"), F.col("kwh_facturado")) - F.col("total")).alias("ajuste"),
    )


REBILLING_AFTER_CORRECTIONS_SQL = f"""
WITH h AS (SELECT *, CAST(date AS DATE) AS d, CAST(kwh AS DECIMAL(28,6)) AS k FROM ({READING_HISTORY_SQL}) x WHERE deleted_at = ''),
e AS (
  SELECT b.id, b.contract_id, b.period, b.total,
    coalesce(CAST(SUM(k) FILTER (coalesce(valido_desde < c + 2, true) AND coalesce(valido_hasta >= c + 2, true)) AS DOUBLE), 0) AS kwh_facturado,
    coalesce(CAST(SUM(k) FILTER (valido_hasta IS NULL) AS DOUBLE), 0) AS kwh_actual
  FROM (SELECT *, CAST(cuttoff_date AS DATE) AS c FROM bills) b JOIN h ON h.contract_id = b.contract_id AND h.d BETWEEN c - 30 AND c
  GROUP BY ALL
)
SELECT id AS bill_id, contract_id, period, total, kwh_facturado, kwh_actual,
       CASE WHEN kwh_facturado <> 0 THEN total * kwh_actual / kwh_facturado - total END AS ajuste
FROM e WHERE kwh_facturado <> kwh_actual
"""
