"""Consumption analytics over hourly meter readings.

Monthly and daily totals per contract, day-over-day variation with an anomaly
class, and the largest consumers. All of them read only live readings (see
``live_filter``), sum energy exactly to six decimals, and group by the reading's
calendar day.

Scale notes: most aggregations here are hash aggregates with a map-side partial
step, so a contract holding a large share of the readings is combined on each
mapper before the shuffle. Monthly summaries shuffle the readings by contract
and month instead, so a task holds its share of the contract-months and a large
contract is spread over its months. The month filter is a timestamp range so that it reaches the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.expressions import (
    calendar_day,
    exact_sum,
    live_filter,
    month_bounds,
    month_text,
    percent,
    round_half_even,
)
from gridledger.functions.joins import deal_by

ANOMALY_HIGH = "ANOMALIA ALTO (+50%+)"
ANOMALY_LOW = "ANOMALIA BAJO (-50%-)"
NORMAL = "Normal"
MODERATE = "Variacion moderada"
FIRST_DAY = "Primer dia"
# Change reported when the previous day was zero and today is positive.
FROM_ZERO_CHANGE = 999.99


def _consumption_summary(readings: DataFrame, keys: list) -> DataFrame:
    """kWh total, daily mean, day count and row count per ``keys``.

    Aggregated in two explicit steps, first per (keys, day) and then per
    keys, so the distinct-day count needs no row expansion. Readings are
    shuffled by ``keys`` once, which serves both steps: a contract has few
    readings a day, so nothing is gained by adding them up before.
    """
    dealt = deal_by(readings.select(*keys, calendar_day("date").alias("_day"), "kwh"), *keys)
    per_day = dealt.groupBy(*keys, "_day").agg(
        exact_sum("kwh").alias("_kwh"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_day.groupBy(*keys)
        .agg(
            exact_sum("_kwh").alias("kwh_total"),
            F.count("_day").alias("dias_con_consumo"),
            F.sum("_rows").cast("bigint").alias("total_registros"),
        )
        .withColumn(
            "kwh_promedio_diario",
            round_half_even(F.col("kwh_total") / F.col("dias_con_consumo"), 2),
        )
    )


def monthly_consumption(
    consumptions: DataFrame, year: int = 2024, month: int = 7, live: str = "empty"
) -> DataFrame:
    """Per contract, one calendar month of live consumption.

    kWh total, total divided by the number of distinct days that have a
    reading (2 decimals), that day count, and the row count. Zero, negative
    and NULL readings count as rows and days; repeated readings all count.
    ``live="null"`` shows the readings a NULL delete marker leaves out of the
    default figure, and ``live="either"`` counts both conventions. Of readings
    stored by ``month``, only that month's folder is read.
    """
    start, end = month_bounds(year, month)
    if "month" in consumptions.columns:
        consumptions = consumptions.where(F.col("month") == F.lit(f"{year:04d}-{month:02d}"))
    readings = consumptions.where(live_filter(live) & (F.col("date") >= start) & (F.col("date") < end))
    return _consumption_summary(readings, ["contract_id"]).select(
        "contract_id", "kwh_total", "kwh_promedio_diario", "dias_con_consumo", "total_registros"
    )


def monthly_consumption_null_marker(
    consumptions: DataFrame, year: int = 2024, month: int = 7
) -> DataFrame:
    """The month's consumption over readings whose delete marker is NULL."""
    return monthly_consumption(consumptions, year, month, live="null")


def monthly_consumption_any_marker(
    consumptions: DataFrame, year: int = 2024, month: int = 7
) -> DataFrame:
    """The month's consumption over readings with an empty or NULL delete marker."""
    return monthly_consumption(consumptions, year, month, live="either")


def consumption_by_contract_month(consumptions: DataFrame, live: str = "empty") -> DataFrame:
    """Monthly consumption for every contract and every month in one pass."""
    readings = consumptions.where(live_filter(live) & F.col("date").isNotNull())
    return _consumption_summary(
        readings.withColumn("month", month_text("date")), ["contract_id", "month"]
    ).select(
        "contract_id", "month", "kwh_total", "kwh_promedio_diario", "dias_con_consumo",
        "total_registros",
    )


def daily_consumption(consumptions: DataFrame, live: str = "empty") -> DataFrame:
    """Live kWh per contract and calendar day, summed over meters and hours."""
    return (
        consumptions.where(live_filter(live))
        .groupBy("contract_id", calendar_day("date").alias("fecha"))
        .agg(exact_sum("kwh").alias("kwh_diario"))
    )


def classify_change(change: F.Column, high: float = 50.0, normal: float = 10.0) -> F.Column:
    """Anomaly class of a rounded day-over-day percent change."""
    return (
        F.when(change.isNull(), F.lit(FIRST_DAY))
        .when(change > high, F.lit(ANOMALY_HIGH))
        .when(change < -high, F.lit(ANOMALY_LOW))
        .when(change.between(-normal, normal), F.lit(NORMAL))
        .otherwise(F.lit(MODERATE))
    )


def daily_variation(
    consumptions: DataFrame,
    anomaly_pct: float = 50.0,
    normal_pct: float = 10.0,
    live: str = "empty",
) -> DataFrame:
    """Day-over-day percent change of each contract's daily consumption.

    The previous value is the contract's previous observed day (days without
    readings are skipped). The change is NULL on a contract's first day; from
    a zero day it is 999.99 when today is positive and otherwise 0. The class
    is taken from the change rounded to two decimals.

    The window runs over daily sums, at most one row per contract and day, so
    even the largest contract is a bounded sequence per task.
    """
    daily = daily_consumption(consumptions, live)
    by_contract = Window.partitionBy("contract_id").orderBy(F.col("fecha").asc_nulls_first())
    today = F.col("kwh_diario")
    prev = F.col("kwh_dia_anterior")
    change = (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.when(today > 0, F.lit(FROM_ZERO_CHANGE)).otherwise(F.lit(0.0)))
        .otherwise(round_half_even((today - prev) / prev * F.lit(100.0), 2))
    )
    return (
        daily.withColumn("kwh_dia_anterior", F.lag("kwh_diario", 1).over(by_contract))
        .withColumn("variacion_porcentual", change)
        .withColumn(
            "clasificacion_anomalia",
            classify_change(F.col("variacion_porcentual"), anomaly_pct, normal_pct),
        )
        .select(
            "contract_id", "fecha", "kwh_diario", "kwh_dia_anterior", "variacion_porcentual",
            "clasificacion_anomalia",
        )
    )


def top_consumers(consumptions: DataFrame, n: int = 100, live: str = "empty") -> DataFrame:
    """The ``n`` contracts with the largest all-time live consumption.

    Ties at the boundary go to the smaller contract ID. The ranking keeps
    only the top rows of each partition before merging them, so no task holds
    more than ``n`` candidates from another.
    """
    totals = (
        consumptions.where(live_filter(live) & F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(exact_sum("kwh").alias("kwh_total"))
        .where(F.col("kwh_total").isNotNull())
    )
    order = [F.col("kwh_total").desc(), F.col("contract_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "contract_id",
        "kwh_total",
    )


def readings_outside_contract(
    consumptions: DataFrame, contracts: DataFrame, live: str = "empty"
) -> DataFrame:
    """Per contract and month, live readings dated outside the contract's dates.

    A reading day is outside when it is before the start day or after the end
    day (an open contract has no end). Readings are first reduced to one row
    per (contract, day), so the join with contracts moves daily sums rather
    than hourly rows, and a very large contract is already spread over days.
    """
    daily = (
        consumptions.where(live_filter(live) & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("contract_id", calendar_day("date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("kwh").alias("_kwh"))
    )
    spans = contracts.select(
        F.col("contract_id").alias("_contract"),
        calendar_day("start_date").alias("_start"),
        calendar_day("end_date").alias("_end"),
    )
    outside = (F.col("_day") < F.col("_start")) | (F.col("_end").isNotNull() & (F.col("_day") > F.col("_end")))
    return (
        daily.join(spans, F.col("contract_id") == F.col("_contract"), "inner")
        .where(outside)
        .groupBy("contract_id", F.date_format("_day", "yyyy-MM").alias("month"))
        .agg(
            F.sum("_n").cast("bigint").alias("lecturas"),
            exact_sum("_kwh").alias("kwh_total"),
        )
    )


def market_label(column: str = "market_type") -> F.Column:
    """A contract's market type in lower case without surrounding spaces.

    Deliveries spell the same market several ways (``Regulado``, ``regulado``,
    ``' regulado'``); this is the one spelling reports group by. NULL stays NULL.
    """
    return F.lower(F.trim(F.col(column)))


def consumption_by_market_month(
    consumptions: DataFrame, contracts: DataFrame, live: str = "empty"
) -> DataFrame:
    """Per market type and month: contracts with live readings, kWh and reading count.

    Readings are first summed per (contract, month) with a map-side partial
    aggregate, so the join with contracts moves one row per contract-month
    however many hourly readings a contract has. Each contract counts under
    every distinct market label it is listed with; readings of unknown
    contracts are left out (the orphan checks report them).
    """
    per_contract = (
        consumptions.where(live_filter(live) & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("contract_id", month_text("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("kwh").alias("_kwh"))
    )
    markets = contracts.where(F.col("contract_id").isNotNull()).select(
        F.col("contract_id").alias("_contract"), market_label().alias("market_type")
    ).distinct()
    return (
        per_contract.join(markets, F.col("contract_id") == F.col("_contract"), "inner")
        .groupBy("market_type", "month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("contratos"),
            exact_sum("_kwh").alias("kwh_total"),
            F.sum("_n").cast("bigint").alias("total_registros"),
        )
    )


def solar_consumption_change(
    consumptions: DataFrame,
    contracts: DataFrame,
    companies: DataFrame,
    window_days: int = 90,
    live: str = "empty",
) -> DataFrame:
    """Grid consumption of self-generating companies before and after solar starts.

    For each company with a solar start date: live kWh over its contracts in
    the ``window_days`` days before the start day and in the ``window_days``
    days from it, the number of days with readings on each side, the daily
    average on each side (2 dp) and the percent change of that average (1 dp;
    NULL without readings before). Companies without readings in either window
    are listed with zeros.

    Readings are reduced to one row per (contract, day) before any join, and
    then per (company, day), so a company holding a large share of the readings
    is combined on every mapper before it reaches one task.
    """
    daily = (
        consumptions.where(live_filter(live) & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("contract_id", calendar_day("date").alias("_day"))
        .agg(exact_sum("kwh").alias("_kwh"))
    )
    owners = contracts.where(F.col("contract_id").isNotNull() & F.col("company_id").isNotNull()).select(
        F.col("contract_id").alias("_contract"), F.col("company_id").alias("_company")
    ).distinct()
    starts = companies.where(F.col("company_id").isNotNull() & F.col("solar_starts_at").isNotNull()).select(
        "company_id", calendar_day("solar_starts_at").alias("inicio_solar")
    ).distinct()
    in_window = (F.col("_day") >= F.date_sub("inicio_solar", window_days)) & (
        F.col("_day") < F.date_add("inicio_solar", window_days)
    )
    by_day = (
        daily.join(owners, F.col("contract_id") == F.col("_contract"), "inner")
        .join(starts, F.col("_company") == F.col("company_id"), "inner")
        .where(in_window)
        .groupBy("company_id", "inicio_solar", "_day")
        .agg(exact_sum("_kwh").alias("_kwh"))
    )
    before = F.col("_day") < F.col("inicio_solar")
    sides = by_day.groupBy(F.col("company_id").alias("_c"), F.col("inicio_solar").alias("_s")).agg(
        exact_sum(F.when(before, F.col("_kwh"))).alias("_kb"),
        exact_sum(F.when(~before, F.col("_kwh"))).alias("_ka"),
        F.count_if(before).alias("_db"),
        F.count_if(~before).alias("_da"),
    )
    joined = starts.join(
        sides, (F.col("company_id") == F.col("_c")) & (F.col("inicio_solar") == F.col("_s")), "left"
    )
    kwh_before = F.coalesce(F.col("_kb").cast("double"), F.lit(0.0))
    kwh_after = F.coalesce(F.col("_ka").cast("double"), F.lit(0.0))
    days_before = F.coalesce(F.col("_db"), F.lit(0)).cast("bigint")
    days_after = F.coalesce(F.col("_da"), F.lit(0)).cast("bigint")
    avg_before = F.try_divide(kwh_before, days_before.cast("double"))
    avg_after = F.try_divide(kwh_after, days_after.cast("double"))
    return joined.select(
        "company_id",
        "inicio_solar",
        kwh_before.alias("kwh_antes"),
        kwh_after.alias("kwh_despues"),
        days_before.alias("dias_antes"),
        days_after.alias("dias_despues"),
        round_half_even(avg_before, 2).alias("kwh_dia_antes"),
        round_half_even(avg_after, 2).alias("kwh_dia_despues"),
        round_half_even(F.try_divide(avg_after - avg_before, avg_before) * F.lit(100.0), 1).alias("cambio_pct"),
    )


def hourly_load_profile(consumptions: DataFrame, live: str = "empty") -> DataFrame:
    """The load curve: per month and hour of day, live readings, kWh and contracts.

    Per (month, hour): the number of live readings, their exact kWh total, the
    average kWh per reading (2 dp; NULL kWh readings count as readings but add
    nothing) and the number of distinct contracts. Readings without a date or
    an hour are left out. The distinct count is planned as a two-level
    aggregate keyed by (month, hour, contract), so no group gathers in one task.
    """
    readings = consumptions.where(live_filter(live) & F.col("date").isNotNull() & F.col("hour").isNotNull())
    total = exact_sum("kwh")
    return readings.groupBy(month_text("date").alias("month"), "hour").agg(
        F.count(F.lit(1)).alias("lecturas"),
        total.cast("double").alias("kwh_total"),
        round_half_even(F.try_divide(total.cast("double"), F.count(F.lit(1)).cast("double")), 2).alias(
            "kwh_promedio"
        ),
        F.count_distinct("contract_id").alias("contratos"),
    )


def reading_coverage(consumptions: DataFrame, live: str = "empty") -> DataFrame:
    """Completeness of hourly metering: per contract and month, hours with a live reading.

    An hour slot is a calendar day and an hour from 0 to 23; a slot counts once
    however many readings or meters it has. Per (contract, month): slots with
    at least one live reading, the month's slots (days in the month times 24)
    and the coverage in percent (1 dp). Readings without a contract, a date or
    a valid hour are left out. Slots are made distinct first, keyed by
    (contract, day, hour), so a large contract is spread over many tasks.
    """
    slots = (
        consumptions.where(
            live_filter(live)
            & F.col("contract_id").isNotNull()
            & F.col("date").isNotNull()
            & F.col("hour").between(0, 23)
        )
        .select("contract_id", calendar_day("date").alias("_day"), "hour")
        .distinct()
    )
    per_month = slots.groupBy("contract_id", F.date_format("_day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("horas_con_lectura"),
        (F.dayofmonth(F.last_day(F.min("_day"))) * F.lit(24)).cast("bigint").alias("horas_del_mes"),
    )
    return per_month.withColumn(
        "cobertura_pct",
        percent(F.col("horas_con_lectura").cast("double"), F.col("horas_del_mes").cast("double"), 1),
    )


def meter_changes(consumptions: DataFrame, live: str = "empty") -> DataFrame:
    """Contract-months metered by more than one meter, as after a meter swap.

    Per (contract, month) with live readings from two or more distinct meters
    (NULL meter IDs do not count as meters): the number of meters, the first
    and last reading day and the readings. Spark plans the distinct count as a
    two-level aggregate keyed by (contract, month, meter).
    """
    readings = consumptions.where(live_filter(live) & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
    return (
        readings.groupBy("contract_id", month_text("date").alias("month"))
        .agg(
            F.count_distinct("meter_id").alias("medidores"),
            F.min(calendar_day("date")).alias("primer_dia"),
            F.max(calendar_day("date")).alias("ultimo_dia"),
            F.count(F.lit(1)).alias("lecturas"),
        )
        .where(F.col("medidores") > 1)
    )


def active_contracts_by_month(contracts: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """The contract portfolio over time: per month and market type, active, new and ended contracts.

    A contract is active from the month of its start day through the month of
    its end day, or through the month of ``as_of`` when it has no end or ends
    later. Contracts without a start, starting after ``as_of``, or ending
    before they start are never active. Per (month, market type, read by
    ``market_label``): active contracts, contracts starting that month and
    contracts ending that month (on or before ``as_of``). Each contract is
    expanded into its active months, so the work grows with contracts times
    months and every month is counted by many tasks.
    """
    end = F.lit(as_of).cast("date")
    spans = (
        contracts.where(F.col("contract_id").isNotNull())
        .select(
            "contract_id",
            market_label().alias("market_type"),
            calendar_day("start_date").alias("_start"),
            calendar_day("end_date").alias("_end"),
        )
        .distinct()
        .withColumn("_last", F.least(F.coalesce(F.col("_end"), end), end))
        .where(F.col("_start").isNotNull() & (F.col("_start") <= end) & (F.col("_last") >= F.col("_start")))
    )
    months = spans.withColumn(
        "_month",
        F.explode(
            F.sequence(
                F.trunc("_start", "month"), F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH")
            )
        ),
    )
    starts = F.col("_month") == F.trunc("_start", "month")
    ends = F.col("_end").isNotNull() & (F.col("_end") <= end) & (F.col("_month") == F.trunc("_end", "month"))
    return months.groupBy(F.date_format("_month", "yyyy-MM").alias("month"), "market_type").agg(
        F.count(F.lit(1)).alias("activos"),
        F.count_if(starts).cast("bigint").alias("altas"),
        F.count_if(ends).cast("bigint").alias("bajas"),
    )


# Reference SQL (DuckDB) for the jobs above, over tables registered as views.

_EXACT_KWH = "CAST(SUM(CAST(kwh AS DECIMAL(28,6))) AS DOUBLE)"


def _monthly_sql(marker: str) -> str:
    return f"""
SELECT contract_id,
       {_EXACT_KWH} AS kwh_total,
       round_even({_EXACT_KWH} / COUNT(DISTINCT CAST(date AS DATE)) * 100, 0) / 100 + 0.0
           AS kwh_promedio_diario,
       COUNT(DISTINCT CAST(date AS DATE)) AS dias_con_consumo,
       COUNT(*) AS total_registros
FROM consumptions
WHERE {marker}
  AND date >= TIMESTAMP '2024-07-01 00:00:00' AND date < TIMESTAMP '2024-08-01 00:00:00'
GROUP BY contract_id
"""


MONTHLY_CONSUMPTION_SQL = _monthly_sql("deleted_at = ''")
MONTHLY_CONSUMPTION_NULL_MARKER_SQL = _monthly_sql("deleted_at IS NULL")
MONTHLY_CONSUMPTION_ANY_MARKER_SQL = _monthly_sql("(deleted_at = '' OR deleted_at IS NULL)")

CONSUMPTION_BY_CONTRACT_MONTH_SQL = f"""
SELECT contract_id, strftime(date, '%Y-%m') AS month,
       {_EXACT_KWH} AS kwh_total,
       round_even({_EXACT_KWH} / COUNT(DISTINCT CAST(date AS DATE)) * 100, 0) / 100 + 0.0
           AS kwh_promedio_diario,
       COUNT(DISTINCT CAST(date AS DATE)) AS dias_con_consumo,
       COUNT(*) AS total_registros
FROM consumptions
WHERE deleted_at = '' AND date IS NOT NULL
GROUP BY contract_id, strftime(date, '%Y-%m')
"""

DAILY_CONSUMPTION_SQL = f"""
SELECT contract_id, CAST(date AS DATE) AS fecha, {_EXACT_KWH} AS kwh_diario
FROM consumptions
WHERE deleted_at = ''
GROUP BY contract_id, CAST(date AS DATE)
"""

DAILY_VARIATION_SQL = f"""
WITH daily AS ({DAILY_CONSUMPTION_SQL}),
prev AS (
  SELECT *, LAG(kwh_diario) OVER (PARTITION BY contract_id ORDER BY fecha ASC NULLS FIRST)
         AS kwh_dia_anterior
  FROM daily
),
chg AS (
  SELECT *, CASE
      WHEN kwh_dia_anterior IS NULL THEN NULL
      WHEN kwh_dia_anterior = 0 THEN CASE WHEN kwh_diario > 0 THEN 999.99 ELSE 0.0 END
      ELSE round_even((kwh_diario - kwh_dia_anterior) / kwh_dia_anterior * 100.0 * 100, 0)
           / 100 + 0.0
    END AS variacion_porcentual
  FROM prev
)
SELECT contract_id, fecha, kwh_diario, kwh_dia_anterior, variacion_porcentual,
  CASE
    WHEN variacion_porcentual IS NULL THEN 'Primer dia'
    WHEN variacion_porcentual > 50 THEN 'ANOMALIA ALTO (+50%+)'
    WHEN variacion_porcentual < -50 THEN 'ANOMALIA BAJO (-50%-)'
    WHEN variacion_porcentual BETWEEN -10 AND 10 THEN 'Normal'
    ELSE 'Variacion moderada'
  END AS clasificacion_anomalia
FROM chg
"""

TOP_CONSUMERS_SQL = f"""
WITH totals AS (
  SELECT contract_id, {_EXACT_KWH} AS kwh_total
  FROM consumptions
  WHERE deleted_at = '' AND contract_id IS NOT NULL
  GROUP BY contract_id
  HAVING {_EXACT_KWH} IS NOT NULL
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY kwh_total DESC, contract_id ASC) AS INTEGER) AS rank_no,
       contract_id, kwh_total
FROM totals
ORDER BY kwh_total DESC, contract_id ASC
LIMIT 100
"""

READINGS_OUTSIDE_CONTRACT_SQL = """
SELECT m.contract_id, strftime(CAST(m.date AS DATE), '%Y-%m') AS month,
       COUNT(*) AS lecturas, CAST(SUM(CAST(m.kwh AS DECIMAL(28,6))) AS DOUBLE) AS kwh_total
FROM consumptions m JOIN contracts c ON m.contract_id = c.contract_id
WHERE m.deleted_at = '' AND m.date IS NOT NULL
  AND (CAST(m.date AS DATE) < CAST(c.start_date AS DATE)
       OR (c.end_date IS NOT NULL AND CAST(m.date AS DATE) > CAST(c.end_date AS DATE)))
GROUP BY m.contract_id, strftime(CAST(m.date AS DATE), '%Y-%m')
"""

CONSUMPTION_BY_MARKET_MONTH_SQL = f"""
WITH m AS (
  SELECT DISTINCT contract_id, lower(trim(market_type)) AS market_type
  FROM contracts WHERE contract_id IS NOT NULL
)
SELECT m.market_type, strftime(c.date, '%Y-%m') AS month,
       COUNT(DISTINCT c.contract_id) AS contratos,
       {_EXACT_KWH} AS kwh_total,
       COUNT(*) AS total_registros
FROM consumptions c JOIN m ON c.contract_id = m.contract_id
WHERE c.deleted_at = '' AND c.date IS NOT NULL
GROUP BY 1, 2
"""

SOLAR_CONSUMPTION_CHANGE_SQL = """
WITH s AS (
  SELECT DISTINCT company_id, CAST(solar_starts_at AS DATE) AS inicio_solar
  FROM companies WHERE company_id IS NOT NULL AND solar_starts_at IS NOT NULL
),
k AS (
  SELECT DISTINCT contract_id, company_id FROM contracts
  WHERE contract_id IS NOT NULL AND company_id IS NOT NULL
),
r AS (
  SELECT s.company_id, s.inicio_solar, CAST(c.date AS DATE) AS d, c.kwh
  FROM consumptions c JOIN k ON c.contract_id = k.contract_id JOIN s ON k.company_id = s.company_id
  WHERE c.deleted_at = '' AND c.date IS NOT NULL
    AND CAST(c.date AS DATE) >= s.inicio_solar - INTERVAL 90 DAY
    AND CAST(c.date AS DATE) < s.inicio_solar + INTERVAL 90 DAY
),
a AS (
  SELECT company_id, inicio_solar,
         CAST(SUM(CAST(kwh AS DECIMAL(28,6))) FILTER (WHERE d < inicio_solar) AS DOUBLE) AS kb,
         CAST(SUM(CAST(kwh AS DECIMAL(28,6))) FILTER (WHERE d >= inicio_solar) AS DOUBLE) AS ka,
         COUNT(DISTINCT d) FILTER (WHERE d < inicio_solar) AS db,
         COUNT(DISTINCT d) FILTER (WHERE d >= inicio_solar) AS da
  FROM r GROUP BY 1, 2
),
j AS (
  SELECT s.company_id, s.inicio_solar, COALESCE(a.kb, 0.0) AS kwh_antes, COALESCE(a.ka, 0.0) AS kwh_despues,
         CAST(COALESCE(a.db, 0) AS BIGINT) AS dias_antes, CAST(COALESCE(a.da, 0) AS BIGINT) AS dias_despues
  FROM s LEFT JOIN a ON s.company_id = a.company_id AND s.inicio_solar = a.inicio_solar
),
v AS (
  SELECT *, kwh_antes / NULLIF(dias_antes, 0) AS pb, kwh_despues / NULLIF(dias_despues, 0) AS pa FROM j
)
SELECT company_id, inicio_solar, kwh_antes, kwh_despues, dias_antes, dias_despues,
       round_even(pb * 100, 0) / 100 + 0.0 AS kwh_dia_antes,
       round_even(pa * 100, 0) / 100 + 0.0 AS kwh_dia_despues,
       round_even((pa - pb) / NULLIF(pb, 0) * 100.0 * 10, 0) / 10 + 0.0 AS cambio_pct
FROM v
"""

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, hour, COUNT(*) AS lecturas,
       {_EXACT_KWH} AS kwh_total,
       round_even({_EXACT_KWH} / COUNT(*) * 100, 0) / 100 + 0.0 AS kwh_promedio,
       COUNT(DISTINCT contract_id) AS contratos
FROM consumptions
WHERE deleted_at = '' AND date IS NOT NULL AND hour IS NOT NULL
GROUP BY 1, 2
"""

READING_COVERAGE_SQL = """
WITH s AS (
  SELECT DISTINCT contract_id, CAST(date AS DATE) AS d, hour FROM consumptions
  WHERE deleted_at = '' AND contract_id IS NOT NULL AND date IS NOT NULL AND hour BETWEEN 0 AND 23
),
m AS (
  SELECT contract_id, strftime(d, '%Y-%m') AS month, COUNT(*) AS horas_con_lectura,
         CAST(day(last_day(MIN(d))) * 24 AS BIGINT) AS horas_del_mes
  FROM s GROUP BY 1, 2
)
SELECT *, round_even(horas_con_lectura / horas_del_mes * 100.0 * 10, 0) / 10 + 0.0 AS cobertura_pct FROM m
"""

METER_CHANGES_SQL = """
SELECT contract_id, strftime(date, '%Y-%m') AS month, COUNT(DISTINCT meter_id) AS medidores,
       MIN(CAST(date AS DATE)) AS primer_dia, MAX(CAST(date AS DATE)) AS ultimo_dia, COUNT(*) AS lecturas
FROM consumptions
WHERE deleted_at = '' AND contract_id IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT meter_id) > 1
"""

ACTIVE_CONTRACTS_BY_MONTH_SQL = """
WITH k AS (
  SELECT DISTINCT contract_id, lower(trim(market_type)) AS market_type,
         CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e
  FROM contracts WHERE contract_id IS NOT NULL
),
l AS (
  SELECT *, least(COALESCE(e, DATE '2025-01-01'), DATE '2025-01-01') AS last FROM k
  WHERE s IS NOT NULL AND s <= DATE '2025-01-01'
),
m AS (
  SELECT l.*, CAST(unnest(generate_series(date_trunc('month', s), date_trunc('month', last), INTERVAL 1 MONTH))
                      AS DATE) AS month_day
  FROM l WHERE last >= s
)
SELECT strftime(month_day, '%Y-%m') AS month, market_type, COUNT(*) AS activos,
       CAST(COUNT(*) FILTER (WHERE month_day = date_trunc('month', s)) AS BIGINT) AS altas,
       CAST(COUNT(*) FILTER (WHERE e IS NOT NULL AND e <= DATE '2025-01-01'
                             AND month_day = date_trunc('month', e)) AS BIGINT) AS bajas
FROM m GROUP BY 1, 2
"""
