"""The materialized period summary and the daily refresh jobs.

``kpi_summary`` computes one row per billing period; ``refresh_kpi_table``
saves it as the stored summary, replacing the previous content;
``refresh_kpi_periods`` recomputes chosen periods only; ``daily_kpi_refresh`` is
the end-to-end daily run that drops orphan rows, builds the dashboard and the
summary, and saves both. Every job replaces its outputs once the new ones are
complete (see ``sinks.versions``): a job that stops midway leaves the old tables
in place, and re-running it on the same inputs gives the same tables.

The summary holds one row per period, so it stays small however large the
bills grow, and a partial refresh writes it whole.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.expressions import exact_sum
from gridledger.plans.dashboard import KPI_DASHBOARD_SQL, kpi_dashboard
from gridledger.sinks.versions import read_version, save_version
from gridledger.sources.integrity import write_foreign_key_split
from gridledger.sources.tables import Tables

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType(), True),
        T.StructField("total_facturado", T.DoubleType(), True),
        T.StructField("total_facturas", T.LongType(), True),
        T.StructField("calculado_el", T.DateType(), True),
    ]
)


def _as_date(as_of: str | dt.date):
    return F.lit(str(as_of)).cast("date")


def kpi_summary(bills: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per period (exact text, NULL one group): billed total, bill count, and ``as_of``."""
    return bills.groupBy("period").agg(
        exact_sum("total").alias("total_facturado"),
        F.count(F.lit(1)).alias("total_facturas"),
    ).select("period", "total_facturado", "total_facturas", _as_date(as_of).alias("calculado_el"))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_version(spark, path, SUMMARY_SCHEMA)


def refresh_kpi_table(summary: DataFrame, path: str) -> None:
    """Save a period summary at ``path``, replacing what was there."""
    save_version(summary, path)


def _period_in(periods: Sequence[str | None]):
    named = [p for p in periods if p is not None]
    cond = F.col("period").isin(named) if named else F.lit(False)
    if any(p is None for p in periods):
        cond = cond | F.col("period").isNull()
    return cond


def refresh_kpi_periods(
    spark: SparkSession, bills: DataFrame, path: str, periods: Sequence[str | None], as_of: str | dt.date
) -> None:
    """Recompute the listed periods of the stored summary and replace only those.

    A listed period that no longer has bills is dropped; other periods keep
    their rows and calculation date.
    """
    listed = _period_in(periods)
    current = read_summary(spark, path).where(~F.coalesce(listed, F.lit(False)))
    fresh = kpi_summary(bills.where(listed), as_of)
    save_version(current.unionByName(fresh), path)


def daily_kpi_refresh(
    tables: Tables, dashboard_path: str, summary_path: str, as_of: str | dt.date, work_folder: str
) -> DataFrame:
    """Drop orphan rows, save the KPI dashboard and the period summary; return the dashboard.

    The tables are first split by their references into ``work_folder`` (see
    ``write_foreign_key_split``), so the dashboard's branches read stored
    accepted rows instead of re-checking references each. The returned frame
    is read back from the saved dashboard table.
    """
    good = write_foreign_key_split(tables, work_folder)
    save_version(kpi_dashboard(good), dashboard_path)
    save_version(kpi_summary(good.bills, as_of), summary_path)
    return read_version(good.bills.sparkSession, dashboard_path)


# Reference SQL (DuckDB) for the summary, over tables registered as views.


def kpi_summary_sql(as_of: str) -> str:
    return f"""
SELECT period, CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) AS total_facturado,
       COUNT(*) AS total_facturas, DATE '{as_of}' AS calculado_el
FROM bills GROUP BY period
"""


KPI_SUMMARY_SQL = kpi_summary_sql("2025-01-01")
REFRESH_KPI_TABLE_SQL = KPI_SUMMARY_SQL
REFRESH_KPI_PERIODS_SQL = """
SELECT period, CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) AS total_facturado,
       COUNT(*) AS total_facturas,
       CASE WHEN period IN ('2024-11', '2024-12') THEN DATE '2025-01-02' ELSE DATE '2025-01-01' END
           AS calculado_el
FROM bills GROUP BY period
"""

# The dashboard over the tables with orphan rows removed, parents first.
DAILY_KPI_REFRESH_SQL = f"""
WITH contracts AS (
  SELECT * FROM main.contracts
  WHERE company_id IS NULL OR company_id IN (SELECT company_id FROM main.companies)
),
bills AS (
  SELECT * FROM main.bills
  WHERE contract_id IS NULL OR contract_id IN (SELECT contract_id FROM contracts)
),
consumptions AS (
  SELECT * FROM main.consumptions
  WHERE contract_id IS NULL OR contract_id IN (SELECT contract_id FROM contracts)
),
bill_details AS (
  SELECT * FROM main.bill_details WHERE bill_id IS NULL OR bill_id IN (SELECT id FROM bills)
),
payments AS (
  SELECT * FROM main.payments WHERE bill_id IS NULL OR bill_id IN (SELECT id FROM bills)
)
SELECT * FROM ({KPI_DASHBOARD_SQL}) d
"""
