"""What customers owe: time to payment, collections with subtotals, and account statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.expressions import EXACT_TYPE, calendar_day, exact, exact_sum, label_in, month_text, percent

SUCCESS = ("paid", "completed")
NOT_OWED = ("", "cancelled")


def owed() -> Column:
    """Bills that a customer has to pay: with a status, and not cancelled."""
    return F.col("status").isNotNull() & ~label_in("status", NOT_OWED)


def time_to_payment(bills: DataFrame, payments: DataFrame, last_day: str = "2024-12-31", statuses: Sequence[str] = SUCCESS) -> DataFrame:
    """Per billing period, the share of bills still unpaid after each number of days.

    Bills without a payment by ``last_day`` count as open until then instead of
    being left out, so recent periods are not made to look better than they are
    (the Kaplan-Meier estimate). ``en_riesgo`` bills were still unpaid just
    before ``dias`` days after their cutoff, ``pagadas`` of them were paid then,
    and ``pendiente`` is the share that is left. Counts are summed per period
    and day first; the running figures go over those few rows.
    """
    last = F.lit(last_day).cast("date")
    first_paid = (
        payments.where(label_in("status", statuses) & F.col("bill_id").isNotNull() & (calendar_day("paid_at") <= last))
        .groupBy(F.col("bill_id").alias("id")).agg(F.min(calendar_day("paid_at")).alias("_paid"))
    )
    cutoff = calendar_day("cuttoff_date")
    counted = bills.where((F.col("total") > 0) & (cutoff <= last) & owed()).select("id", "period", cutoff.alias("_cutoff"))
    days = F.greatest(F.date_diff(F.coalesce("_paid", last), "_cutoff"), F.lit(0))
    per_day = counted.join(first_paid, "id", "left").groupBy("period", days.alias("dias")).agg(
        F.count("*").alias("_bills"), F.count("_paid").alias("pagadas")
    )
    by_period = Window.partitionBy("period")
    at_risk = per_day.withColumn(
        "en_riesgo", F.sum("_bills").over(by_period.orderBy(F.desc("dias")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where("pagadas > 0")
    so_far = by_period.orderBy("dias").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return at_risk.select(
        "period", "dias", "en_riesgo", "pagadas", F.product(1 - F.col("pagadas") / F.col("en_riesgo")).over(so_far).alias("pendiente")
    )


def collection_subtotals(
    bills: DataFrame, payments: DataFrame, contracts: DataFrame, days: int = 30, statuses: Sequence[str] = SUCCESS
) -> DataFrame:
    """Billed and collected amounts per company, contract and period, with subtotals and a grand total.

    ``nivel`` names what a row covers: ``periodo``, ``contrato``, ``empresa`` or
    ``total``; columns that a level does not name are NULL. Every pair of a bill
    and a successful payment counts. Payments are counted per bill before they
    meet the bills, so a bill is one row however often it is paid.
    """
    paid_days = (
        payments.where(label_in("status", statuses) & F.col("bill_id").isNotNull())
        .groupBy(F.col("bill_id").alias("id"), calendar_day("paid_at").alias("_day")).agg(F.count("*").alias("_n"))
    )
    billed = bills.where(F.col("total").isNotNull()).select("id", "contract_id", "period", "total", calendar_day("cuttoff_date").alias("_cutoff"))
    soon = F.date_diff("_day", "_cutoff") <= days
    paid = billed.join(paid_days, "id").groupBy("id").agg(F.sum("_n").alias("_all"), F.sum(F.when(soon, F.col("_n"))).alias("_soon"))
    owners = contracts.where(F.col("contract_id").isNotNull()).groupBy("contract_id").agg(F.min("company_id").alias("company_id"))
    rows = billed.join(paid, "id", "left").join(owners, "contract_id", "left")

    def amount(times: str) -> Column:
        return F.coalesce(exact_sum(F.when(F.col(times) > 0, F.col("total") * F.col(times))), F.lit(0.0))

    levels = rows.rollup("company_id", "contract_id", "period").agg(
        F.grouping_id().alias("_level"), F.count("*").alias("total_facturas"), exact_sum("total").alias("monto_facturado"),
        amount("_all").alias("monto_pagado_total"), amount("_soon").alias("monto_pagado_30_dias"),
    )
    names = F.when(F.col("_level") == 0, "periodo").when(F.col("_level") == 1, "contrato").when(F.col("_level") == 3, "empresa").otherwise("total")
    return levels.select(
        names.alias("nivel"), "company_id", "contract_id", "period", "total_facturas", "monto_facturado", "monto_pagado_total",
        "monto_pagado_30_dias", percent(F.col("monto_pagado_30_dias"), F.col("monto_facturado"), 2).alias("porcentaje_recuperacion_30_dias"),
    )


def contract_statements(bills: DataFrame, payments: DataFrame, statuses: Sequence[str] = SUCCESS) -> DataFrame:
    """Every contract's bills and payments in order of time, with the balance owed after each.

    A payment carries no amount and credits its whole bill, each time it is
    paid. The balance is the opening balance of the month plus what happened in
    it so far: months are summed first, so a contract with very many bills is
    worked on month by month by several tasks.
    """
    finite = F.abs(F.col("total")) < float("inf")
    counted = bills.where(F.col("contract_id").isNotNull() & F.col("cuttoff_date").isNotNull() & finite & owed())
    paid = payments.where(label_in("status", statuses) & F.col("paid_at").isNotNull()).select(F.col("id").alias("documento"), "bill_id", "paid_at")
    credits = paid.join(counted.select(F.col("id").alias("bill_id"), "contract_id", "total"), "bill_id")
    rows = counted.select(
        "contract_id", F.lit("factura").alias("tipo"), F.col("id").alias("documento"), F.col("cuttoff_date").alias("fecha"), F.col("total").alias("importe")
    ).union(credits.select("contract_id", F.lit("pago"), "documento", "paid_at", 0 - F.col("total"))).withColumn("_month", month_text("fecha"))
    before = Window.partitionBy("contract_id").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        rows.groupBy("contract_id", "_month").agg(F.sum(exact("importe")).alias("_sum"))
        .select("contract_id", "_month", F.coalesce(F.sum("_sum").over(before), F.lit(0).cast(EXACT_TYPE)).alias("_opening"))
    )
    in_month = Window.partitionBy("contract_id", "_month").orderBy("fecha", "tipo", "documento").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.withColumn("_running", F.sum(exact("importe")).over(in_month))
    return running.join(opening, ["contract_id", "_month"]).select(
        "contract_id", "tipo", "documento", "fecha", "importe", (F.col("_opening") + F.col("_running")).cast("double").alias("saldo")
    )


# Reference SQL (DuckDB) over the tables registered as views.

_OWED = "b.status IS NOT NULL AND lower(strip_accents(b.status)) NOT IN ('', 'cancelled')"
_SUCCESS = "lower(strip_accents(p.status)) IN ('paid', 'completed')"

TIME_TO_PAYMENT_SQL = f"""
WITH f AS (
  SELECT bill_id, MIN(CAST(paid_at AS DATE)) AS paid FROM payments p
  WHERE {_SUCCESS} AND CAST(paid_at AS DATE) <= DATE '2024-12-31' GROUP BY bill_id
),
d AS (
  SELECT period, f.paid, greatest(date_diff('day', CAST(cuttoff_date AS DATE), coalesce(f.paid, DATE '2024-12-31')), 0) AS dias
  FROM bills b LEFT JOIN f ON f.bill_id = b.id
  WHERE total > 0 AND CAST(cuttoff_date AS DATE) <= DATE '2024-12-31' AND {_OWED}
),
n AS (SELECT period, dias, COUNT(*) AS bills, COUNT(paid) AS pagadas FROM d GROUP BY ALL),
r AS (SELECT *, SUM(bills) OVER (PARTITION BY period ORDER BY dias DESC) AS en_riesgo FROM n)
SELECT period, CAST(dias AS INTEGER) AS dias, CAST(en_riesgo AS BIGINT) AS en_riesgo, pagadas,
       product(1 - pagadas / en_riesgo) OVER (PARTITION BY period ORDER BY dias) AS pendiente
FROM r WHERE pagadas > 0
"""

COLLECTION_SUBTOTALS_SQL = f"""
WITH b AS (
  SELECT b.id, b.contract_id, b.period, b.total, b.cuttoff_date, c.company_id
  FROM bills b LEFT JOIN contracts c ON c.contract_id = b.contract_id WHERE b.total IS NOT NULL
),
p AS (
  SELECT b.id, COUNT(*) AS n, COUNT(*) FILTER (date_diff('day', CAST(b.cuttoff_date AS DATE), CAST(p.paid_at AS DATE)) <= 30) AS soon
  FROM b JOIN payments p ON p.bill_id = b.id WHERE {_SUCCESS} GROUP BY b.id
),
s AS (
  SELECT company_id, contract_id, period, GROUPING(company_id, contract_id, period) AS g, COUNT(*) AS n,
         CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) AS billed,
         coalesce(CAST(SUM(CAST(total * p.n AS DECIMAL(28,6))) AS DOUBLE), 0) AS paid,
         coalesce(CAST(SUM(CAST(total * p.soon AS DECIMAL(28,6))) AS DOUBLE), 0) AS soon
  FROM b LEFT JOIN p USING (id) GROUP BY ROLLUP (company_id, contract_id, period)
)
SELECT CASE g WHEN 0 THEN 'periodo' WHEN 1 THEN 'contrato' WHEN 3 THEN 'empresa' ELSE 'total' END AS nivel,
       company_id, contract_id, period, n AS total_facturas, billed AS monto_facturado, paid AS monto_pagado_total,
       soon AS monto_pagado_30_dias,
       round_even(CASE WHEN billed <> 0 THEN soon / billed * 100 END, 2) AS porcentaje_recuperacion_30_dias
FROM s
"""

CONTRACT_STATEMENTS_SQL = f"""
WITH c AS (
  SELECT * FROM bills b WHERE contract_id IS NOT NULL AND cuttoff_date IS NOT NULL AND isfinite(total) AND {_OWED}
),
r AS (
  SELECT contract_id, 'factura' AS tipo, id AS documento, cuttoff_date AS fecha, total AS importe FROM c
  UNION ALL
  SELECT c.contract_id, 'pago', p.id, p.paid_at, -c.total FROM payments p JOIN c ON c.id = p.bill_id
  WHERE p.paid_at IS NOT NULL AND {_SUCCESS}
)
SELECT *, CAST(SUM(CAST(importe AS DECIMAL(28,6))) OVER (
  PARTITION BY contract_id ORDER BY fecha, tipo, documento ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS saldo
FROM r
"""
