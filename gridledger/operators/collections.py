"""Billing and collection analytics per billing period.

A payment carries no amount: a successful payment is worth its whole bill.
Success is a status label compared ignoring case and accents; the cohort jobs
default to ``paid`` and the recovery jobs to ``completed``, and both accept
any set of labels.

A bill with several successful payments counts once per payment ("fan-out"),
which can push recovery above 100%. ``first_payment_only=True`` keeps only a
bill's earliest successful payment instead.

Scale notes: payments are filtered and projected before the join with bills,
the join is on the bill key (unique among bills), so its output is never larger
than the payments side; each bill's earliest payment is found with a grouped
``min`` over a struct, which has a map-side partial step. Results are one row
per period, so the final joins between them are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import (
    calendar_day,
    exact_sum,
    label_in,
    live_filter,
    percent,
    round_half_even,
)
from gridledger.functions.joins import spread_join

GRADES = (
    (90.0, "Perfecto"),
    (75.0, "Bueno"),
    (50.0, "Regular"),
)
FAILING_GRADE = "Malo"


def successful_payments(
    payments: DataFrame, statuses: Sequence[str], first_payment_only: bool = False
) -> DataFrame:
    """``bill_id`` and ``paid_at`` of payments whose status is one of ``statuses``.

    With ``first_payment_only`` only each bill's earliest such payment is kept
    (by ``paid_at``, NULL last, then payment ID).
    """
    ok = payments.where(label_in("status", statuses))
    if not first_payment_only:
        return ok.select("bill_id", "paid_at")
    earliest = F.min(F.struct(F.col("paid_at").isNull().alias("late"), "paid_at", "id"))
    return (
        ok.where(F.col("bill_id").isNotNull())
        .groupBy("bill_id")
        .agg(earliest.alias("first"))
        .select("bill_id", F.col("first.paid_at").alias("paid_at"))
    )


def billing_by_period(bills: DataFrame) -> DataFrame:
    """Per period, over bills with a total: count, amount, first and last cutoff."""
    return (
        bills.where(F.col("total").isNotNull())
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("total_facturas"),
            exact_sum("total").alias("monto_facturado"),
            F.min("cuttoff_date").alias("primera_fecha_corte"),
            F.max("cuttoff_date").alias("ultima_fecha_corte"),
        )
    )


def payments_by_period(
    bills: DataFrame,
    payments: DataFrame,
    days: int = 30,
    statuses: Sequence[str] = ("paid",),
    first_payment_only: bool = False,
) -> DataFrame:
    """Per bill period, paid bill-payment pairs and their billed value.

    Overall and within ``days`` calendar days of the cutoff (the calendar day
    of payment minus that of cutoff at most ``days``; earlier payments count,
    NULL times never do).
    """
    paid = successful_payments(payments, statuses, first_payment_only)
    pairs = bills.where(F.col("total").isNotNull()).select(
        "id", "period", "total", "cuttoff_date"
    ).join(paid, F.col("id") == F.col("bill_id"), "inner")
    within = F.datediff(F.col("paid_at"), F.col("cuttoff_date")) <= F.lit(days)
    return pairs.groupBy("period").agg(
        F.count(F.lit(1)).alias("facturas_pagadas"),
        exact_sum("total").alias("monto_pagado"),
        exact_sum(F.when(within, F.col("total")).otherwise(F.lit(0.0))).alias("monto_pagado_30_dias"),
        F.count_if(within).cast("bigint").alias("facturas_pagadas_30_dias"),
    )


def grade(pct: F.Column) -> F.Column:
    out = F.lit(FAILING_GRADE)
    for threshold, label in reversed(GRADES):
        out = F.when(pct >= F.lit(threshold), F.lit(label)).otherwise(out)
    return out


def collection_cohort(
    bills: DataFrame,
    payments: DataFrame,
    days: int = 30,
    statuses: Sequence[str] = ("paid",),
    first_payment_only: bool = False,
) -> DataFrame:
    """Per billing period: billed, paid overall and within ``days``, and a grade.

    Every period of ``billing_by_period`` appears; a NULL period never matches
    the payment figures, so it shows zeros. Percentages are rounded to two
    decimals and NULL when nothing was billed; the grade uses the unrounded
    30-day percentage.
    """
    billed = billing_by_period(bills)
    paid = payments_by_period(bills, payments, days, statuses, first_payment_only)
    joined = billed.join(paid, billed["period"] == paid["period"], "left").select(
        billed["period"],
        "total_facturas",
        "monto_facturado",
        F.coalesce(paid["monto_pagado"], F.lit(0.0)).alias("monto_pagado_total"),
        F.coalesce(paid["monto_pagado_30_dias"], F.lit(0.0)).alias("monto_pagado_30_dias"),
        F.coalesce(paid["facturas_pagadas"], F.lit(0)).cast("bigint").alias("facturas_pagadas_total"),
        F.coalesce(paid["facturas_pagadas_30_dias"], F.lit(0))
        .cast("bigint")
        .alias("facturas_pagadas_30_dias"),
    )
    unrounded_30 = F.try_divide(F.col("monto_pagado_30_dias"), F.col("monto_facturado")) * F.lit(100.0)
    return joined.select(
        "*",
        percent(F.col("monto_pagado_total"), F.col("monto_facturado"), 2).alias(
            "porcentaje_recuperacion_total"
        ),
        percent(F.col("monto_pagado_30_dias"), F.col("monto_facturado"), 2).alias(
            "porcentaje_recuperacion_30_dias"
        ),
        grade(unrounded_30).alias("clasificacion_cobranza"),
    )


def recovery_by_horizon(
    bills: DataFrame,
    payments: DataFrame,
    horizons: Sequence[int] = (7, 30, 60),
    statuses: Sequence[str] = ("completed",),
    first_payment_only: bool = False,
) -> DataFrame:
    """Per period, amount billed and amount recovered by cutoff + N days.

    Bills count when their status is neither NULL nor empty. Each is paired
    with every successful payment (a bill without one is kept once), so a bill
    paid twice counts twice in both the billed and the paid amounts. A payment
    is within horizon N when ``paid_at <= cuttoff_date + N days``, comparing
    timestamps. Percentages have one decimal and are NULL when nothing was
    billed.
    """
    paid = successful_payments(payments, statuses, first_payment_only)
    rows = bills.where(F.col("status").isNotNull() & (F.col("status") != F.lit(""))).select(
        "id", "period", "total", "cuttoff_date"
    ).join(paid, F.col("id") == F.col("bill_id"), "left")
    sums = [exact_sum("total").alias("facturado_total")]
    for n in horizons:
        within = F.col("paid_at") <= F.col("cuttoff_date") + F.make_dt_interval(F.lit(n))
        sums.append(
            exact_sum(F.when(within, F.col("total")).otherwise(F.lit(0.0))).alias(f"pagado_{n}_dias")
        )
    agg = rows.groupBy("period").agg(*sums)
    pcts = [
        percent(F.col(f"pagado_{n}_dias"), F.col("facturado_total"), 1).alias(
            f"recuperacion_{n}_dias_pct"
        )
        for n in horizons
    ]
    return agg.select(
        "period", "facturado_total", *[f"pagado_{n}_dias" for n in horizons], *pcts
    )


def bill_reissues(bills: DataFrame, cancelled: str = "cancelled") -> DataFrame:
    """Contract and period pairs billed more than once.

    Per pair: the number of bills, how many are cancelled, and the first and
    last cutoff. Bills without a contract or a period are not pairs.
    """
    return (
        bills.where(F.col("contract_id").isNotNull() & F.col("period").isNotNull())
        .groupBy("contract_id", "period")
        .agg(
            F.count(F.lit(1)).alias("facturas"),
            F.count_if(label_in("status", [cancelled])).cast("bigint").alias("canceladas"),
            F.min("cuttoff_date").alias("primera_fecha_corte"),
            F.max("cuttoff_date").alias("ultima_fecha_corte"),
        )
        .where(F.col("facturas") > 1)
    )


def payment_methods_by_month(
    payments: DataFrame,
    statuses: Sequence[str] = ("paid", "completed"),
    failed: Sequence[str] = ("failed",),
) -> DataFrame:
    """Collection channels: per month of payment and method, attempts and outcomes.

    The method is compared in lower case without surrounding spaces; payments
    without a time fall in a NULL month. Per group: all payments, successful
    ones (``statuses``), failed ones (``failed``), and the success rate in
    percent (1 dp). Statuses match ignoring case and accents.
    """
    grouped = payments.groupBy(
        F.date_format("paid_at", "yyyy-MM").alias("month"),
        F.lower(F.trim(F.col("method"))).alias("method"),
    ).agg(
        F.count(F.lit(1)).alias("pagos"),
        F.count_if(label_in("status", statuses)).cast("bigint").alias("exitosos"),
        F.count_if(label_in("status", failed)).cast("bigint").alias("fallidos"),
    )
    return grouped.withColumn(
        "tasa_exito_pct", percent(F.col("exitosos").cast("double"), F.col("pagos").cast("double"), 1)
    )


def bills_without_readings(
    bills: DataFrame, consumptions: DataFrame, lookback_days: int = 30, live: str = "empty"
) -> DataFrame:
    """Per period: bills whose contract has no live reading in the days up to the cutoff.

    A bill is checked when it has a contract and a cutoff; it is unmetered when
    no live reading of its contract falls on a day from the cutoff day minus
    ``lookback_days`` to the cutoff day, inclusive. Per period: bills checked,
    unmetered bills, their exact total (0 when there are none) and their share
    in percent (1 dp).

    Readings are reduced to distinct (contract, day) first. Bills and reading
    days are then joined on contract and a bucket as wide as the window: a
    bill's window touches at most two buckets and a day lies in exactly one,
    so a contract's candidate pairs grow with its number of bills, not with the
    square of its history.
    """
    width = lookback_days + 1
    days = (
        consumptions.where(live_filter(live) & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
        .select(F.col("contract_id").alias("_rc"), calendar_day("date").alias("_day"))
        .distinct()
        .withColumn("_bucket", F.floor(F.unix_date(F.col("_day")) / F.lit(width)))
    )
    checked = bills.where(F.col("contract_id").isNotNull() & F.col("cuttoff_date").isNotNull()).select(
        "id", "contract_id", "period", "total", calendar_day("cuttoff_date").alias("_cut")
    )
    cut = F.col("_cut")
    windows = checked.select("id", "contract_id", "_cut").distinct().withColumn(
        "_bill_bucket",
        F.explode(
            F.sequence(
                F.floor((F.unix_date(cut) - F.lit(lookback_days)) / F.lit(width)),
                F.floor(F.unix_date(cut) / F.lit(width)),
            )
        ),
    )
    metered = (
        windows.join(
            days,
            (F.col("contract_id") == F.col("_rc"))
            & (F.col("_bill_bucket") == F.col("_bucket"))
            & F.col("_day").between(F.date_sub(cut, lookback_days), cut),
            "left_semi",
        )
        .select("id", "contract_id", "_cut", F.lit(True).alias("_metered"))
        .distinct()
    )
    flagged = checked.join(metered, ["id", "contract_id", "_cut"], "left")
    sin = F.col("_metered").isNull()
    grouped = flagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("facturas"),
        F.count_if(sin).cast("bigint").alias("sin_lecturas"),
        F.coalesce(exact_sum(F.when(sin, F.col("total"))), F.lit(0.0)).alias("monto_sin_lecturas"),
    )
    return grouped.withColumn(
        "pct_sin_lecturas",
        percent(F.col("sin_lecturas").cast("double"), F.col("facturas").cast("double"), 1),
    )


def payment_delay_by_period(
    bills: DataFrame,
    payments: DataFrame,
    statuses: Sequence[str] = ("paid", "completed"),
    late_days: int = 30,
) -> DataFrame:
    """How long bills take to be paid: days from cutoff to the first successful payment.

    Per period, over bills with a cutoff and at least one successful payment
    with a time: how many, the average delay in calendar days (2 dp), the
    shortest and longest (negative when paid before the cutoff), and how many
    were paid more than ``late_days`` days after it. Payments are reduced to
    one row per bill before the join, so a bill paid many times is combined on
    every mapper.
    """
    first_paid = (
        payments.where(label_in("status", statuses) & F.col("bill_id").isNotNull() & F.col("paid_at").isNotNull())
        .groupBy("bill_id")
        .agg(F.min("paid_at").alias("_first"))
    )
    delay = F.datediff(F.col("_first"), F.col("cuttoff_date"))
    paid = (
        bills.where(F.col("cuttoff_date").isNotNull())
        .join(first_paid, F.col("id") == F.col("bill_id"), "inner")
        .select("period", delay.alias("_delay"))
    )
    return paid.groupBy("period").agg(
        F.count(F.lit(1)).alias("facturas_pagadas"),
        round_half_even(F.avg("_delay"), 2).alias("dias_promedio"),
        F.min("_delay").alias("dias_minimo"),
        F.max("_delay").alias("dias_maximo"),
        F.count_if(F.col("_delay") > F.lit(late_days)).cast("bigint").alias("pagadas_tarde"),
    )


def bill_lines_by_period(bills: DataFrame, bill_details: DataFrame) -> DataFrame:
    """What bills are made of: per period and line type, lines, bills and amount.

    The line type is compared in lower case without surrounding spaces; lines
    of unknown bills are left out. The amount is an exact sum (NULL when every
    amount is NULL). Lines are first combined per (bill, type), so the join with
    bills moves one row per bill and type.
    """
    per_bill = (
        bill_details.where(F.col("bill_id").isNotNull())
        .groupBy("bill_id", F.lower(F.trim(F.col("line_type"))).alias("line_type"))
        .agg(F.count(F.lit(1)).alias("_n"), exact_sum("amount").alias("_amount"))
    )
    return (
        per_bill.join(bills.select("id", "period"), F.col("bill_id") == F.col("id"), "inner")
        .groupBy("period", "line_type")
        .agg(
            F.sum("_n").cast("bigint").alias("lineas"),
            F.count_distinct("bill_id").alias("facturas"),
            exact_sum("_amount").alias("monto"),
        )
    )


def billing_month(column: str = "period") -> F.Column:
    """A bill's period as ``YYYY-MM`` text: surrounding spaces dropped, ``/`` read as ``-``."""
    return F.regexp_replace(F.trim(F.col(column)), "/", "-")


def unbilled_consumption(
    consumptions: DataFrame, bills: DataFrame, live: str = "empty", cancelled: str = "cancelled"
) -> DataFrame:
    """Consumption nobody was billed for: contract-months with live readings and no bill.

    A contract's month is billed when the contract has a bill that is not
    cancelled (a NULL status counts as not cancelled) whose period, read by
    ``billing_month``, is that month. Per unbilled (contract, month): the live
    readings and their exact kWh. Both sides are reduced to distinct
    (contract, month) keys and joined on the pair, so one contract's history
    spreads over as many tasks as it has months.
    """
    per_month = (
        consumptions.where(live_filter(live) & F.col("contract_id").isNotNull() & F.col("date").isNotNull())
        .groupBy("contract_id", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("lecturas"), exact_sum("kwh").alias("kwh_total"))
    )
    billed = (
        bills.where(
            F.col("contract_id").isNotNull()
            & F.col("period").isNotNull()
            & ~F.coalesce(label_in("status", [cancelled]), F.lit(False))
        )
        .select(F.col("contract_id").alias("_bc"), billing_month().alias("_bm"))
        .distinct()
    )
    return per_month.join(
        billed, (F.col("contract_id") == F.col("_bc")) & (F.col("month") == F.col("_bm")), "left_anti"
    )


def company_collections_by_period(
    bills: DataFrame,
    contracts: DataFrame,
    payments: DataFrame,
    statuses: Sequence[str] = ("paid", "completed"),
) -> DataFrame:
    """Receivables per customer: per company and period, billed, paid and outstanding.

    A bill is paid when it has at least one successful payment (any time).
    Bills reach their company through their contract; bills of unknown
    contracts are left out, and contracts without a company form a NULL
    company. Per (company, period): bills, exact billed amount, paid bills,
    and the exact amounts of paid and unpaid bills (NULL totals add nothing).
    Payments are reduced to distinct bill IDs before the join, so a bill paid
    many times is one row.
    """
    paid = (
        payments.where(label_in("status", statuses) & F.col("bill_id").isNotNull())
        .select(F.col("bill_id").alias("_paid"), F.lit(True).alias("_is_paid"))
        .distinct()
    )
    owners = contracts.where(F.col("contract_id").isNotNull()).select(
        F.col("contract_id").alias("_contract"), "company_id"
    ).distinct()
    marked = (
        bills.select("id", "contract_id", "period", "total")
        .join(paid, F.col("id") == F.col("_paid"), "left")
        .join(owners, F.col("contract_id") == F.col("_contract"), "inner")
    )
    is_paid = F.col("_is_paid").isNotNull()

    def amount(cond=None) -> F.Column:
        value = F.col("total") if cond is None else F.when(cond, F.col("total"))
        return F.coalesce(exact_sum(value), F.lit(0.0))

    return marked.groupBy("company_id", "period").agg(
        F.count(F.lit(1)).alias("facturas"),
        amount().alias("facturado"),
        F.count_if(is_paid).cast("bigint").alias("pagadas"),
        amount(is_paid).alias("monto_pagado"),
        amount(~is_paid).alias("monto_pendiente"),
    )


BILL_HIGH = "ALTO"
BILL_LOW = "BAJO"


def bill_amount_anomalies(
    bills: DataFrame,
    high: float = 2.0,
    low: float = 0.5,
    min_bills: int = 3,
    cancelled: str = "cancelled",
) -> DataFrame:
    """Bills far from their contract's usual amount.

    Over uncancelled bills (a NULL status counts as uncancelled) with a
    contract and a positive total, each contract with at least ``min_bills``
    of them gets a mean bill: the exact sum over the count. A bill is flagged
    ``ALTO`` when its total is strictly above ``high`` times the mean and
    ``BAJO`` when strictly below ``low`` times it. Per flagged bill: its ID,
    contract, period, total, the mean (2 dp) and total over mean (2 dp).
    The means are one row per contract, so joining them back to the bills
    moves no more than the bills themselves.
    """
    positive = bills.where(
        F.col("contract_id").isNotNull()
        & (F.col("total") > 0)
        & ~F.coalesce(label_in("status", [cancelled]), F.lit(False))
    ).select("id", "contract_id", "period", "total")
    means = (
        positive.groupBy(F.col("contract_id").alias("_contract"))
        .agg(exact_sum("total").alias("_sum"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(min_bills))
        .select("_contract", (F.col("_sum") / F.col("_n")).alias("_mean"))
    )
    kind = (
        F.when(F.col("total") > F.lit(high) * F.col("_mean"), F.lit(BILL_HIGH))
        .when(F.col("total") < F.lit(low) * F.col("_mean"), F.lit(BILL_LOW))
    )
    return (
        spread_join(positive, means.withColumnRenamed("_contract", "contract_id"), ["contract_id"], ["id"])
        .withColumn("tipo", kind)
        .where(F.col("tipo").isNotNull())
        .select(
            "id", "contract_id", "period", "total",
            round_half_even(F.col("_mean"), 2).alias("promedio_contrato"),
            round_half_even(F.col("total") / F.col("_mean"), 2).alias("razon"),
            "tipo",
        )
    )


def billing_by_tax_regime(bills: DataFrame, contracts: DataFrame, companies: DataFrame) -> DataFrame:
    """Invoicing per tax regime: per regime and period, companies, bills and amount.

    Bills reach a company through their contract; bills of unknown contracts
    or companies are left out. The regime is the company's ``tax_payer`` in
    lower case without surrounding spaces (NULL is its own group). Per
    (regime, period): distinct companies billed, bills, and the exact billed
    amount (NULL totals add nothing; NULL when none has a total).
    """
    owners = contracts.where(F.col("contract_id").isNotNull() & F.col("company_id").isNotNull()).select(
        F.col("contract_id").alias("_contract"), F.col("company_id").alias("_company")
    ).distinct()
    regimes = companies.where(F.col("company_id").isNotNull()).select(
        "company_id", F.lower(F.trim(F.col("tax_payer"))).alias("regimen")
    ).distinct()
    return (
        bills.select("contract_id", "period", "total")
        .join(owners, F.col("contract_id") == F.col("_contract"), "inner")
        .join(regimes, F.col("_company") == F.col("company_id"), "inner")
        .groupBy("regimen", "period")
        .agg(
            F.count_distinct("company_id").alias("empresas"),
            F.count(F.lit(1)).alias("facturas"),
            exact_sum("total").alias("facturado"),
        )
    )


AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"))
OLDEST_BUCKET = ">90"


def unpaid_bills_aging(
    bills: DataFrame,
    payments: DataFrame,
    as_of: str = "2025-01-01",
    statuses: Sequence[str] = ("paid", "completed"),
    cancelled: str = "cancelled",
) -> DataFrame:
    """Receivables aging: positive, uncancelled bills unpaid at the end of ``as_of``.

    A bill is paid when it has a successful payment made on or before
    ``as_of``, or one without a time. Bills with a cutoff after ``as_of`` or
    without one are left out. Per period and age bucket (days from cutoff day
    to ``as_of``): the number of bills and the amount.
    """
    end = F.lit(as_of).cast("date")
    paid = (
        payments.where(
            label_in("status", statuses)
            & F.col("bill_id").isNotNull()
            & (F.col("paid_at").isNull() | (F.to_date("paid_at") <= end))
        )
        .select(F.col("bill_id").alias("_paid"))
        .distinct()
    )
    open_bills = bills.where(
        (F.col("total") > 0)
        & F.col("cuttoff_date").isNotNull()
        & (F.to_date("cuttoff_date") <= end)
        & ~F.coalesce(label_in("status", [cancelled]), F.lit(False))
    ).join(paid, F.col("id") == F.col("_paid"), "left_anti")
    age = F.datediff(end, F.col("cuttoff_date"))
    bucket = F.lit(OLDEST_BUCKET)
    for limit, label in reversed(AGING_BUCKETS):
        bucket = F.when(age <= limit, F.lit(label)).otherwise(bucket)
    return open_bills.groupBy("period", bucket.alias("antiguedad")).agg(
        F.count(F.lit(1)).alias("facturas"), exact_sum("total").alias("monto")
    )


# Reference SQL (DuckDB) for the jobs above, over tables registered as views.


def _ci(column: str, values: Sequence[str]) -> str:
    inner = " OR ".join(f"lower(strip_accents({column})) = '{v}'" for v in values)
    return f"({inner})"


BILLING_BY_PERIOD_SQL = """
SELECT period, COUNT(*) AS total_facturas,
       CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) AS monto_facturado,
       MIN(cuttoff_date) AS primera_fecha_corte, MAX(cuttoff_date) AS ultima_fecha_corte
FROM bills WHERE total IS NOT NULL
GROUP BY period
"""


def _paid_pairs_sql(statuses: Sequence[str], first_only: bool) -> str:
    if first_only:
        ok = f"""(SELECT bill_id, paid_at FROM (
            SELECT bill_id, paid_at, ROW_NUMBER() OVER (
                PARTITION BY bill_id ORDER BY paid_at ASC NULLS LAST, id ASC) AS rn
            FROM payments WHERE {_ci('status', statuses)} AND bill_id IS NOT NULL) WHERE rn = 1)"""
    else:
        ok = f"(SELECT bill_id, paid_at FROM payments WHERE {_ci('status', statuses)})"
    return ok


def _payments_by_period_sql(statuses: Sequence[str], first_only: bool = False) -> str:
    within = "(CAST(p.paid_at AS DATE) - CAST(b.cuttoff_date AS DATE)) <= 30"
    return f"""
SELECT b.period, COUNT(*) AS facturas_pagadas,
       CAST(SUM(CAST(b.total AS DECIMAL(28,6))) AS DOUBLE) AS monto_pagado,
       CAST(SUM(CASE WHEN {within} THEN CAST(b.total AS DECIMAL(28,6)) ELSE 0 END) AS DOUBLE)
           AS monto_pagado_30_dias,
       CAST(COUNT(*) FILTER (WHERE {within}) AS BIGINT) AS facturas_pagadas_30_dias
FROM bills b JOIN {_paid_pairs_sql(statuses, first_only)} p ON b.id = p.bill_id
WHERE b.total IS NOT NULL
GROUP BY b.period
"""


def _cohort_sql(statuses: Sequence[str], first_only: bool = False) -> str:
    return f"""
WITH billed AS ({BILLING_BY_PERIOD_SQL}),
paid AS ({_payments_by_period_sql(statuses, first_only)}),
j AS (
  SELECT b.period, b.total_facturas, b.monto_facturado,
         COALESCE(p.monto_pagado, 0.0) AS monto_pagado_total,
         COALESCE(p.monto_pagado_30_dias, 0.0) AS monto_pagado_30_dias,
         CAST(COALESCE(p.facturas_pagadas, 0) AS BIGINT) AS facturas_pagadas_total,
         CAST(COALESCE(p.facturas_pagadas_30_dias, 0) AS BIGINT) AS facturas_pagadas_30_dias
  FROM billed b LEFT JOIN paid p ON b.period = p.period
)
SELECT *,
  round_even(monto_pagado_total / NULLIF(monto_facturado, 0) * 100.0 * 100, 0) / 100 + 0.0
      AS porcentaje_recuperacion_total,
  round_even(monto_pagado_30_dias / NULLIF(monto_facturado, 0) * 100.0 * 100, 0) / 100 + 0.0
      AS porcentaje_recuperacion_30_dias,
  CASE
    WHEN monto_pagado_30_dias / NULLIF(monto_facturado, 0) * 100.0 >= 90 THEN 'Perfecto'
    WHEN monto_pagado_30_dias / NULLIF(monto_facturado, 0) * 100.0 >= 75 THEN 'Bueno'
    WHEN monto_pagado_30_dias / NULLIF(monto_facturado, 0) * 100.0 >= 50 THEN 'Regular'
    ELSE 'Malo'
  END AS clasificacion_cobranza
FROM j
"""


def _recovery_sql(statuses: Sequence[str], first_only: bool = False) -> str:
    def paid(n: int) -> str:
        return (
            f"CAST(SUM(CASE WHEN p.paid_at <= b.cuttoff_date + INTERVAL {n} DAY "
            f"THEN CAST(b.total AS DECIMAL(28,6)) ELSE 0 END) AS DOUBLE)"
        )

    def pct(n: int) -> str:
        return (
            f"round_even(pagado_{n}_dias / NULLIF(facturado_total, 0) * 100.0 * 10, 0) / 10 + 0.0"
            f" AS recuperacion_{n}_dias_pct"
        )

    return f"""
WITH agg AS (
  SELECT b.period,
         CAST(SUM(CAST(b.total AS DECIMAL(28,6))) AS DOUBLE) AS facturado_total,
         {paid(7)} AS pagado_7_dias, {paid(30)} AS pagado_30_dias, {paid(60)} AS pagado_60_dias
  FROM bills b LEFT JOIN {_paid_pairs_sql(statuses, first_only)} p ON b.id = p.bill_id
  WHERE b.status IS NOT NULL AND b.status <> ''
  GROUP BY b.period
)
SELECT period, facturado_total, pagado_7_dias, pagado_30_dias, pagado_60_dias,
       {pct(7)}, {pct(30)}, {pct(60)}
FROM agg
"""


PAYMENTS_BY_PERIOD_SQL = _payments_by_period_sql(("paid",))
COLLECTION_COHORT_SQL = _cohort_sql(("paid",))
COLLECTION_COHORT_FIRST_PAYMENT_SQL = _cohort_sql(("paid",), first_only=True)
COLLECTION_COHORT_ANY_SUCCESS_SQL = _cohort_sql(("paid", "completed"))
RECOVERY_BY_HORIZON_SQL = _recovery_sql(("completed",))
RECOVERY_FIRST_PAYMENT_SQL = _recovery_sql(("completed",), first_only=True)
RECOVERY_ANY_SUCCESS_SQL = _recovery_sql(("paid", "completed"))

BILL_REISSUES_SQL = """
SELECT contract_id, period, COUNT(*) AS facturas,
       CAST(COUNT(*) FILTER (WHERE lower(strip_accents(status)) = 'cancelled') AS BIGINT) AS canceladas,
       MIN(cuttoff_date) AS primera_fecha_corte, MAX(cuttoff_date) AS ultima_fecha_corte
FROM bills WHERE contract_id IS NOT NULL AND period IS NOT NULL
GROUP BY contract_id, period HAVING COUNT(*) > 1
"""

UNPAID_BILLS_AGING_SQL = """
WITH paid AS (
  SELECT DISTINCT bill_id FROM payments
  WHERE (lower(strip_accents(status)) = 'paid' OR lower(strip_accents(status)) = 'completed')
    AND bill_id IS NOT NULL AND (paid_at IS NULL OR CAST(paid_at AS DATE) <= DATE '2025-01-01')
),
o AS (
  SELECT b.*, DATE '2025-01-01' - CAST(b.cuttoff_date AS DATE) AS age FROM bills b
  WHERE b.total > 0 AND b.cuttoff_date IS NOT NULL AND CAST(b.cuttoff_date AS DATE) <= DATE '2025-01-01'
    AND NOT COALESCE(lower(strip_accents(b.status)) = 'cancelled', FALSE)
    AND NOT EXISTS (SELECT 1 FROM paid p WHERE p.bill_id = b.id)
)
SELECT period,
  CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '>90' END
      AS antiguedad,
  COUNT(*) AS facturas, CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) AS monto
FROM o GROUP BY 1, 2
"""

PAYMENT_METHODS_BY_MONTH_SQL = """
SELECT strftime(paid_at, '%Y-%m') AS month, lower(trim(method)) AS method,
       COUNT(*) AS pagos,
       CAST(COUNT(*) FILTER (WHERE lower(strip_accents(status)) IN ('paid', 'completed')) AS BIGINT) AS exitosos,
       CAST(COUNT(*) FILTER (WHERE lower(strip_accents(status)) = 'failed') AS BIGINT) AS fallidos,
       round_even(
         COUNT(*) FILTER (WHERE lower(strip_accents(status)) IN ('paid', 'completed')) / COUNT(*) * 100.0 * 10, 0
       ) / 10 + 0.0 AS tasa_exito_pct
FROM payments GROUP BY 1, 2
"""

BILLS_WITHOUT_READINGS_SQL = """
WITH b AS (
  SELECT id, contract_id, period, total, CAST(cuttoff_date AS DATE) AS cut FROM bills
  WHERE contract_id IS NOT NULL AND cuttoff_date IS NOT NULL
),
d AS (
  SELECT DISTINCT contract_id, CAST(date AS DATE) AS day FROM consumptions
  WHERE deleted_at = '' AND contract_id IS NOT NULL AND date IS NOT NULL
),
f AS (
  SELECT b.*, NOT EXISTS (
    SELECT 1 FROM d WHERE d.contract_id = b.contract_id
      AND d.day >= CAST(b.cut - INTERVAL 30 DAY AS DATE) AND d.day <= b.cut
  ) AS sin FROM b
)
SELECT period, COUNT(*) AS facturas,
       CAST(COUNT(*) FILTER (WHERE sin) AS BIGINT) AS sin_lecturas,
       COALESCE(CAST(SUM(CAST(total AS DECIMAL(28,6))) FILTER (WHERE sin) AS DOUBLE), 0.0) AS monto_sin_lecturas,
       round_even(COUNT(*) FILTER (WHERE sin) / COUNT(*) * 100.0 * 10, 0) / 10 + 0.0 AS pct_sin_lecturas
FROM f GROUP BY period
"""

PAYMENT_DELAY_BY_PERIOD_SQL = """
WITH f AS (
  SELECT bill_id, MIN(paid_at) AS first_paid FROM payments
  WHERE lower(strip_accents(status)) IN ('paid', 'completed') AND bill_id IS NOT NULL AND paid_at IS NOT NULL
  GROUP BY bill_id
),
d AS (
  SELECT b.period, CAST(f.first_paid AS DATE) - CAST(b.cuttoff_date AS DATE) AS delay
  FROM bills b JOIN f ON b.id = f.bill_id WHERE b.cuttoff_date IS NOT NULL
)
SELECT period, COUNT(*) AS facturas_pagadas,
       round_even(AVG(delay) * 100, 0) / 100 + 0.0 AS dias_promedio,
       CAST(MIN(delay) AS INTEGER) AS dias_minimo, CAST(MAX(delay) AS INTEGER) AS dias_maximo,
       CAST(COUNT(*) FILTER (WHERE delay > 30) AS BIGINT) AS pagadas_tarde
FROM d GROUP BY period
"""

BILL_LINES_BY_PERIOD_SQL = """
SELECT b.period, lower(trim(d.line_type)) AS line_type, COUNT(*) AS lineas,
       COUNT(DISTINCT d.bill_id) AS facturas,
       CAST(SUM(CAST(d.amount AS DECIMAL(28,6))) AS DOUBLE) AS monto
FROM bill_details d JOIN bills b ON d.bill_id = b.id
GROUP BY 1, 2
"""

UNBILLED_CONSUMPTION_SQL = """
WITH r AS (
  SELECT contract_id, strftime(date, '%Y-%m') AS month, COUNT(*) AS lecturas,
         CAST(SUM(CAST(kwh AS DECIMAL(28,6))) AS DOUBLE) AS kwh_total
  FROM consumptions WHERE deleted_at = '' AND contract_id IS NOT NULL AND date IS NOT NULL
  GROUP BY 1, 2
),
b AS (
  SELECT DISTINCT contract_id, replace(trim(period), '/', '-') AS m FROM bills
  WHERE contract_id IS NOT NULL AND period IS NOT NULL
    AND NOT COALESCE(lower(strip_accents(status)) = 'cancelled', FALSE)
)
SELECT r.* FROM r WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.contract_id = r.contract_id AND b.m = r.month)
"""

COMPANY_COLLECTIONS_BY_PERIOD_SQL = """
WITH p AS (
  SELECT DISTINCT bill_id FROM payments
  WHERE lower(strip_accents(status)) IN ('paid', 'completed') AND bill_id IS NOT NULL
),
k AS (SELECT DISTINCT contract_id, company_id FROM contracts WHERE contract_id IS NOT NULL),
b AS (
  SELECT k.company_id, b.period, b.total, EXISTS (SELECT 1 FROM p WHERE p.bill_id = b.id) AS pagada
  FROM bills b JOIN k ON b.contract_id = k.contract_id
)
SELECT company_id, period, COUNT(*) AS facturas,
       COALESCE(CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE), 0.0) AS facturado,
       CAST(COUNT(*) FILTER (WHERE pagada) AS BIGINT) AS pagadas,
       COALESCE(CAST(SUM(CAST(total AS DECIMAL(28,6))) FILTER (WHERE pagada) AS DOUBLE), 0.0) AS monto_pagado,
       COALESCE(CAST(SUM(CAST(total AS DECIMAL(28,6))) FILTER (WHERE NOT pagada) AS DOUBLE), 0.0)
           AS monto_pendiente
FROM b GROUP BY 1, 2
"""

BILL_AMOUNT_ANOMALIES_SQL = """
WITH p AS (
  SELECT id, contract_id, period, total FROM bills
  WHERE contract_id IS NOT NULL AND total > 0
    AND NOT COALESCE(lower(strip_accents(status)) = 'cancelled', FALSE)
),
m AS (
  SELECT contract_id, CAST(SUM(CAST(total AS DECIMAL(28,6))) AS DOUBLE) / COUNT(*) AS mean
  FROM p GROUP BY contract_id HAVING COUNT(*) >= 3
),
f AS (
  SELECT p.*, m.mean,
         CASE WHEN p.total > 2.0 * m.mean THEN 'ALTO' WHEN p.total < 0.5 * m.mean THEN 'BAJO' END AS tipo
  FROM p JOIN m ON p.contract_id = m.contract_id
)
SELECT id, contract_id, period, total,
       round_even(mean * 100, 0) / 100 + 0.0 AS promedio_contrato,
       round_even(total / mean * 100, 0) / 100 + 0.0 AS razon, tipo
FROM f WHERE tipo IS NOT NULL
"""

BILLING_BY_TAX_REGIME_SQL = """
WITH k AS (
  SELECT DISTINCT contract_id, company_id FROM contracts WHERE contract_id IS NOT NULL AND company_id IS NOT NULL
),
r AS (SELECT DISTINCT company_id, lower(trim(tax_payer)) AS regimen FROM companies WHERE company_id IS NOT NULL)
SELECT r.regimen, b.period, COUNT(DISTINCT r.company_id) AS empresas, COUNT(*) AS facturas,
       CAST(SUM(CAST(b.total AS DECIMAL(28,6))) AS DOUBLE) AS facturado
FROM bills b JOIN k ON b.contract_id = k.contract_id JOIN r ON k.company_id = r.company_id
GROUP BY 1, 2
"""
