"""Data-quality checks over the six stored tables.

Each check returns exactly one row, even when nothing is wrong: the rule's
category, name and severity, how many rows break it, and a detail text. Checks
that name offenders list a bounded number of IDs (``id_list_summary``), so a
table full of offenders never gathers into one task. ``dq_report`` stacks the
nine checks; ``dq_offender_rows`` lists every offending row instead of
counting it.

The delete-marker and payment-status conventions are arguments. By default the
range and duplicate checks look at readings whose marker is NULL, and the
payment checks at status ``paid``; the ``*_live`` and ``*_strict`` variants
check the rows the analytics read, with keys that cannot collide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import calendar_day, id_list_summary, label_in, live_filter
from gridledger.functions.joins import deal_by
from gridledger.sources.tables import Tables

REPORT_COLUMNS = ("categoria", "regla", "registros_problematicos", "severidad", "elementos_afectados")

# Category, rule name and severity of each check, as shown in the report.
ORPHAN_CONTRACTS = ("Integridad Referencial", "Contratos huérfanos", "CRITICO")
ORPHAN_BILLS = ("Integridad Referencial", "Facturas sin contrato válido", "CRÍTICO")
CONTRACT_DATES = ("Consistencia Temporal", "Fechas inconsistentes en contratos", "ALTO")
EARLY_PAYMENTS = ("Consistencia Temporal", "Pagos antes de fecha de corte", "MEDIO")
CONSUMPTION_RANGE = ("Valores de Dominio", "Consumos fuera de rango valido", "ALTO")
BILL_AMOUNTS = ("Valores de Dominio", "Facturas con montos invalidos", "CRITICO")
REQUIRED_FIELDS = ("Completitud de Datos", "Campos obligatorios faltantes", "CRÍTICO")
DUPLICATE_READINGS = ("Duplicados", "Consumos duplicados por contrato-fecha-hora", "ALTO")
MULTIPLE_PAYMENTS = ("Duplicados", "Pagos multiples por factura", "MEDIO")

REQUIRED_FIELDS_DETAIL = "Empresas sin nombre, contratos sin company_id, facturas sin contrato/período"
DUPLICATE_READINGS_DETAIL = "Registros duplicados en mediciones horarias"
MULTIPLE_PAYMENTS_DETAIL = "Facturas con multiples pagos exitosos"


def _report_row(summary: DataFrame, rule: tuple[str, str, str], count: Column, detail: Column) -> DataFrame:
    categoria, regla, severidad = rule
    return summary.select(
        F.lit(categoria).alias("categoria"),
        F.lit(regla).alias("regla"),
        count.cast("bigint").alias("registros_problematicos"),
        F.lit(severidad).alias("severidad"),
        detail.cast("string").alias("elementos_afectados"),
    )


def _listed(offenders: DataFrame, id_column: str, rule: tuple[str, str, str]) -> DataFrame:
    summary = id_list_summary(offenders, id_column)
    return _report_row(summary, rule, F.col("n"), F.col("ids"))


def orphan_contract_rows(contracts: DataFrame, companies: DataFrame) -> DataFrame:
    return contracts.join(companies.select("company_id"), "company_id", "left_anti")


def orphan_bill_rows(bills: DataFrame, contracts: DataFrame) -> DataFrame:
    return bills.join(contracts.select("contract_id"), "contract_id", "left_anti")


def contract_date_rows(contracts: DataFrame) -> DataFrame:
    return contracts.where(F.col("end_date") < F.col("start_date"))


def early_payment_rows(
    payments: DataFrame, bills: DataFrame, statuses: Sequence[str] = ("paid",)
) -> DataFrame:
    cutoffs = bills.select(F.col("id").alias("_bill"), "cuttoff_date")
    return (
        payments.where(label_in("status", statuses))
        .join(cutoffs, F.col("bill_id") == F.col("_bill"), "inner")
        .where(F.col("paid_at") < F.col("cuttoff_date"))
    )


def _out_of_range(max_kwh: float) -> Column:
    return (F.col("kwh") < 0) | (F.col("kwh") > F.lit(max_kwh))


def dq_orphan_contracts(contracts: DataFrame, companies: DataFrame) -> DataFrame:
    """Contracts whose company is missing, NULL company included; lists their IDs."""
    return _listed(orphan_contract_rows(contracts, companies), "contract_id", ORPHAN_CONTRACTS)


def dq_orphan_bills(bills: DataFrame, contracts: DataFrame) -> DataFrame:
    """Bills whose contract is missing, NULL contract included; lists their IDs."""
    return _listed(orphan_bill_rows(bills, contracts), "id", ORPHAN_BILLS)


def dq_contract_dates(contracts: DataFrame) -> DataFrame:
    """Contracts that end strictly before they start; lists their IDs."""
    return _listed(contract_date_rows(contracts), "contract_id", CONTRACT_DATES)


def dq_early_payments(
    payments: DataFrame, bills: DataFrame, statuses: Sequence[str] = ("paid",)
) -> DataFrame:
    """Successful payments made strictly before their bill's cutoff; lists their IDs."""
    return _listed(early_payment_rows(payments, bills, statuses), "id", EARLY_PAYMENTS)


def _duplicate_key(strict: bool) -> Column:
    if strict:
        return F.struct("contract_id", calendar_day("date").alias("day"), "hour", "meter_id")
    return F.concat(
        F.col("contract_id"),
        F.date_format("date", "yyyy-MM-dd"),
        F.col("hour").cast("string"),
        F.coalesce(F.col("meter_id"), F.lit("NULL")),
    )


def _keyed_readings(consumptions: DataFrame, live: str, strict: bool) -> DataFrame:
    """``kwh`` and the duplicate key of the chosen readings, equal keys in one task."""
    return deal_by(consumptions.where(live_filter(live)).select("kwh", _duplicate_key(strict).alias("_key")), "_key")


def reading_checks(
    consumptions: DataFrame, max_kwh: float = 15000, live: str = "null", strict: bool = False
) -> DataFrame:
    """One row with every reading-level count the range and duplicate checks need.

    Both checks read the same rows, so one scan and one aggregate serve both.
    """
    return _keyed_readings(consumptions, live, strict).agg(
        F.count_if(F.col("kwh") < 0).alias("neg"),
        F.count_if(F.col("kwh") > F.lit(max_kwh)).alias("ext"),
        (F.count(F.lit(1)) - F.count_distinct("_key")).alias("surplus"),
    )


def _range_row(counts: DataFrame, max_kwh: float) -> DataFrame:
    n = F.col("neg") + F.col("ext")
    detail = F.when(
        n > 0,
        F.concat(
            F.lit("kWh negativos: "), F.col("neg").cast("string"),
            F.lit(f", kWh extremos (>{max_kwh:g}): "), F.col("ext").cast("string"),
        ),
    )
    return _report_row(counts, CONSUMPTION_RANGE, n, detail)


def _duplicates_row(counts: DataFrame) -> DataFrame:
    return _report_row(counts, DUPLICATE_READINGS, F.col("surplus"), F.lit(DUPLICATE_READINGS_DETAIL))


def dq_consumption_range(
    consumptions: DataFrame, max_kwh: float = 15000, live: str = "null"
) -> DataFrame:
    """Readings with negative or extreme kWh among readings selected by ``live``."""
    counts = consumptions.where(live_filter(live)).agg(
        F.count_if(F.col("kwh") < 0).alias("neg"),
        F.count_if(F.col("kwh") > F.lit(max_kwh)).alias("ext"),
    )
    return _range_row(counts, max_kwh)


def dq_consumption_range_live(consumptions: DataFrame, max_kwh: float = 15000) -> DataFrame:
    """The range check over live readings, the rows the analytics read."""
    return dq_consumption_range(consumptions, max_kwh, live="empty")


def bill_checks(bills: DataFrame) -> DataFrame:
    """One row with the bill-level counts of the amount and required-field checks."""
    return bills.agg(
        F.count_if(F.col("total") <= 0).alias("n"),
        F.count_if(F.col("contract_id").isNull() | F.col("period").isNull()).alias("unplaced"),
    )


def _amounts_row(counts: DataFrame) -> DataFrame:
    detail = F.concat(F.lit("Montos negativos o cero: "), F.col("n").cast("string"))
    return _report_row(counts, BILL_AMOUNTS, F.col("n"), detail)


def dq_bill_amounts(bills: DataFrame) -> DataFrame:
    """Bills with a zero or negative total; a NULL total passes."""
    return _amounts_row(bills.agg(F.count_if(F.col("total") <= 0).alias("n")))


def _required_field_counts(
    companies: DataFrame, contracts: DataFrame, bills: DataFrame, unplaced: DataFrame | None = None
) -> DataFrame:
    nameless = companies.agg(
        F.count_if(F.col("name").isNull() | (F.col("name") == F.lit(""))).alias("n")
    )
    ownerless = contracts.agg(F.count_if(F.col("company_id").isNull()).alias("n"))
    if unplaced is None:
        unplaced = bills.agg(
            F.count_if(F.col("contract_id").isNull() | F.col("period").isNull()).alias("n")
        )
    return nameless.unionByName(ownerless).unionByName(unplaced).agg(F.sum("n").alias("n"))


def dq_required_fields(companies: DataFrame, contracts: DataFrame, bills: DataFrame) -> DataFrame:
    """Companies without a name, contracts without a company, bills without contract or period."""
    counts = _required_field_counts(companies, contracts, bills)
    return _report_row(counts, REQUIRED_FIELDS, F.col("n"), F.lit(REQUIRED_FIELDS_DETAIL))


def dq_duplicate_readings(
    consumptions: DataFrame, live: str = "null", strict: bool = False
) -> DataFrame:
    """Surplus readings repeating a contract, day, hour and meter.

    By default the key is the plain concatenation of the four parts (meter
    NULL written as ``NULL``); a NULL contract, date or hour makes the key
    NULL, so such rows always count as surplus, and different parts can
    collide. ``strict=True`` compares the four values themselves, NULL equal
    to NULL.
    """
    readings = _keyed_readings(consumptions, live, strict)
    counts = readings.agg((F.count(F.lit(1)) - F.count_distinct("_key")).alias("surplus"))
    return _duplicates_row(counts)


def dq_duplicate_readings_strict(consumptions: DataFrame) -> DataFrame:
    """Surplus repeated readings among NULL-marker readings, with a collision-free key."""
    return dq_duplicate_readings(consumptions, live="null", strict=True)


def dq_duplicate_readings_live(consumptions: DataFrame) -> DataFrame:
    """Surplus repeated readings among live readings, with a collision-free key."""
    return dq_duplicate_readings(consumptions, live="empty", strict=True)


def dq_multiple_payments(
    payments: DataFrame, statuses: Sequence[str] = ("paid",), strict: bool = False
) -> DataFrame:
    """Successful payments beyond one per bill.

    By default a NULL bill reference is not a distinct bill, so each such
    payment counts as surplus; ``strict=True`` treats NULL as one bill.
    """
    ok = payments.where(label_in("status", statuses))
    distinct_bills = F.count_distinct(F.struct("bill_id") if strict else F.col("bill_id"))
    counts = ok.agg((F.count(F.lit(1)) - distinct_bills).alias("n"))
    return _report_row(counts, MULTIPLE_PAYMENTS, F.col("n"), F.lit(MULTIPLE_PAYMENTS_DETAIL))


def dq_multiple_payments_strict(payments: DataFrame) -> DataFrame:
    return dq_multiple_payments(payments, strict=True)


def _rows_from(summary: DataFrame, rows: list[tuple[int, tuple[str, str, str], Column, Column]]) -> DataFrame:
    """Several report rows from one single-row summary, computed once for all of them."""
    cells = [
        F.struct(
            F.lit(order).alias("_order"),
            F.lit(rule[0]).alias("categoria"),
            F.lit(rule[1]).alias("regla"),
            count.cast("bigint").alias("registros_problematicos"),
            F.lit(rule[2]).alias("severidad"),
            detail.cast("string").alias("elementos_afectados"),
        )
        for order, rule, count, detail in rows
    ]
    return summary.select(F.explode(F.array(*cells)).alias("_r")).select("_r.*")


def dq_report(tables: Tables, max_kwh: float = 15000) -> DataFrame:
    """The nine checks as nine rows, in a fixed order.

    Checks over the same rows share one aggregate: the range and duplicate
    checks one pass over the readings, the amount and missing-field checks
    one pass over the bills (plus the two small counts on companies and
    contracts). Each shared aggregate is computed once and exploded into its
    rows, so the largest tables are scanned once for them.
    """
    t = tables
    readings = reading_checks(t.consumptions, max_kwh)
    n_range = F.col("neg") + F.col("ext")
    range_detail = F.when(
        n_range > 0,
        F.concat(
            F.lit("kWh negativos: "), F.col("neg").cast("string"),
            F.lit(f", kWh extremos (>{max_kwh:g}): "), F.col("ext").cast("string"),
        ),
    )
    reading_rows = _rows_from(
        readings,
        [
            (5, CONSUMPTION_RANGE, n_range, range_detail),
            (8, DUPLICATE_READINGS, F.col("surplus"), F.lit(DUPLICATE_READINGS_DETAIL)),
        ],
    )
    billed = bill_checks(t.bills).select(
        F.explode(F.array(
            F.struct(F.lit("amount").alias("k"), F.col("n").alias("v")),
            F.struct(F.lit("required").alias("k"), F.col("unplaced").alias("v")),
        )).alias("_c")
    ).select("_c.*")
    nameless = t.companies.agg(
        F.count_if(F.col("name").isNull() | (F.col("name") == F.lit(""))).alias("v")
    ).select(F.lit("required").alias("k"), "v")
    ownerless = t.contracts.agg(F.count_if(F.col("company_id").isNull()).alias("v")).select(
        F.lit("required").alias("k"), "v"
    )
    counts = billed.unionByName(nameless).unionByName(ownerless).agg(
        F.sum(F.when(F.col("k") == "amount", F.col("v"))).alias("amount"),
        F.sum(F.when(F.col("k") == "required", F.col("v"))).alias("required"),
    )
    count_rows = _rows_from(
        counts,
        [
            (6, BILL_AMOUNTS, F.col("amount"),
             F.concat(F.lit("Montos negativos o cero: "), F.col("amount").cast("string"))),
            (7, REQUIRED_FIELDS, F.col("required"), F.lit(REQUIRED_FIELDS_DETAIL)),
        ],
    )
    single = [
        (1, dq_orphan_contracts(t.contracts, t.companies)),
        (2, dq_orphan_bills(t.bills, t.contracts)),
        (3, dq_contract_dates(t.contracts)),
        (4, dq_early_payments(t.payments, t.bills)),
        (9, dq_multiple_payments(t.payments)),
    ]
    report = reading_rows.unionByName(count_rows)
    for order, row in single:
        report = report.unionByName(row.select(F.lit(order).alias("_order"), *REPORT_COLUMNS))
    return report.orderBy("_order").drop("_order")


def dq_offender_rows(tables: Tables, max_kwh: float = 15000) -> DataFrame:
    """Every row that breaks a row-level rule: rule code, table and the row's key."""
    t = tables

    def rows(df: DataFrame, rule: str, table: str, key: str) -> DataFrame:
        return df.select(
            F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col(key).alias("row_id")
        )

    parts = [
        rows(orphan_contract_rows(t.contracts, t.companies), "Q1", "contracts", "contract_id"),
        rows(orphan_bill_rows(t.bills, t.contracts), "Q2", "bills", "id"),
        rows(contract_date_rows(t.contracts), "Q3", "contracts", "contract_id"),
        rows(early_payment_rows(t.payments, t.bills), "Q4", "payments", "id"),
        rows(
            t.consumptions.where(live_filter("null") & _out_of_range(max_kwh)),
            "Q5", "consumptions", "id",
        ),
        rows(t.bills.where(F.col("total") <= 0), "Q6", "bills", "id"),
        rows(
            t.companies.where(F.col("name").isNull() | (F.col("name") == F.lit(""))),
            "Q7", "companies", "company_id",
        ),
        rows(t.contracts.where(F.col("company_id").isNull()), "Q7", "contracts", "contract_id"),
        rows(
            t.bills.where(F.col("contract_id").isNull() | F.col("period").isNull()),
            "Q7", "bills", "id",
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) for the checks above, over tables registered as views.


def _row_sql(rule: tuple[str, str, str], count: str, detail: str, source: str) -> str:
    categoria, regla, severidad = rule
    return (
        f"SELECT '{categoria}' AS categoria, '{regla}' AS regla, "
        f"CAST({count} AS BIGINT) AS registros_problematicos, '{severidad}' AS severidad, "
        f"CAST({detail} AS VARCHAR) AS elementos_afectados FROM {source}"
    )


def _listed_sql(rule: tuple[str, str, str], offenders: str, id_column: str) -> str:
    source = (
        f"(SELECT (SELECT COUNT(*) FROM ({offenders}) o) AS n, "
        f"(SELECT substr(string_agg({id_column}, '; ' ORDER BY {id_column}), 1, 1024) FROM "
        f"(SELECT {id_column} FROM ({offenders}) o WHERE {id_column} IS NOT NULL "
        f"ORDER BY {id_column} LIMIT 512) l) AS ids) s"
    )
    return _row_sql(rule, "n", "ids", source)


_ORPHAN_CONTRACTS_ROWS = (
    "SELECT c.* FROM contracts c WHERE NOT EXISTS "
    "(SELECT 1 FROM companies p WHERE p.company_id = c.company_id)"
)
_ORPHAN_BILLS_ROWS = (
    "SELECT b.* FROM bills b WHERE NOT EXISTS "
    "(SELECT 1 FROM contracts c WHERE c.contract_id = b.contract_id)"
)
_CONTRACT_DATES_ROWS = "SELECT * FROM contracts WHERE end_date < start_date"
_EARLY_PAYMENTS_ROWS = (
    "SELECT p.* FROM payments p JOIN bills b ON p.bill_id = b.id "
    "WHERE lower(strip_accents(p.status)) = 'paid' AND p.paid_at < b.cuttoff_date"
)

DQ_ORPHAN_CONTRACTS_SQL = _listed_sql(ORPHAN_CONTRACTS, _ORPHAN_CONTRACTS_ROWS, "contract_id")
DQ_ORPHAN_BILLS_SQL = _listed_sql(ORPHAN_BILLS, _ORPHAN_BILLS_ROWS, "id")
DQ_CONTRACT_DATES_SQL = _listed_sql(CONTRACT_DATES, _CONTRACT_DATES_ROWS, "contract_id")
DQ_EARLY_PAYMENTS_SQL = _listed_sql(EARLY_PAYMENTS, _EARLY_PAYMENTS_ROWS, "id")


def _range_sql(marker: str) -> str:
    source = (
        "(SELECT COUNT(*) FILTER (WHERE kwh < 0) AS neg, COUNT(*) FILTER (WHERE kwh > 15000) AS ext "
        f"FROM consumptions WHERE {marker}) s"
    )
    detail = (
        "CASE WHEN neg + ext > 0 THEN 'kWh negativos: ' || CAST(neg AS VARCHAR) || "
        "', kWh extremos (>15000): ' || CAST(ext AS VARCHAR) END"
    )
    return _row_sql(CONSUMPTION_RANGE, "neg + ext", detail, source)


DQ_CONSUMPTION_RANGE_SQL = _range_sql("deleted_at IS NULL")
DQ_CONSUMPTION_RANGE_LIVE_SQL = _range_sql("deleted_at = ''")

DQ_BILL_AMOUNTS_SQL = _row_sql(
    BILL_AMOUNTS,
    "n",
    "'Montos negativos o cero: ' || CAST(n AS VARCHAR)",
    "(SELECT COUNT(*) FILTER (WHERE total <= 0) AS n FROM bills) s",
)

DQ_REQUIRED_FIELDS_SQL = _row_sql(
    REQUIRED_FIELDS,
    "n",
    f"'{REQUIRED_FIELDS_DETAIL}'",
    "(SELECT (SELECT COUNT(*) FROM companies WHERE name IS NULL OR name = '') "
    "+ (SELECT COUNT(*) FROM contracts WHERE company_id IS NULL) "
    "+ (SELECT COUNT(*) FROM bills WHERE contract_id IS NULL OR period IS NULL) AS n) s",
)


def _duplicates_sql(marker: str, strict: bool) -> str:
    if strict:
        distinct = (
            "(SELECT COUNT(*) FROM (SELECT DISTINCT contract_id, CAST(date AS DATE), hour, meter_id "
            f"FROM consumptions WHERE {marker}) d)"
        )
    else:
        distinct = (
            "(SELECT COUNT(DISTINCT contract_id || strftime(date, '%Y-%m-%d') || CAST(hour AS VARCHAR) "
            f"|| COALESCE(meter_id, 'NULL')) FROM consumptions WHERE {marker})"
        )
    source = f"(SELECT (SELECT COUNT(*) FROM consumptions WHERE {marker}) - {distinct} AS n) s"
    return _row_sql(DUPLICATE_READINGS, "n", f"'{DUPLICATE_READINGS_DETAIL}'", source)


DQ_DUPLICATE_READINGS_SQL = _duplicates_sql("deleted_at IS NULL", strict=False)
DQ_DUPLICATE_READINGS_STRICT_SQL = _duplicates_sql("deleted_at IS NULL", strict=True)
DQ_DUPLICATE_READINGS_LIVE_SQL = _duplicates_sql("deleted_at = ''", strict=True)


def _multiple_payments_sql(strict: bool) -> str:
    ok = "lower(strip_accents(status)) = 'paid'"
    distinct = (
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT bill_id FROM payments WHERE {ok}) d)"
        if strict
        else f"(SELECT COUNT(DISTINCT bill_id) FROM payments WHERE {ok})"
    )
    source = f"(SELECT (SELECT COUNT(*) FROM payments WHERE {ok}) - {distinct} AS n) s"
    return _row_sql(MULTIPLE_PAYMENTS, "n", f"'{MULTIPLE_PAYMENTS_DETAIL}'", source)


DQ_MULTIPLE_PAYMENTS_SQL = _multiple_payments_sql(strict=False)
DQ_MULTIPLE_PAYMENTS_STRICT_SQL = _multiple_payments_sql(strict=True)

DQ_REPORT_SQL = "\nUNION ALL\n".join(
    [
        DQ_ORPHAN_CONTRACTS_SQL,
        DQ_ORPHAN_BILLS_SQL,
        DQ_CONTRACT_DATES_SQL,
        DQ_EARLY_PAYMENTS_SQL,
        DQ_CONSUMPTION_RANGE_SQL,
        DQ_BILL_AMOUNTS_SQL,
        DQ_REQUIRED_FIELDS_SQL,
        DQ_DUPLICATE_READINGS_SQL,
        DQ_MULTIPLE_PAYMENTS_SQL,
    ]
)

DQ_OFFENDER_ROWS_SQL = f"""
SELECT 'Q1' AS rule, 'contracts' AS table_name, contract_id AS row_id FROM ({_ORPHAN_CONTRACTS_ROWS})
UNION ALL SELECT 'Q2', 'bills', id FROM ({_ORPHAN_BILLS_ROWS})
UNION ALL SELECT 'Q3', 'contracts', contract_id FROM ({_CONTRACT_DATES_ROWS})
UNION ALL SELECT 'Q4', 'payments', id FROM ({_EARLY_PAYMENTS_ROWS})
UNION ALL SELECT 'Q5', 'consumptions', id FROM consumptions
  WHERE deleted_at IS NULL AND (kwh < 0 OR kwh > 15000)
UNION ALL SELECT 'Q6', 'bills', id FROM bills WHERE total <= 0
UNION ALL SELECT 'Q7', 'companies', company_id FROM companies WHERE name IS NULL OR name = ''
UNION ALL SELECT 'Q7', 'contracts', contract_id FROM contracts WHERE company_id IS NULL
UNION ALL SELECT 'Q7', 'bills', id FROM bills WHERE contract_id IS NULL OR period IS NULL
"""
