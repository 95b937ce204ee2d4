"""Reports on the hand-made edge-case tables, against hand-worked results."""

import datetime

import pytest
from edge_tables import edge_tables, empty_tables

from gridledger.operators import collections, consumption, contributions, quality
from gridledger.plans.dashboard import kpi_dashboard


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_monthly_consumption_live_and_null_marker(t):
    assert rows(consumption.monthly_consumption(t.consumptions)) == [("CT1", 80.0, 10.0, 8, 9)]
    assert rows(consumption.monthly_consumption_null_marker(t.consumptions)) == [
        ("CT2", 29996.0, 29996.0, 1, 3)
    ]


def test_daily_variation_classes(t):
    got = rows(consumption.daily_variation(t.consumptions), "contract_id", "fecha")
    d = datetime.date
    assert got == [
        ("CT1", d(2024, 7, 1), 10.0, None, None, "Primer dia"),
        ("CT1", d(2024, 7, 2), 15.0, 10.0, 50.0, "Variacion moderada"),
        ("CT1", d(2024, 7, 3), 7.5, 15.0, -50.0, "Variacion moderada"),
        ("CT1", d(2024, 7, 4), 0.0, 7.5, -100.0, "ANOMALIA BAJO (-50%-)"),
        ("CT1", d(2024, 7, 5), 0.0, 0.0, 0.0, "Normal"),
        ("CT1", d(2024, 7, 6), 10.0, 0.0, 999.99, "ANOMALIA ALTO (+50%+)"),
        ("CT1", d(2024, 7, 8), 11.0, 10.0, 10.0, "Normal"),
        ("CT1", d(2024, 7, 9), 26.5, 11.0, 140.91, "ANOMALIA ALTO (+50%+)"),
        ("CT2", d(2024, 8, 1), 20.0, None, None, "Primer dia"),
    ]


def test_collection_cohort_fan_out_and_calendar_days(t):
    got = {r[0]: r[1:] for r in rows(collections.collection_cohort(t.bills, t.payments))}
    assert got["2024-10"] == (1, 50.0, 50.0, 0.0, 1, 0, 100.0, 0.0, "Malo")
    assert got["2024-09"] == (1, 0.0, 0.0, 0.0, 0, 0, None, None, "Malo")
    assert got["2024-08"] == (1, 400.0, 0.0, 0.0, 0, 0, 0.0, 0.0, "Malo")
    assert got["2024-07"] == (2, 500.0, 500.0, 300.0, 2, 1, 100.0, 60.0, "Regular")
    assert got["2024-06"] == (1, 100.0, 200.0, 200.0, 2, 2, 200.0, 200.0, "Perfecto")
    assert got[None] == (1, 80.0, 0.0, 0.0, 0, 0, 0.0, 0.0, "Malo")


def test_first_payment_only_removes_fan_out(t):
    got = {r[0]: r[1:] for r in rows(collections.collection_cohort(t.bills, t.payments, first_payment_only=True))}
    assert got["2024-06"][2] == 100.0 and got["2024-06"][4] == 1
    rec = {r[0]: r[1:] for r in rows(collections.recovery_by_horizon(t.bills, t.payments, first_payment_only=True))}
    assert rec["2024-08"][:4] == (400.0, 400.0, 400.0, 400.0)


def test_kpi_dashboard(t):
    got = rows(kpi_dashboard(t), "period")
    assert got == [
        (None, 80.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0),
        ("2024-06", 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 1),
        ("2024-07", 500.0, 200.0, 200.0, 500.0, 40.0, 40.0, 100.0, 1, 1),
        ("2024-08", 800.0, 400.0, 400.0, 800.0, 50.0, 50.0, 100.0, 0, 0),
        ("2024-09", 0.0, 0.0, 0.0, 0.0, None, None, None, 0, 1),
    ]


def test_new_contributions(t):
    got = rows(contributions.new_contributions_by_period(t.bills, t.bill_details), "period")
    assert got == [(None, 1), ("2024-06", 1), ("2024-07", 1), ("2024-09", 1)]


def test_quality_report(t):
    got = [(r.registros_problematicos, r.elementos_afectados) for r in quality.dq_report(t).collect()]
    assert got == [
        (2, "CT3; CT4"),
        (2, "B6; B7"),
        (1, "CT2"),
        (1, "P1"),
        (2, "kWh negativos: 1, kWh extremos (>15000): 1"),
        (1, "Montos negativos o cero: 1"),
        (4, "Empresas sin nombre, contratos sin company_id, facturas sin contrato/período"),
        (2, "Registros duplicados en mediciones horarias"),
        (1, "Facturas con multiples pagos exitosos"),
    ]


def test_empty_tables(spark):
    e = empty_tables(spark)
    assert kpi_dashboard(e).count() == 0
    assert consumption.daily_variation(e.consumptions).count() == 0
    report = quality.dq_report(e).collect()
    assert len(report) == 9
    assert all(r.registros_problematicos == 0 for r in report)
    assert [r.elementos_afectados for r in report[:5]] == [None] * 5


def test_readings_outside_contract(t):
    # CT2 starts 2024-06-01 and ends 2024-05-01, so its August reading lies after its end.
    assert rows(consumption.readings_outside_contract(t.consumptions, t.contracts)) == [
        ("CT2", "2024-08", 1, 20.0)
    ]


def test_reissues_and_aging(spark, t):
    from edge_tables import BILLS
    from gridledger.sources.schema import BILLS as SCHEMA
    from datetime import datetime as dt

    extra = BILLS + [("B9", "CT1", "2024-07", dt(2024, 8, 2), 200.0, "Cancelled")]
    bills = spark.createDataFrame(extra, SCHEMA)
    got = rows(collections.bill_reissues(bills))
    assert got == [("CT1", "2024-07", 2, 1, dt(2024, 7, 31, 12), dt(2024, 8, 2))]
    aging = {(r.period, r.antiguedad): (r.facturas, r.monto) for r in
             collections.unpaid_bills_aging(bills, t.payments, as_of="2024-10-15").collect()}
    # B1, B2, B3 and B4 have successful payments on or before the date; B5 is zero;
    # B6 has a paid payment without a time; B7 is paid; B8 has no total; B9 is cancelled.
    assert aging == {}
    aging = {(r.period, r.antiguedad): (r.facturas, r.monto) for r in
             collections.unpaid_bills_aging(bills, t.payments, as_of="2024-08-15").collect()}
    assert aging == {("2024-07", "0-30"): (1, 300.0)}


def test_consumption_by_market_month(spark, t):
    from edge_tables import N
    from gridledger.sources.schema import CONTRACTS as SCHEMA

    # Made-up contracts: market labels spelled three ways, one contract listed
    # twice with one label, and one contract without a market.
    contracts = spark.createDataFrame(
        [
            ("CT1", "CO1", N, N, " Regulado"),
            ("CT1", "CO1", N, N, "regulado"),
            ("CT2", "CO2", N, N, "NO REGULADO "),
            ("CT3", "CO1", N, N, N),
        ],
        SCHEMA,
    )
    got = rows(consumption.consumption_by_market_month(t.consumptions, contracts), "market_type", "month")
    # CT1 has nine live July readings (80 kWh); CT2's only live reading is in August.
    assert got == [("no regulado", "2024-08", 1, 20.0, 1), ("regulado", "2024-07", 1, 80.0, 9)]


def test_payment_methods_by_month(spark):
    from datetime import datetime as dt
    from edge_tables import N
    from gridledger.sources.schema import PAYMENTS as SCHEMA

    # Made-up payments over two channels, one without a time and one without a status.
    payments = spark.createDataFrame(
        [
            ("P1", "B1", dt(2024, 7, 1, 9), "Card", N, "paid"),
            ("P2", "B2", dt(2024, 7, 3, 9), "card ", N, "FAILED"),
            ("P3", "B3", dt(2024, 7, 4, 9), "card", N, "Completed"),
            ("P4", "B4", dt(2024, 7, 9, 9), "cash", N, N),
            ("P5", "B5", N, "cash", N, "paid"),
        ],
        SCHEMA,
    )
    got = rows(collections.payment_methods_by_month(payments), "month", "method")
    assert got == [
        (N, "cash", 1, 1, 0, 100.0),
        ("2024-07", "card", 3, 2, 1, 66.7),
        ("2024-07", "cash", 1, 0, 0, 0.0),
    ]


def test_solar_consumption_change(spark, t):
    from datetime import date
    from datetime import datetime as dt
    from edge_tables import N
    from gridledger.sources.schema import COMPANIES as SCHEMA

    # Made-up solar start dates: CO1 in the middle of CT1's July readings,
    # CO2 far from any reading of CT2.
    companies = spark.createDataFrame(
        [("CO1", "Acme", N, "AGPE-1", dt(2024, 7, 5, 18)), ("CO2", "", N, "AGPE-2", dt(2024, 1, 1)),
         ("CO3", N, N, N, N)],
        SCHEMA,
    )
    got = rows(
        consumption.solar_consumption_change(t.consumptions, t.contracts, companies, window_days=3),
        "company_id",
    )
    # Before: July 2, 3 and 4 (22.5 kWh over 3 days); from the start: July 5 and 6
    # (10 kWh over 2 days; July 7 has no reading).
    assert got == [
        ("CO1", date(2024, 7, 5), 22.5, 10.0, 3, 2, 7.5, 5.0, -33.3),
        ("CO2", date(2024, 1, 1), 0.0, 0.0, 0, 0, N, N, N),
    ]


def test_bills_without_readings(t):
    got = rows(collections.bills_without_readings(t.bills, t.consumptions), "period")
    # Checked bills have a contract and a cutoff, so B7 is left out. Only CT1's
    # July readings and CT2's live August 1 reading can meter a bill: they meter
    # B2 (CT1, July 31) and B8 (CT2, August 31); B3 (CT2, July 31) is unmetered
    # because CT2's only live reading comes after its cutoff.
    assert got == [
        ("2024-06", 1, 1, 100.0, 100.0),
        ("2024-07", 2, 1, 300.0, 50.0),
        ("2024-08", 2, 1, 400.0, 50.0),
        ("2024-09", 1, 1, 0.0, 100.0),
        ("2024-10", 1, 1, 50.0, 100.0),
    ]


def test_payment_delay_by_period(t):
    from edge_tables import N

    # First successful payments with a time: B1 on June 29 (cutoff June 30),
    # B2 on August 7 and B3 on August 30 (cutoffs July 31), B4 on September 1
    # (cutoff August 31), B7 (no period) on August 1. B6's payment has no time.
    got = rows(collections.payment_delay_by_period(t.bills, t.payments), "period")
    assert got == [
        (N, 1, 1.0, 1, 1, 0),
        ("2024-06", 1, -1.0, -1, -1, 0),
        ("2024-07", 2, 18.5, 7, 30, 0),
        ("2024-08", 1, 1.0, 1, 1, 0),
    ]
    late = {r.period: r.pagadas_tarde for r in
            collections.payment_delay_by_period(t.bills, t.payments, late_days=7).collect()}
    assert late == {N: 0, "2024-06": 0, "2024-07": 1, "2024-08": 0}


def test_bill_lines_by_period(spark, t):
    from edge_tables import N
    from gridledger.sources.schema import BILL_DETAILS as SCHEMA

    # Made-up bill lines: one type spelled two ways, a line without an amount,
    # a line of an unknown bill and a line without a bill.
    details = spark.createDataFrame(
        [
            ("D1", "B1", " Energy ", 10.5),
            ("D2", "B1", "energy", 4.5),
            ("D3", "B1", "tax", N),
            ("D4", "B2", "energy", 1.0),
            ("D5", "B99", "energy", 99.0),
            ("D6", N, "energy", 5.0),
        ],
        SCHEMA,
    )
    got = rows(collections.bill_lines_by_period(t.bills, details), "period", "line_type")
    assert got == [
        ("2024-06", "energy", 2, 1, 15.0),
        ("2024-06", "tax", 1, 1, N),
        ("2024-07", "energy", 1, 1, 1.0),
    ]


def test_hourly_load_profile(t):
    got = rows(consumption.hourly_load_profile(t.consumptions), "month", "hour")
    # Live readings only: CT1's eight July readings at hour 0 (54.5 kWh) and one
    # at hour 1, and CT2's August reading; the NULL-marker and deleted rows are out.
    assert got == [
        ("2024-07", 0, 8, 54.5, 6.81, 1),
        ("2024-07", 1, 1, 25.5, 25.5, 1),
        ("2024-08", 0, 1, 20.0, 20.0, 1),
    ]


def test_reading_coverage(spark):
    from datetime import datetime as dt
    from edge_tables import CONSUMPTIONS
    from gridledger.sources.schema import CONSUMPTIONS as SCHEMA

    # Made-up extra readings: a second meter in an hour that already has one,
    # an hour outside 0-23, and one reading in February of a leap year.
    extra = [
        ("M15", "CT1", "MT2", dt(2024, 7, 1), 0, 3.0, ""),
        ("M16", "CT1", "MT1", dt(2024, 7, 2), 24, 1.0, ""),
        ("M17", "CT1", "MT1", dt(2024, 2, 10), 5, 1.0, ""),
    ]
    readings = spark.createDataFrame(CONSUMPTIONS + extra, SCHEMA)
    got = rows(consumption.reading_coverage(readings), "contract_id", "month")
    # CT1 has July readings at hour 0 on eight days and at hour 1 on July 9.
    assert got == [
        ("CT1", "2024-02", 1, 696, 0.1),
        ("CT1", "2024-07", 9, 744, 1.2),
        ("CT2", "2024-08", 1, 744, 0.1),
    ]


def test_unbilled_consumption(spark, t):
    from datetime import datetime as dt
    from edge_tables import N
    from gridledger.sources.schema import BILLS as SCHEMA

    # Made-up bills: CT1's July bill is cancelled; CT2's August bill writes its
    # period with a slash and spaces and has no status.
    bills = spark.createDataFrame(
        [
            ("B1", "CT1", "2024-07", dt(2024, 7, 31), 10.0, "CANCELLED"),
            ("B2", "CT2", " 2024/08 ", dt(2024, 8, 31), 10.0, N),
        ],
        SCHEMA,
    )
    got = rows(collections.unbilled_consumption(t.consumptions, bills), "contract_id", "month")
    assert got == [("CT1", "2024-07", 9, 80.0)]
    assert rows(collections.unbilled_consumption(t.consumptions, t.bills)) == []


def test_meter_changes(spark):
    from datetime import date
    from datetime import datetime as dt
    from edge_tables import CONSUMPTIONS, N
    from gridledger.sources.schema import CONSUMPTIONS as SCHEMA

    # Made-up extra readings: a second meter on CT1 in July, and a reading
    # without a meter on CT2 in August (not a second meter).
    extra = [
        ("M15", "CT1", "MT2", dt(2024, 7, 20), 3, 2.0, ""),
        ("M16", "CT2", N, dt(2024, 8, 5), 0, 1.0, ""),
    ]
    readings = spark.createDataFrame(CONSUMPTIONS + extra, SCHEMA)
    got = rows(consumption.meter_changes(readings))
    assert got == [("CT1", "2024-07", 2, date(2024, 7, 1), date(2024, 7, 20), 10)]


def test_company_collections_by_period(t):
    got = rows(collections.company_collections_by_period(t.bills, t.contracts, t.payments), "company_id", "period")
    # B6 (unknown contract) and B7 (no contract) are left out; B5 is unpaid with
    # a zero total and B8 is unpaid without a total.
    assert got == [
        ("CO1", "2024-06", 1, 100.0, 1, 100.0, 0.0),
        ("CO1", "2024-07", 1, 200.0, 1, 200.0, 0.0),
        ("CO1", "2024-08", 1, 400.0, 1, 400.0, 0.0),
        ("CO1", "2024-09", 1, 0.0, 0, 0.0, 0.0),
        ("CO2", "2024-07", 1, 300.0, 1, 300.0, 0.0),
        ("CO2", "2024-08", 1, 0.0, 0, 0.0, 0.0),
    ]


def test_active_contracts_by_month(t):
    from edge_tables import N

    got = rows(consumption.active_contracts_by_month(t.contracts, as_of="2024-03-15"), "month")
    # CT1 is open from January 2024; CT3 starts and ends on January 1; CT2 ends
    # before it starts and CT4 has no start, so neither is ever active.
    assert got == [
        ("2024-01", N, 2, 2, 1),
        ("2024-02", N, 1, 0, 0),
        ("2024-03", N, 1, 0, 0),
    ]


def test_bill_amount_anomalies(spark, t):
    from datetime import datetime as dt
    from edge_tables import BILLS
    from gridledger.sources.schema import BILLS as SCHEMA

    assert rows(collections.bill_amount_anomalies(t.bills)) == [
        ("B1", "CT1", "2024-06", 100.0, 233.33, 0.43, "BAJO")
    ]
    # Made-up extra bills: a cancelled one that must not move CT1's mean, and a
    # large one. CT1's positive uncancelled totals are then 100, 200, 400 and 1300.
    extra = [
        ("B9", "CT1", "2024-10", dt(2024, 10, 31), 5000.0, "Cancelled"),
        ("B10", "CT1", "2024-11", dt(2024, 11, 30), 1300.0, "issued"),
    ]
    bills = spark.createDataFrame(BILLS + extra, SCHEMA)
    assert rows(collections.bill_amount_anomalies(bills), "id") == [
        ("B1", "CT1", "2024-06", 100.0, 500.0, 0.2, "BAJO"),
        ("B10", "CT1", "2024-11", 1300.0, 500.0, 2.6, "ALTO"),
        ("B2", "CT1", "2024-07", 200.0, 500.0, 0.4, "BAJO"),
    ]


def test_billing_by_tax_regime(spark, t):
    from edge_tables import N
    from gridledger.sources.schema import COMPANIES as SCHEMA

    # Made-up tax regimes: one regime spelled two ways.
    companies = spark.createDataFrame(
        [("CO1", "Acme", "Régimen Común", N, N), ("CO2", "", " régimen común ", N, N), ("CO3", N, N, N, N)],
        SCHEMA,
    )
    got = rows(collections.billing_by_tax_regime(t.bills, t.contracts, companies), "period")
    # B6 (unknown contract) and B7 (no contract) are left out; B8 has no total.
    assert got == [
        ("régimen común", "2024-06", 1, 1, 100.0),
        ("régimen común", "2024-07", 2, 2, 500.0),
        ("régimen común", "2024-08", 2, 2, 400.0),
        ("régimen común", "2024-09", 1, 1, 0.0),
    ]
