"""Variants of the reports on the hand-made supply system, with results worked out by hand."""

from datetime import datetime as dt

import pytest
from edge_tables import edge_tables
from pyspark.sql import functions as F

from gridledger.operators import collections, consumption, quality
from gridledger.sources import ingest
from gridledger.sources.schema import CONSUMPTIONS, PAYMENTS, SCHEMAS


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_consumption_over_all_time_and_by_month(t):
    assert rows(consumption.top_consumers(t.consumptions)) == [(1, "CT1", 80.0), (2, "CT2", 20.0)]
    assert rows(consumption.top_consumers(t.consumptions, n=1)) == [(1, "CT1", 80.0)]
    assert rows(consumption.consumption_by_contract_month(t.consumptions)) == [
        ("CT1", "2024-07", 80.0, 10.0, 8, 9), ("CT2", "2024-08", 20.0, 20.0, 1, 1),
    ]
    assert rows(consumption.monthly_consumption_any_marker(t.consumptions)) == [
        ("CT1", 80.0, 10.0, 8, 9), ("CT2", 29996.0, 29996.0, 1, 3),
    ]


def test_billing_shows_first_and_last_cutoff(t):
    earlier = F.when(F.col("id") == "B2", F.lit("2024-07-30 08:00:00").cast("timestamp_ntz")).otherwise(F.col("cuttoff_date"))
    got = {r[0]: r[1:] for r in rows(collections.billing_by_period(t.bills.withColumn("cuttoff_date", earlier)))}
    assert got["2024-07"] == (2, 500.0, dt(2024, 7, 30, 8), dt(2024, 7, 31, 12))
    assert got["2024-08"] == (1, 400.0, dt(2024, 8, 31, 12), dt(2024, 8, 31, 12))


def test_both_success_statuses_count(t):
    either = ("paid", "completed")
    cohort = {r[0]: r[1:] for r in rows(collections.collection_cohort(t.bills, t.payments, statuses=either))}
    assert cohort["2024-07"] == (2, 500.0, 1000.0, 800.0, 4, 3, 200.0, 160.0, "Perfecto")
    assert cohort["2024-08"] == (1, 400.0, 800.0, 400.0, 2, 1, 200.0, 100.0, "Perfecto")
    recovery = {r[0]: r[1:] for r in rows(collections.recovery_by_horizon(t.bills, t.payments, statuses=either))}
    assert recovery["2024-07"] == (1000.0, 200.0, 200.0, 1000.0, 20.0, 20.0, 100.0)


def _count(report):
    return report.first().registros_problematicos


def test_quality_check_variants(spark, t):
    unbilled = spark.createDataFrame([(f"PX{i}", None, None, None, None, "paid") for i in range(2)], PAYMENTS)
    payments = t.payments.unionByName(unbilled)
    assert (_count(quality.dq_multiple_payments(payments)), _count(quality.dq_multiple_payments_strict(payments))) == (3, 2)
    assert _count(quality.dq_consumption_range_live(t.consumptions)) == 0
    assert _count(quality.dq_consumption_range_live(t.consumptions.withColumn("deleted_at", F.lit("")))) == 2
    repeats = spark.createDataFrame(
        [("X1", "CT1", "MT1", dt(2024, 7, 1), 0, 3.0, ""), ("X2", "CT3", None, dt(2024, 7, 1), 0, 3.0, ""),
         ("X3", "CT3", None, dt(2024, 7, 1), 0, 4.0, ""), ("X4", "CT3", None, dt(2024, 7, 1), 0, 4.0, None)],
        CONSUMPTIONS,
    )
    assert _count(quality.dq_duplicate_readings_live(t.consumptions)) == 0
    assert _count(quality.dq_duplicate_readings_live(t.consumptions.unionByName(repeats))) == 2


def test_every_offending_row_is_listed(t):
    assert rows(quality.dq_offender_rows(t)) == [
        ("Q1", "contracts", "CT3"), ("Q1", "contracts", "CT4"), ("Q2", "bills", "B6"), ("Q2", "bills", "B7"),
        ("Q3", "contracts", "CT2"), ("Q4", "payments", "P1"), ("Q5", "consumptions", "M10"), ("Q5", "consumptions", "M11"),
        ("Q6", "bills", "B5"), ("Q7", "bills", "B7"), ("Q7", "companies", "CO2"), ("Q7", "companies", "CO3"),
        ("Q7", "contracts", "CT4"),
    ]


def test_a_delivery_is_written_once_and_split_by_verdict(spark, t, tmp_path):
    path, columns = f"{tmp_path}/bills", [list(s.names) for s in SCHEMAS.values()]
    ingest.ingest_table(t.bills.unionByName(t.bills.where("id = 'B1'")), "bills", path)
    accepted, rejected = (ingest.read_delivery(spark, path, "bills", verdict) for verdict in (True, False))
    assert accepted.count() == 7 and [r.reject_reason for r in rejected.collect()] == ["duplicate_key"] * 2
    assert columns == [list(s.names) for s in SCHEMAS.values()]
