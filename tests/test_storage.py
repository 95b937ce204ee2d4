"""Layouts and refresh jobs: round trips, pruning and repeatability.

Bills and readings below are made up for the tests.
"""

import tempfile
import uuid
from datetime import datetime as dt

from edge_tables import edge_tables
from pyspark.sql import functions as F

from gridledger.plans import refresh
from gridledger.sinks import catalog
from gridledger.sources.schema import BILLS


def _folder():
    return tempfile.mkdtemp(prefix="gridledger-test-")


def _bills(spark):
    rows = [
        ("B1", "CT1", "2024-07", dt(2024, 7, 31), 1.0, "issued"),
        ("B2", "CT1", "", dt(2024, 7, 31), 2.0, "issued"),
        ("B3", "CT1", None, dt(2024, 7, 31), 3.0, "issued"),
        ("B4", "CT1", "2024/07", dt(2024, 7, 31), 4.0, "issued"),
        ("B5", "CT1", " 2024-07 ", dt(2024, 7, 31), 5.0, "issued"),
    ]
    return spark.createDataFrame(rows, BILLS)


def test_register_tables_is_idempotent(spark):
    t = edge_tables(spark)
    db = "utility_" + uuid.uuid4().hex[:8]
    first = {r.table_name: r.row_count for r in catalog.register_tables(spark, t, db, _folder()).collect()}
    assert first == {n: df.count() for n, df in t.items()}
    smaller = t.with_table("bills", t.bills.limit(1))
    second = {r.table_name: r.row_count for r in catalog.register_tables(spark, smaller, db).collect()}
    assert second == first


def test_partial_refresh_replaces_and_drops_only_listed_periods(spark):
    bills = _bills(spark)
    path = _folder() + "/summary"
    refresh.refresh_kpi_table(refresh.kpi_summary(bills, "2025-01-01"), path)
    changed = bills.where(F.col("id") != "B4").withColumn(
        "total", F.when(F.col("id") == "B1", 10.0).otherwise(F.col("total"))
    )
    refresh.refresh_kpi_periods(spark, changed, path, ["2024-07", "2024/07"], "2025-01-02")
    got = {r.period: (r.total_facturado, str(r.calculado_el)) for r in refresh.read_summary(spark, path).collect()}
    assert got == {
        "2024-07": (10.0, "2025-01-02"),
        "": (2.0, "2025-01-01"),
        None: (3.0, "2025-01-01"),
        " 2024-07 ": (5.0, "2025-01-01"),
    }


def test_daily_refresh_is_repeatable(spark):
    t = edge_tables(spark)
    root = _folder()
    first = refresh.daily_kpi_refresh(t, f"{root}/d", f"{root}/s", "2025-01-01", f"{root}/w").collect()
    second = refresh.daily_kpi_refresh(t, f"{root}/d", f"{root}/s", "2025-01-01", f"{root}/w").collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    periods = {r.period for r in first}
    assert "2024-10" not in periods and "2024-07" in periods
