"""Receivables and metering reports against their SQL on whole test tables, and against plain versions."""

import itertools

import duckdb
import numpy as np
import pytest
from table_diff import frame_diff

from gridledger import jobs
from gridledger.operators import metering, receivables, spans

REPORTS = {
    jobs.time_to_payment: receivables.TIME_TO_PAYMENT_SQL,
    jobs.collection_subtotals: receivables.COLLECTION_SUBTOTALS_SQL,
    jobs.contract_statements: receivables.CONTRACT_STATEMENTS_SQL,
    jobs.metering_gaps: metering.METERING_GAPS_SQL,
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_report_matches_its_sql(spark, data_dir, job, size):
    duck = duckdb.connect()
    for table in ("bills", "contracts", "consumptions", "payments"):
        duck.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{size}/{table}.parquet')")
    problem = frame_diff(job(spark, f"{data_dir}/{size}").toPandas(), duck.execute(REPORTS[job]).df())
    assert not problem, problem


def cutting_cost(values, starts, cut_cost):
    parts = np.split(values, starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + cut_cost * (len(parts) - 1)


def test_runs_are_the_cheapest_of_all_cuttings():
    draw = np.random.default_rng(3)
    for size in (2, 3, 9, 12):
        values = draw.normal(size=size) + np.repeat([0, 2], [size // 2, size - size // 2])
        cuttings = [
            [0, *cuts] for n in range(size) for cuts in itertools.combinations(range(1, size), n)
            if all(b - a >= 3 for a, b in zip([0, *cuts], [*cuts, size]))
        ]
        found = metering.cheapest_runs(values, least=3, cut_cost=1.0)
        if not cuttings:
            assert found == []
        else:
            assert cutting_cost(values, found, 1.0) == pytest.approx(min(cutting_cost(values, c, 1.0) for c in cuttings))


def test_level_changes_show_when_consumption_doubled(spark):
    rows = spark.sql(
        "SELECT 'C1' AS contract_id, '' AS deleted_at, CAST(date_add(DATE '2024-01-01', CAST(id AS INT)) AS TIMESTAMP_NTZ) AS date, "
        "IF(id < 20, 2D, 4D) AS kwh FROM range(50) UNION ALL SELECT 'C2', '', TIMESTAMP_NTZ '2024-01-01', 1D"
    )
    first, second = metering.consumption_level_changes(rows).orderBy("desde").collect()
    assert (first["dias"], second["dias"], str(second["desde"])) == (20, 30, "2024-01-21")
    assert (first["kwh_nivel"], first["cambio_pct"]) == (pytest.approx(2), None) and second["cambio_pct"] == pytest.approx(100)


def test_spans_come_close_to_exact_figures_and_months_can_be_replaced(spark, data_dir, tmp_path):
    readings = jobs.read_table(spark, f"{data_dir}/sf0.01", "consumptions")
    path = str(tmp_path / "summaries")
    spans.save_month_summaries(readings.where("month(date) <> 3"), path)
    spans.save_month_summaries(readings, path, ["2023-03", "2024-03"])
    found = {(r["desde"], r["hasta"]): r for r in spans.consumption_over_spans(spark, path).collect()}
    live = readings.where("deleted_at = '' AND date IS NOT NULL").selectExpr("date_format(date, 'yyyy-MM') AS month", "meter_id", "kwh").toPandas()
    months = sorted(live["month"].unique())
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for span in [(months[0], months[-1]), (months[2], months[2]), (months[5], months[9])]:
        rows = live[live["month"].between(*span)]
        kwh = np.sort(rows["kwh"].dropna())
        row = found[span]
        assert row["lecturas"] == len(kwh)
        assert row["medidores"] == pytest.approx(rows["meter_id"].nunique(), rel=0.05)
        for name, share in spans.QUANTILES.items():
            low, high = np.searchsorted(kwh, row[name]), np.searchsorted(kwh, row[name], side="right")
            assert low - 0.01 * len(kwh) <= share * len(kwh) <= high + 0.01 * len(kwh)


def test_spans_of_months_without_numbers(spark, tmp_path):
    rows = spark.sql(
        "SELECT '' AS deleted_at, CAST(day AS TIMESTAMP_NTZ) AS date, CAST(kwh AS DOUBLE) AS kwh, 'M1' AS meter_id "
        "FROM VALUES (DATE '2024-01-01', 'NaN'), (DATE '2024-01-02', NULL), (DATE '2024-02-01', NULL), (DATE '2024-03-01', 'Infinity') t(day, kwh)"
    )
    spans.save_month_summaries(rows, str(tmp_path / "odd"))
    found = {(r["desde"][-1], r["hasta"][-1]): r for r in spans.consumption_over_spans(spark, str(tmp_path / "odd")).collect()}
    assert np.isnan(found["1", "1"]["kwh_p50"]) and found["2", "2"]["kwh_p50"] is None and found["3", "3"]["kwh_p99"] == np.inf
    assert found["1", "3"]["kwh_p50"] == np.inf and found["1", "3"]["medidores"] == 1 and found["1", "3"]["lecturas"] == 2
