"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from gridledger.functions.expressions import calendar_day, month_text
from gridledger.operators import approximate
from gridledger.sources.tables import read_tables


def test_distinct_estimates_within_five_percent(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    est = {r.period: r.contratos for r in approximate.approx_contracts_by_period(t.bills).collect()}
    exact = {r.period: r.n for r in t.bills.groupBy("period").agg(F.count_distinct("contract_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for p, n in exact.items():
        assert (est[p] == 0) if n == 0 else abs(est[p] - n) <= 0.05 * n

    est = {r.fecha: r.medidores for r in approximate.approx_daily_distinct_meters(t.consumptions).collect()}
    live = t.consumptions.where("deleted_at = '' AND date IS NOT NULL AND meter_id IS NOT NULL")
    exact = {r.fecha: r.n for r in live.groupBy(calendar_day("date").alias("fecha")).agg(
        F.count_distinct("meter_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    q = {r.month: r for r in approximate.approx_kwh_quantiles_by_month(t.consumptions).collect()}
    live = t.consumptions.where("deleted_at = '' AND date IS NOT NULL AND kwh IS NOT NULL").select(
        month_text("date").alias("month"), "kwh")
    values = {}
    for r in live.collect():
        values.setdefault(r.month, []).append(r.kwh)
    assert set(q) == set(values)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[month].n == n
        for target, got in [(0.5, q[month].kwh_p50), (0.9, q[month].kwh_p90), (0.99, q[month].kwh_p99)]:
            assert got in vals
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n <= target * n <= hi + 0.01 * n
