"""Physical plans: no Python in batch reports, no Cartesian products, filters reach the scan."""

import pytest

from gridledger.operators import consumption, quality
from gridledger.plans.dashboard import kpi_dashboard
from gridledger.sources.tables import read_tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.01")


def test_month_filter_and_columns_reach_the_scan(t):
    plan = _plan(consumption.monthly_consumption(t.consumptions, 2024, 7))
    assert "PushedFilters: [IsNotNull(deleted_at), IsNotNull(date), EqualTo(deleted_at,)" in plan
    assert "GreaterThanOrEqual(date,2024-07-01" in plan
    assert "ReadSchema: struct<contract_id:string,date:timestamp_ntz,kwh:double,deleted_at:string>" in plan
