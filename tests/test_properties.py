"""Properties over generated bills and payments.

Bills and payments are made up by Hypothesis for the tests.
"""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridledger.operators import collections
from gridledger.sources.schema import BILLS, PAYMENTS

START = datetime(2024, 1, 1, 12)

bill = st.tuples(
    st.sampled_from(["2024-01", "2024-02", None, ""]),
    st.integers(0, 60),
    st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False)),
    st.sampled_from(["issued", "overdue", "", None]),
)
payment = st.tuples(
    st.integers(0, 15),
    st.one_of(st.none(), st.integers(-5, 90)),
    st.sampled_from(["completed", "Completed", "paid", "failed", None]),
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, bills, payments, parts):
    b = [(f"B{i}", "CT1", p, START + timedelta(days=d), total, s) for i, (p, d, total, s) in enumerate(bills)]
    p = [
        (f"P{i}", f"B{k}", None if off is None else START + timedelta(days=off), None, None, s)
        for i, (k, off, s) in enumerate(payments)
    ]
    return (
        spark.createDataFrame(b, BILLS).repartition(parts),
        spark.createDataFrame(p, PAYMENTS).repartition(parts),
    )


@SETTINGS
@given(st.lists(bill, min_size=1, max_size=15), st.lists(payment, max_size=25))
def test_recovery_is_monotone_and_ignores_partitioning(spark, bills, payments):
    b1, p1 = _frames(spark, bills, payments, 1)
    b4, p4 = _frames(spark, bills, payments, 4)
    one = sorted(map(tuple, collections.recovery_by_horizon(b1, p1).collect()), key=str)
    four = sorted(map(tuple, collections.recovery_by_horizon(b4, p4).collect()), key=str)
    assert one == four
    for r in one:
        billed, p7, p30, p60 = r[1:5]
        if billed is not None:
            assert p7 <= p30 <= p60 <= billed + 1e-6


@SETTINGS
@given(st.lists(bill, min_size=1, max_size=15), st.lists(payment, max_size=25))
def test_first_payment_never_exceeds_every_payment(spark, bills, payments):
    b, p = _frames(spark, bills, payments, 2)
    every = {r.period: r for r in collections.collection_cohort(b, p).collect()}
    first = {r.period: r for r in collections.collection_cohort(b, p, first_payment_only=True).collect()}
    assert set(every) == set(first)
    for k in every:
        assert first[k].facturas_pagadas_total <= every[k].facturas_pagadas_total
        assert first[k].facturas_pagadas_30_dias <= every[k].facturas_pagadas_30_dias
