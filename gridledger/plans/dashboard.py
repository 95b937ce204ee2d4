"""The per-period KPI dashboard: recovery, anomalous contracts and new charges.

It is built from three independent per-period results (recovery by horizon,
anomalous contracts, new contribution charges) joined on period. Each input is
already aggregated to one row per period, so the joins at the end are small;
the heavy work is in the three inputs, each of which is planned to stay
parallel when a single contract or bill is very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.anomalies import (
    ANOMALOUS_CONTRACTS_BY_PERIOD_SQL,
    anomalous_contracts_by_period,
)
from gridledger.operators.collections import RECOVERY_BY_HORIZON_SQL, recovery_by_horizon
from gridledger.operators.contributions import (
    NEW_CONTRIBUTIONS_BY_PERIOD_SQL,
    new_contributions_by_period,
)
from gridledger.sources.tables import Tables


def kpi_dashboard(
    tables: Tables,
    horizons: Sequence[int] = (7, 30, 60),
    statuses: Sequence[str] = ("completed",),
    lookback_days: int = 30,
    min_anomalies: int = 2,
    line_type: str = "contribution",
    high: float = 1.5,
    low: float = 0.5,
    live: str = "empty",
) -> DataFrame:
    """Per period: billed and recovered by horizon, anomalous contracts, new charges.

    Only the periods of the recovery figures appear. Counts missing for a
    period are 0; a NULL period never matches, so it shows 0 for both counts.
    """
    recovery = recovery_by_horizon(tables.bills, tables.payments, horizons, statuses)
    anomalous = anomalous_contracts_by_period(
        tables.consumptions,
        tables.contracts,
        tables.bills,
        lookback_days=lookback_days,
        min_anomalies=min_anomalies,
        high=high,
        low=low,
        live=live,
    ).withColumnRenamed("period", "_p_anom")
    new_charges = new_contributions_by_period(
        tables.bills, tables.bill_details, line_type
    ).withColumnRenamed("period", "_p_new")
    return (
        recovery.join(anomalous, F.col("period") == F.col("_p_anom"), "left")
        .join(new_charges, F.col("period") == F.col("_p_new"), "left")
        .select(
            *recovery.columns,
            F.coalesce("contratos_con_anomalia", F.lit(0)).cast("bigint").alias("contratos_con_anomalia"),
            F.coalesce("facturas_nuevas_contribution", F.lit(0))
            .cast("bigint")
            .alias("facturas_nuevas_contribution"),
        )
    )


# Reference SQL (DuckDB) for the dashboard, over tables registered as views.

KPI_DASHBOARD_SQL = f"""
WITH k AS ({RECOVERY_BY_HORIZON_SQL}),
a AS ({ANOMALOUS_CONTRACTS_BY_PERIOD_SQL}),
n AS ({NEW_CONTRIBUTIONS_BY_PERIOD_SQL})
SELECT k.*, CAST(COALESCE(a.contratos_con_anomalia, 0) AS BIGINT) AS contratos_con_anomalia,
       CAST(COALESCE(n.facturas_nuevas_contribution, 0) AS BIGINT) AS facturas_nuevas_contribution
FROM k LEFT JOIN a ON k.period = a.period LEFT JOIN n ON k.period = n.period
"""
