"""Approximate aggregates for fast dashboards over very large tables.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``), merged
across partitions without shuffling the values; quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``), whose answer is a value
present in the data with a bounded rank error. Both keep memory per group
bounded no matter how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import calendar_day, live_filter, month_text

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_contracts_by_period(bills: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per period (exact text, NULL a group), an estimate of distinct contracts billed."""
    return bills.groupBy("period").agg(
        F.approx_count_distinct("contract_id", rsd).cast("bigint").alias("contratos")
    )


def approx_daily_distinct_meters(
    consumptions: DataFrame, rsd: float = DISTINCT_RSD, live: str = "empty"
) -> DataFrame:
    """Per calendar day, an estimate of distinct meters that sent live readings."""
    readings = consumptions.where(
        live_filter(live) & F.col("date").isNotNull() & F.col("meter_id").isNotNull()
    )
    return readings.groupBy(calendar_day("date").alias("fecha")).agg(
        F.approx_count_distinct("meter_id", rsd).cast("bigint").alias("medidores")
    )


def approx_kwh_quantiles_by_month(
    consumptions: DataFrame, accuracy: int = QUANTILE_ACCURACY, live: str = "empty"
) -> DataFrame:
    """Per month, the exact reading count and approximate median, p90 and p99 of kWh."""
    readings = consumptions.where(
        live_filter(live) & F.col("date").isNotNull() & F.col("kwh").isNotNull()
    )
    q = F.percentile_approx("kwh", [0.5, 0.9, 0.99], accuracy)
    return (
        readings.groupBy(month_text("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "month", "n",
            F.col("_q")[0].alias("kwh_p50"),
            F.col("_q")[1].alias("kwh_p90"),
            F.col("_q")[2].alias("kwh_p99"),
        )
    )
