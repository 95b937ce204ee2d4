"""Distinct meters and kWh quantiles over any span of months, from stored monthly summaries.

A month's summary is one row with two sketches of bounded size. Sketches of
several months can be merged, which estimates cannot: a meter read in several
months still counts once. A month is added or replaced by reading only its own
readings.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.expressions import live_filter, month_bounds, month_text
from gridledger.sinks.versions import read_partitions, show_partitions, write_partitions

# Sketch sizes for errors well below 5% in meters and 1% in rank.
METERS_SIZE = 14
KWH_SIZE = 800
# Sketches order numbers only: infinity stands for NaN there, which ranks last, and the largest double for infinity.
LARGEST = sys.float_info.max
QUANTILES = {"kwh_p50": 0.5, "kwh_p90": 0.9, "kwh_p99": 0.99}

SUMMARY = T.StructType(
    [
        T.StructField("month", T.StringType()), T.StructField("readings", T.LongType()),
        T.StructField("meters", T.BinaryType()), T.StructField("kwh", T.BinaryType()),
    ]
)


def month_summaries(consumptions: DataFrame) -> DataFrame:
    """One row per month with live readings: how many have a kWh, and the sketches."""
    ranked = F.when(F.isnan("kwh"), float("inf")).when(F.col("kwh") == float("inf"), LARGEST).otherwise(F.col("kwh"))
    return consumptions.where(live_filter() & F.col("date").isNotNull()).groupBy(month_text("date").alias("month")).agg(
        F.count("kwh").alias("readings"),
        F.hll_sketch_agg("meter_id", METERS_SIZE).alias("meters"), F.kll_sketch_agg_double(ranked, KWH_SIZE).alias("kwh"),
    )


def save_month_summaries(consumptions: DataFrame, path: str, months: Sequence[str] | None = None) -> None:
    """Store the summaries of ``months`` (``YYYY-MM``; all, when None) in place of those that were there."""
    if months is not None:
        wanted = F.lit(False)
        for month in months:
            start, end = month_bounds(*map(int, month.split("-")))
            wanted = wanted | ((F.col("date") >= start) & (F.col("date") < end))
        consumptions = consumptions.where(wanted)
    version = write_partitions(month_summaries(consumptions), path, "month")
    show_partitions(consumptions.sparkSession, path, SUMMARY, "month", version, months)


def consumption_over_spans(spark: SparkSession, path: str) -> DataFrame:
    """Every span between two stored months: readings, estimated meters and kWh quantiles."""
    stored = read_partitions(spark, path, SUMMARY, "month")
    months = stored.agg(F.sort_array(F.collect_set("month"))).scalar()
    spans = (
        stored.withColumn("_months", months)
        .withColumn("desde", F.explode(F.filter("_months", lambda m: m <= F.col("month"))))
        .withColumn("hasta", F.explode(F.filter("_months", lambda m: m >= F.col("month"))))
    )
    merged = spans.groupBy("desde", "hasta").agg(
        F.sum("readings").alias("lecturas"), F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("medidores"),
        F.kll_merge_agg_double(F.when(F.col("readings") > 0, F.col("kwh"))).alias("_kwh"),
    )

    def quantile(share: float) -> Column:
        value = F.when(F.col("lecturas") > 0, F.kll_sketch_get_quantile_double("_kwh", F.lit(share)))
        return F.when(value == float("inf"), float("nan")).when(value == LARGEST, float("inf")).otherwise(value)

    return merged.select("desde", "hasta", "lecturas", "medidores", *[quantile(share).alias(name) for name, share in QUANTILES.items()])
