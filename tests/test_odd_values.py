"""Totals and feed fields with values that have no exact decimal form, and joins on a dominant key."""

import math

from pyspark.sql import functions as F

from gridledger.functions.expressions import exact_sum
from gridledger.functions.joins import heavy_keys, spread_join
from gridledger.operators.collections import company_collections_by_period
from gridledger.sources.schema import BILLS, CONTRACTS, PAYMENTS


def _total(spark, values):
    return spark.createDataFrame([(v,) for v in values], "kwh double").agg(exact_sum("kwh")).first()[0]


def test_sums_keep_every_value(spark):
    assert _total(spark, [0.1] * 10) == 1.0
    assert _total(spark, [None, 1.0]) == 1.0 and _total(spark, [None]) is None
    assert math.isnan(_total(spark, [1.0, math.nan]))
    assert _total(spark, [1.0, math.inf]) == math.inf
    assert _total(spark, [1e25, 1.0]) == 1e25


def test_dominant_key_is_joined_by_several_tasks(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("key"), "id")
    means = rows.groupBy("key").agg(F.avg("id").alias("mean"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined = spread_join(rows, means, ["key"], ["id"]).withColumn("task", F.spark_partition_id())
        tasks = joined.where("key = 1").groupBy("task").count().collect()
        assert joined.count() == 5000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 3000


def test_only_heavy_keys_are_split_and_by_their_size(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") < 6000, 1).when(F.col("id") < 8000, 2).otherwise(F.col("id")).alias("key"))
    parts = {r["key"]: r["_join_parts"] for r in heavy_keys(rows, ["key"], tasks=10).collect()}
    assert parts == {1: 6, 2: 2}
    assert heavy_keys(rows.limit(0), ["key"], tasks=10).count() == 0


def test_rows_without_a_key_stay_in_a_left_join(spark):
    rows = spark.createDataFrame([(None, i) for i in range(50)] + [(1, 50), (2, 51)], "key int, id int")
    lookup = spark.createDataFrame([(1, "one"), (None, "nobody")], "key int, name string")
    joined = spread_join(rows, lookup, ["key"], ["id"], "left").collect()
    assert len(joined) == 52 and [r["id"] for r in joined if r["name"]] == [50]


def test_paid_amounts_show_values_without_an_exact_form(spark):
    bills = spark.createDataFrame([("B1", "C1", "2024-01", None, float("inf"), ""), ("B2", "C1", "2024-01", None, 1e23, "")], BILLS)
    contracts = spark.createDataFrame([("C1", "E1", None, None, None)], CONTRACTS)
    payments = spark.createDataFrame([("P1", "B2", None, None, None, "paid")], PAYMENTS)
    row = company_collections_by_period(bills, contracts, payments).first()
    assert (row["facturado"], row["monto_pagado"], row["monto_pendiente"]) == (float("inf"), 1e23, float("inf"))
