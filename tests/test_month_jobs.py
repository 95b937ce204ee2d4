"""Closing months, the nightly load, published reports, repaired references and the forecast.

Feed rows and companies below are made up for the tests.
"""

import tempfile

import pytest
from pyspark.sql import functions as F
from gridledger.operators.consumption import consumption_by_contract_month, daily_variation
from gridledger.operators.forecast import forecast_hourly_kwh
from gridledger.sources import references
from gridledger.sources.tables import read_table


def _folder():
    return tempfile.mkdtemp(prefix="gridledger-test-")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_forecast_beats_the_plain_mean(spark, data_dir):
    readings = read_table(spark, f"{data_dir}/sf0.01", "consumptions")
    got = forecast_hourly_kwh(readings).toPandas()
    past = readings.where("deleted_at = '' AND kwh > 0 AND hour IS NOT NULL AND date < '2024-12-01'")
    means = past.groupBy("contract_id").agg(F.avg("kwh").alias("mean"), F.count("*").alias("n")).where("n >= 7").toPandas()
    both = got.merge(means, on="contract_id", validate="many_to_one")
    assert len(both) == len(got) > 0 and (got["kwh_previsto"] > 0).all()

    def error(column):
        return ((both[column] - both["kwh"]).abs() / both["kwh"]).median()

    assert error("kwh_previsto") <= 0.8 * error("mean")
    december = F.col("date") >= "2024-12-01"
    changed = forecast_hourly_kwh(readings.withColumn("kwh", F.when(december & (F.col("kwh") > 0), 7.0).otherwise(F.col("kwh"))))
    assert _rows(changed.select("id", "kwh_previsto")) == sorted(zip(got["id"], got["kwh_previsto"]), key=str)
