"""Plans that keep the rows, the memory and the shuffles of a task small on large tables."""

import re

from edge_tables import edge_tables
from pyspark.sql import functions as F

from gridledger.operators.consumption import consumption_by_contract_month
from gridledger.operators.quality import dq_duplicate_readings_live
from gridledger.operators.readings import rebilling_after_corrections
from gridledger.sources import history


def _plan(df):
    """The physical plan as text, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def _below_last_shuffle(df):
    return _plan(df).rsplit("Exchange hashpartitioning", 1)[1]


def test_duplicate_readings_are_not_collected_before_the_shuffle(spark):
    assert "Aggregate" not in _below_last_shuffle(dq_duplicate_readings_live(edge_tables(spark).consumptions))


def test_monthly_consumption_shuffles_readings_once_and_uncollected(spark):
    monthly = consumption_by_contract_month(edge_tables(spark).consumptions)
    assert _plan(monthly).count("Exchange") == 1
    assert "Aggregate" not in _below_last_shuffle(monthly)


def test_history_is_shuffled_once(spark, tmp_path):
    consumptions = edge_tables(spark).consumptions
    loads = spark.createDataFrame([], "reading_id string, loaded_at timestamp_ntz")
    history.start_history(consumptions, loads, f"{tmp_path}/versions")
    assert _plan(history.read_history(spark, f"{tmp_path}/versions")).count("Exchange") == 1


def test_history_starts_without_a_shuffle(spark, tmp_path):
    loads = spark.createDataFrame([], "reading_id string, loaded_at timestamp_ntz")
    context, group = spark.sparkContext, str(tmp_path)
    context.setJobGroup(group, "start of a history")
    try:
        history.start_history(edge_tables(spark).consumptions, loads, f"{tmp_path}/versions")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    jobs = [context.statusTracker().getJobInfo(job) for job in context.statusTracker().getJobIdsForGroup(group)]
    assert jobs and all(len(job.stageIds) == 1 for job in jobs)


def test_corrected_readings_are_read_and_shuffled_once_for_the_bills(spark):
    tables = edge_tables(spark)
    known = F.lit("2024-07-02").cast("timestamp_ntz")
    versions = tables.consumptions.withColumn("valido_desde", known).withColumn("valido_hasta", known)
    plan = _plan(rebilling_after_corrections(tables.bills.hint("merge"), versions))
    assert "Union" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(contract_id", plan)) == 2
