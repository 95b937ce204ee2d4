"""Forecasting a contract's hourly readings from its past ones.

A reading is predicted as the contract's level times the share of its level that
contracts of its kind use at that hour. Levels and shares are medians, so spikes,
drops and repeated readings hardly move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import calendar_day, live_filter, month_bounds
from gridledger.functions.joins import spread_join

LEAST_READINGS = 7
# Accuracy of the medians: relative rank error of one in this many.
ACCURACY = 1_000


def _median(value):
    return F.percentile_approx(value, 0.5, ACCURACY)


def forecast_hourly_kwh(
    consumptions: DataFrame, year: int = 2024, month: int = 12, least_readings: int = LEAST_READINGS
) -> DataFrame:
    """The live readings of a month with ``kwh_previsto``, predicted from the readings before that month.

    Only live, positive readings with a contract, date and hour take part, and
    contracts with at least ``least_readings`` of them before the month. First
    every contract's median gives a rough level and the readings relative to
    it the profile of the day; then the readings relative to the profile give
    the final level, which no longer depends on the hours a contract happened
    to be read at. Medians are merged from bounded summaries, so a contract
    of any size is learned from by many tasks.
    """
    start, end = month_bounds(year, month)
    usable = consumptions.where(live_filter() & (F.col("kwh") > 0) & F.col("contract_id").isNotNull() & F.col("hour").isNotNull())
    past = usable.where(F.col("date") < start).select("id", "contract_id", "hour", "kwh")
    rough = past.groupBy("contract_id").agg(_median("kwh").alias("rough"))
    relative = spread_join(past.where(F.col("hour").between(0, 23)), rough, ["contract_id"], ["id"])
    # At most 24 rows, so every task may hold them.
    profile = F.broadcast(relative.groupBy("hour").agg(_median(F.col("kwh") / F.col("rough")).alias("share")))
    share = F.coalesce("share", F.lit(1.0))
    levels = (
        past.join(profile, "hour", "left").groupBy("contract_id")
        .agg(_median(F.col("kwh") / share).alias("level"), F.count("*").alias("readings"))
        .where(F.col("readings") >= least_readings).select("contract_id", "level")
    )
    asked = usable.where((F.col("date") >= start) & (F.col("date") < end)).select(
        "id", "contract_id", calendar_day("date").alias("fecha"), "hour", "kwh"
    )
    # An hour that was never read before takes the level itself.
    return spread_join(asked, levels, ["contract_id"], ["id"]).join(profile, "hour", "left").select(
        "id", "contract_id", "fecha", "hour", "kwh", (F.col("level") * share).alias("kwh_previsto")
    )
