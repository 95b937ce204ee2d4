"""Contracts grouped by the shape of their day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import exact_sum, live_filter
from gridledger.sinks.workspace import checkpoint_root

LARGEST_KWH = 15_000
LEAST_READINGS = 7
# The best of several starts is kept, as one alone may end in a poor grouping.
STARTS = 8


def load_profiles(consumptions: DataFrame, least_readings: int = LEAST_READINGS) -> DataFrame:
    """``contract_id, profile``: the mean kWh at each of the 24 hours, relative to the mean of these means.

    Hours without a reading count as average, 1. Only live readings above 0 and
    up to 15,000 kWh take part, and contracts with enough of them. Readings are
    summed per contract and hour first, so a contract is 24 rows at most.
    """
    usable = live_filter() & (F.col("kwh") > 0) & (F.col("kwh") <= LARGEST_KWH) & F.col("contract_id").isNotNull() & F.col("hour").between(0, 23)
    hourly = consumptions.where(usable).groupBy("contract_id", "hour").agg(exact_sum("kwh").alias("kwh"), F.count("*").alias("n"))
    by_hour = hourly.groupBy("contract_id").agg(
        F.sum("n").alias("n"), F.avg(F.col("kwh") / F.col("n")).alias("level"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.col("kwh") / F.col("n")))).alias("means"),
    )
    relative = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at("means", h) / F.col("level"), F.lit(1.0)))
    return by_hour.where(F.col("n") >= least_readings).select("contract_id", relative.alias("profile"))


def load_profile_groups(consumptions: DataFrame, groups: int = 6, starts: int = STARTS, seed: int = 7) -> DataFrame:
    """``contract_id, grupo, distancia``: each contract's group and how far its profile is from the group's mean.

    Profiles are grouped by k-means, whose passes over the contracts only bring
    the groups' sums to the driver. A second run gives the same groups.
    """
    checkpoint_root(consumptions.sparkSession)
    profiles = load_profiles(consumptions).repartition("contract_id").sortWithinPartitions("contract_id").withColumn(
        "features", array_to_vector("profile")
    ).checkpoint()
    if profiles.isEmpty():
        return profiles.select("contract_id", F.lit(1).alias("grupo"), F.lit(0.0).alias("distancia"))
    models = [KMeans(k=groups, seed=seed + start, maxIter=40, tol=1e-6).fit(profiles) for start in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    grouped = best.transform(profiles).select("contract_id", "profile", (F.col("prediction") + 1).alias("grupo"))
    means = grouped.groupBy("grupo").agg(F.array(*[F.avg(F.get("profile", F.lit(h))) for h in range(24)]).alias("_mean"))
    square = F.aggregate(F.zip_with("profile", "_mean", lambda a, b: (a - b) ** 2), F.lit(0.0), lambda total, x: total + x)
    # One row a group.
    return grouped.join(F.broadcast(means), "grupo").select("contract_id", "grupo", F.sqrt(square).alias("distancia"))
