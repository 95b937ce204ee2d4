"""Every version of every reading, with the time it was valid.

The history is a growing set of versions: the stored readings, known since
they were first loaded, and the accepted feed rows, known since they arrived.
Adding a feed writes only versions that are not there yet, so a feed can be
added again without effect. The times of loading are saved beside the versions
as they are. When a stored reading was first loaded, and how long a version was
valid, is worked out on reading, so that all versions are shuffled only then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.expressions import ntz
from gridledger.sources.feed import READING_COLUMNS, parse_feed, parse_feed_sql
from gridledger.sources.schema import CONSUMPTIONS

VERSIONS = T.StructType(
    [*CONSUMPTIONS.fields, T.StructField("valido_desde", T.TimestampNTZType()), T.StructField("from_feed", T.BooleanType())]
)
LOADS = T.StructType().add("id", T.StringType()).add("valido_desde", T.TimestampNTZType())
# Of feed rows that arrived at the same time the largest in these columns counts, NULLs lowest.
RANKED = ("kwh", "deleted_at", "contract_id", "meter_id", "date", "hour")


def feed_versions(feed: DataFrame) -> DataFrame:
    """The accepted feed rows, one for each reading and time of arrival."""
    accepted = parse_feed(feed, reject_repeats=False).where(F.col("reject_reason").isNull())
    return one_per_arrival(accepted.withColumnRenamed("received_at", "valido_desde").withColumn("from_feed", F.lit(True)))


def one_per_arrival(versions: DataFrame) -> DataFrame:
    largest = versions.groupBy("id", "valido_desde", "from_feed").agg(F.max(F.struct(*RANKED)).alias("row"))
    return largest.select("id", "row.*", "valido_desde", "from_feed").select(*VERSIONS.names)


def _loads_path(path: str) -> str:
    return f"{path.rstrip('/')}-loads"


def start_history(consumptions: DataFrame, reading_loads: DataFrame, path: str) -> None:
    """Save the stored readings as the first versions of a new history at ``path``.

    Their times of loading go to a folder beside it, named ``path`` with ``-loads`` added.
    """
    loads = reading_loads.where(F.col("reading_id").isNotNull() & F.col("loaded_at").isNotNull())
    loads.select(F.col("reading_id").alias("id"), F.col("loaded_at").alias("valido_desde")).write.parquet(_loads_path(path), compression="zstd")
    unknown = F.lit(None).cast("timestamp_ntz")
    consumptions.select(*READING_COLUMNS, unknown.alias("valido_desde"), F.lit(False).alias("from_feed")).write.parquet(path, compression="zstd")


def add_feed(spark: SparkSession, path: str, feed: DataFrame, quarantine: str) -> None:
    """Add a feed's versions to the history, and its rejected rows to the ``quarantine`` folder.

    Rejected rows of a feed that is added again are stored again, as they may
    be of a new delivery.
    """
    new = feed_versions(feed)
    known = spark.read.schema(VERSIONS).parquet(path).where("from_feed").join(new.select("id").distinct(), "id", "left_semi")
    # The versions to add are worked out before the folder that they depend on grows.
    new.select(*VERSIONS.names).subtract(known.select(*VERSIONS.names)).checkpoint().write.mode("append").parquet(path, compression="zstd")
    parse_feed(feed, reject_repeats=False).where(F.col("reject_reason").isNotNull()).write.mode("append").parquet(quarantine)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions with ``valido_desde`` and ``valido_hasta``, which is NULL for the last one of each reading.

    A stored reading that was loaded only when its feed had already arrived
    repeats what the feed said and is left out; any other comes before its
    feed. Versions and times of loading are shuffled and sorted once, by
    reading: its loads (``from_feed`` is NULL), its stored row, its feed rows.
    """
    versions = spark.read.schema(VERSIONS).parquet(path)
    loads = spark.read.schema(LOADS).parquet(_loads_path(path))
    in_order = Window.partitionBy("id").orderBy(*[F.asc_nulls_first(c) for c in ("from_feed", "valido_desde", *RANKED)])
    of_reading = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.lead(F.struct("from_feed", "valido_desde")).over(in_order)
    first_fed = F.min(F.when(F.col("from_feed"), F.col("valido_desde"))).over(of_reading)
    first_loaded = F.min(F.when(F.col("from_feed").isNull(), F.col("valido_desde"))).over(of_reading)
    placed = (
        versions.unionByName(loads, allowMissingColumns=True).repartition("id")
        .select("*", following.alias("_following"), first_fed.alias("_first_fed"), first_loaded.alias("_first_loaded"))
    )
    # Of versions that became known at the same time the last one is the largest.
    largest = ~F.col("_following").eqNullSafe(F.struct("from_feed", "valido_desde"))
    repeats = ~F.col("from_feed") & F.coalesce(F.col("_first_loaded") >= F.col("_first_fed"), F.lit(False))
    return placed.where(F.col("from_feed").isNotNull() & largest & ~repeats).select(
        *READING_COLUMNS,
        F.when(F.col("from_feed"), F.col("valido_desde")).otherwise(F.col("_first_loaded")).alias("valido_desde"),
        F.when(F.col("from_feed"), F.col("_following.valido_desde")).otherwise(F.col("_first_fed")).alias("valido_hasta"),
    )


def known_at(history: DataFrame, moment: str | Column) -> DataFrame:
    """The readings as they were known at ``moment``: at most one version of each."""
    at = ntz(moment) if isinstance(moment, str) else moment
    begun = F.col("valido_desde").isNull() | (F.col("valido_desde") <= at)
    return history.where(begun & (F.col("valido_hasta").isNull() | (F.col("valido_hasta") > at))).select(*READING_COLUMNS)


# Reference SQL (DuckDB) over the tables registered as views.

READING_HISTORY_SQL = f"""
WITH l AS (SELECT reading_id, MIN(loaded_at) AS t FROM reading_loads GROUP BY reading_id),
f AS (
  SELECT id, contract_id, meter_id, date, hour, kwh, deleted_at, received_at AS valido_desde FROM ({parse_feed_sql(reject_repeats=False)}) x
  WHERE reject_reason IS NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY id, received_at ORDER BY kwh DESC NULLS LAST, deleted_at DESC NULLS LAST,
    contract_id DESC NULLS LAST, meter_id DESC NULLS LAST, date DESC NULLS LAST, hour DESC NULLS LAST) = 1
),
s AS (
  SELECT c.id, contract_id, meter_id, date, hour, kwh, deleted_at, l.t AS valido_desde
  FROM consumptions c LEFT JOIN l ON l.reading_id = c.id
  WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.id = c.id AND f.valido_desde <= l.t)
)
SELECT *, lead(valido_desde) OVER (PARTITION BY id ORDER BY valido_desde NULLS FIRST) AS valido_hasta
FROM (SELECT * FROM s UNION ALL SELECT * FROM f)
"""
