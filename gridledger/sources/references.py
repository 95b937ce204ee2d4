"""Repairing references that miss their parent only by letter case or accents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.expressions import LABEL_COLLATION
from gridledger.functions.joins import spread_join
from gridledger.sinks.versions import read_version, save_version
from gridledger.sources.schema import FOREIGN_KEYS, PRIMARY_KEYS

FEED_REFERENCE = ("meter_feed", "contract_id", "contracts")
REFERENCES = (*((k.child, k.column, k.parent) for k in FOREIGN_KEYS), FEED_REFERENCE)


def misspelt_references(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """``referencia, filas, candidatos, clave`` of each distinct reference that matches no parent key exactly.

    ``filas`` counts the rows that hold it, ``candidatos`` the parent keys that
    are equal to it ignoring case and accents; ``clave`` is that key when there is
    exactly one. References are counted before they are joined, so a value on
    very many rows moves once.
    """
    held = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("referencia")).agg(F.count("*").alias("filas"))
    keys = parent.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    missing = held.join(keys, F.col("referencia") == F.col("_key"), "left_anti")
    alike = keys.groupBy(F.collate("_key", LABEL_COLLATION).alias("_folded")).agg(
        F.count("*").alias("_alike"), F.min("_key").alias("_only")
    )
    return missing.join(alike, F.collate("referencia", LABEL_COLLATION) == F.col("_folded"), "left").select(
        "referencia", "filas", F.coalesce("_alike", F.lit(0)).cast("long").alias("candidatos"),
        F.when(F.col("_alike") == 1, F.col("_only")).alias("clave"),
    )


def reconcile_references(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Save the referring tables with repaired references under ``path``; return what was found in them.

    ``tables`` holds the stored tables and ``meter_feed`` by name. A reference is
    replaced when exactly one parent key is equal to it ignoring case and
    accents; all else stays as it is.
    """
    report = None
    for name, column, parent in REFERENCES:
        child = tables[name]
        save_version(misspelt_references(child, column, tables[parent], PRIMARY_KEYS[parent]), f"{path}/found/{name}")
        found = read_version(spark, f"{path}/found/{name}")
        fixes = found.where(F.col("clave").isNotNull()).select(F.col("referencia").alias(column), F.col("clave").alias("_fixed"))
        others = [c for c in child.columns if c != column]
        repaired = spread_join(child, fixes, [column], others, "left").withColumn(column, F.coalesce("_fixed", column))
        save_version(repaired.select(*child.columns), f"{path}/{name}")
        own = found.select(F.lit(name).alias("table_name"), *found.columns)
        report = own if report is None else report.unionByName(own)
    return report


# Reference SQL (DuckDB) for the report, over tables registered as views.

RECONCILE_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""
SELECT '{name}' AS table_name, r.referencia, r.filas, COUNT(p.k) AS candidatos,
       CASE WHEN COUNT(p.k) = 1 THEN MIN(p.k) END AS clave
FROM (
  SELECT {column} AS referencia, COUNT(*) AS filas FROM {name}
  WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {PRIMARY_KEYS[parent]} FROM {parent} WHERE {PRIMARY_KEYS[parent]} IS NOT NULL)
  GROUP BY {column}
) r LEFT JOIN (SELECT DISTINCT {PRIMARY_KEYS[parent]} AS k FROM {parent}) p
  ON lower(strip_accents(p.k)) = lower(strip_accents(r.referencia))
GROUP BY r.referencia, r.filas
"""
    for name, column, parent in REFERENCES
)
