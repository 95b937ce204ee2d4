"""Validated ingest of a delivery into one of the stored tables.

A delivery is cast to the table's fixed schema and every row gets a
``reject_reason``: NULL when it is accepted, otherwise the first rule it breaks,
in this order:

``null_key``
    the primary key is NULL;
``key_too_long``
    a key or reference column is longer than 255 characters;
``duplicate_key``
    the key occurs on more than one row of the delivery (every such row is
    rejected: a batch has no "first" row);
``bad_value``
    a value present in the delivery does not cast to the column's type.

Empty text stays distinct from NULL, and text is neither trimmed nor
case-folded. Accepted rows go to the table, the others to a quarantine.

Scale notes: repeated keys are found with a grouped count (partial
aggregation) joined back on the key, not with a window, so a key repeated on a
large share of the rows does not have to fit in one task's window buffer, and the
join splits such a key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions.joins import spread_join
from gridledger.sources.schema import KEY_COLUMNS, MAX_KEY_LENGTH, PRIMARY_KEYS, SCHEMAS

REJECT_REASONS = ("null_key", "key_too_long", "duplicate_key", "bad_value")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that occur on more than one row, as a one-column frame ``_dup_key``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(F.col(key).alias("_dup_key"))
    )


def mark_repeated(df: DataFrame, key: str, flag: str = "_repeated") -> DataFrame:
    """Add a boolean column that is true on every row whose ``key`` is repeated."""
    dups = repeated_keys(df, key).select(F.col("_dup_key").alias(key), F.lit(True).alias(flag))
    others = [c for c in df.columns if c != key] or [key]
    return spread_join(df, dups, [key], others, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _too_long(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.length(F.col(c)) > F.lit(MAX_KEY_LENGTH), F.lit(False))
    return cond


def conform_table(raw: DataFrame, table: str) -> DataFrame:
    """Cast a delivery to ``table``'s schema and give every row its reject reason.

    Returns the conformed columns plus ``reject_reason``; one row per input row.
    Columns of the schema that the delivery lacks become NULL.
    """
    schema = SCHEMAS[table]
    key = PRIMARY_KEYS[table]
    present = set(raw.columns)
    casts, unparsed = [], F.lit(False)
    for field in schema.fields:
        if field.name in present:
            source = F.col(field.name)
            value = source.try_cast(field.dataType)
            unparsed = unparsed | (source.isNotNull() & value.isNull())
        else:
            value = F.lit(None).cast(field.dataType)
        casts.append(value.alias(field.name))
    typed = raw.select(*casts, unparsed.alias("_unparsed"))
    typed = mark_repeated(typed, key)
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_key"))
        .when(_too_long(KEY_COLUMNS[table]), F.lit("key_too_long"))
        .when(F.col("_repeated"), F.lit("duplicate_key"))
        .when(F.col("_unparsed"), F.lit("bad_value"))
    )
    return typed.select(*[f.name for f in schema.fields], reason.alias("reject_reason"))


def split_conformed(conformed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in the table's schema, rejected rows with their reason)."""
    accepted = conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = conformed.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def ingest_table(raw: DataFrame, table: str, path: str) -> None:
    """Conform a delivery and write it once, to ``accepted=true`` and ``accepted=false`` under ``path``."""
    conformed = conform_table(raw, table)
    conformed.withColumn("accepted", F.col("reject_reason").isNull()).write.partitionBy("accepted").parquet(path)


def read_delivery(spark: SparkSession, path: str, table: str, accepted: bool | None = None) -> DataFrame:
    """A delivery written by ``ingest_table``: the table's columns and ``reject_reason``.

    ``accepted`` chooses the table's rows (True) or the quarantine (False), and
    only their folder is read.
    """
    schema = T.StructType([*SCHEMAS[table].fields]).add("reject_reason", T.StringType()).add("accepted", T.BooleanType())
    rows = spark.read.schema(schema).parquet(path)
    return (rows if accepted is None else rows.where(F.col("accepted") == accepted)).drop("accepted")


# Reference SQL (DuckDB) for conforming each stored table, over tables registered as views.


def conform_sql(table: str) -> str:
    key = PRIMARY_KEYS[table]
    cols = ", ".join(f.name for f in SCHEMAS[table].fields)
    too_long = " OR ".join(f"length({c}) > {MAX_KEY_LENGTH}" for c in KEY_COLUMNS[table])
    return f"""
WITH d AS (
  SELECT {key} AS _dup_key FROM {table} WHERE {key} IS NOT NULL
  GROUP BY {key} HAVING COUNT(*) > 1
)
SELECT {cols},
  CASE WHEN {key} IS NULL THEN 'null_key'
       WHEN {too_long} THEN 'key_too_long'
       WHEN d._dup_key IS NOT NULL THEN 'duplicate_key'
  END AS reject_reason
FROM {table} t LEFT JOIN d ON t.{key} = d._dup_key
"""


CONFORM_COMPANIES_SQL = conform_sql("companies")
CONFORM_CONTRACTS_SQL = conform_sql("contracts")
CONFORM_BILLS_SQL = conform_sql("bills")
CONFORM_BILL_DETAILS_SQL = conform_sql("bill_details")
CONFORM_CONSUMPTIONS_SQL = conform_sql("consumptions")
CONFORM_PAYMENTS_SQL = conform_sql("payments")
