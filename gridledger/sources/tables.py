"""Reading the stored tables into a bundle of DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.sources.schema import METER_FEED, SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The six stored tables of one supply system."""

    companies: DataFrame
    contracts: DataFrame
    bills: DataFrame
    bill_details: DataFrame
    consumptions: DataFrame
    payments: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_table(self, name: str, df: DataFrame) -> Tables:
        return replace(self, **{name: df})


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a DataFrame to the fixed schema of table ``name``.

    Missing nullable columns become NULL; extra columns are dropped.
    """
    schema = SCHEMAS[name] if name in SCHEMAS else METER_FEED
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's fixed schema."""
    schema = SCHEMAS[name] if name in SCHEMAS else METER_FEED
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the six stored tables from one folder of Parquet files."""
    return Tables(**{name: read_table(spark, folder, name) for name in SCHEMAS})


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw reading feed from ``<folder>/meter_feed.parquet``."""
    return read_table(spark, folder, "meter_feed")
