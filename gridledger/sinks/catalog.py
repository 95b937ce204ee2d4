"""Registering the stored tables in a database so they can be scanned by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.sources.tables import Tables


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_tables(
    spark: SparkSession, tables: Tables, database: str = "utility", location: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Create ``database`` and its six tables if absent; return each table's row count.

    An existing table is left as it is, so running the job again changes
    nothing. With ``files``, the folder that holds ``<table>.parquet``, tables
    are registered over the stored files and nothing is copied. The counts come
    from scanning the registered tables by name.
    """
    db = _quoted(database)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{where}")
    counts = []
    for name, df in tables.items():
        full = f"{db}.{_quoted(name)}"
        if not spark.catalog.tableExists(f"{database}.{name}"):
            if files:
                spark.catalog.createTable(f"{database}.{name}", path=f"{files.rstrip('/')}/{name}.parquet", source="parquet")
            else:
                df.write.mode("ignore").format("parquet").saveAsTable(full)
        counts.append(
            spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


REGISTER_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, COUNT(*) AS row_count FROM {n}"
    for n in ("companies", "contracts", "bills", "bill_details", "consumptions", "payments")
)
