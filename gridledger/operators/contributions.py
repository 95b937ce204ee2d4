"""Contribution charges on bills: which bills carry one, and which start one.

A bill carries a contribution when it has a bill line whose type is
``contribution`` ignoring case and accents. A bill starts (or resumes) one when
it carries it and the contract's previous bill, in cutoff order, did not or
does not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.expressions import label_in
from gridledger.operators.sequences import previous_value


def bill_contribution_flags(
    bills: DataFrame, bill_details: DataFrame, line_type: str = "contribution"
) -> DataFrame:
    """For every bill, whether it has a ``line_type`` line, and whether the previous one did.

    The previous bill is the same contract's preceding bill by cutoff (NULL
    first) then bill ID, bills of any status; NULL for a contract's first bill.
    Bills with a NULL contract form one sequence. The sequence is sliced by
    cutoff month so that a contract with very many bills is still spread over
    many tasks.
    """
    marked = (
        bill_details.where(F.col("bill_id").isNotNull() & label_in("line_type", [line_type]))
        .select(F.col("bill_id").alias("_marked"))
        .distinct()
    )
    flags = (
        bills.select(
            F.col("id").alias("bill_id"), "contract_id", "period", "cuttoff_date"
        )
        .join(marked, F.col("bill_id") == F.col("_marked"), "left")
        .withColumn(
            "tiene_contribution", F.when(F.col("_marked").isNotNull(), 1).otherwise(0).cast("int")
        )
        .drop("_marked")
    )
    with_prev = previous_value(
        flags,
        key="contract_id",
        slice_expr=F.date_trunc("month", F.col("cuttoff_date")),
        order=["cuttoff_date", "bill_id"],
        value="tiene_contribution",
        out="contribution_factura_anterior",
    )
    return with_prev.select(
        "bill_id", "contract_id", "period", "cuttoff_date", "tiene_contribution",
        F.col("contribution_factura_anterior").cast("int"),
    )


def new_contributions_by_period(
    bills: DataFrame, bill_details: DataFrame, line_type: str = "contribution"
) -> DataFrame:
    """Per period, bills that carry the charge when the previous bill did not."""
    flags = bill_contribution_flags(bills, bill_details, line_type)
    prev = F.col("contribution_factura_anterior")
    return (
        flags.where((F.col("tiene_contribution") == 1) & (prev.isNull() | (prev == 0)))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("facturas_nuevas_contribution"))
    )


# Reference SQL (DuckDB) for the jobs above, over tables registered as views.

BILL_CONTRIBUTION_FLAGS_SQL = """
WITH marked AS (
  SELECT DISTINCT bill_id FROM bill_details
  WHERE bill_id IS NOT NULL AND lower(strip_accents(line_type)) = 'contribution'
),
f AS (
  SELECT b.id AS bill_id, b.contract_id, b.period, b.cuttoff_date,
         CAST(CASE WHEN m.bill_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS tiene_contribution
  FROM bills b LEFT JOIN marked m ON b.id = m.bill_id
)
SELECT bill_id, contract_id, period, cuttoff_date, tiene_contribution,
       LAG(tiene_contribution) OVER (
         PARTITION BY contract_id ORDER BY cuttoff_date ASC NULLS FIRST, bill_id ASC
       ) AS contribution_factura_anterior
FROM f
"""

NEW_CONTRIBUTIONS_BY_PERIOD_SQL = f"""
SELECT period, COUNT(*) AS facturas_nuevas_contribution
FROM ({BILL_CONTRIBUTION_FLAGS_SQL}) x
WHERE tiene_contribution = 1
  AND (contribution_factura_anterior IS NULL OR contribution_factura_anterior = 0)
GROUP BY period
"""
