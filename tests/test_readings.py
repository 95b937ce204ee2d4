"""Reports on single readings against their SQL on whole test tables."""

import duckdb
import pytest
from pyspark.sql import functions as F
from table_diff import frame_diff

from gridledger import jobs
from gridledger.operators import readings
from gridledger.sources import history

REPORTS = {
    jobs.late_loaded_readings: readings.LATE_LOADED_READINGS_SQL,
    jobs.billed_vs_metered: readings.BILLED_VS_METERED_SQL,
    jobs.deduplicate_readings: readings.DEDUPLICATE_READINGS_SQL,
    jobs.reading_history: history.READING_HISTORY_SQL,
    jobs.rebilling_after_corrections: readings.REBILLING_AFTER_CORRECTIONS_SQL,
}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", REPORTS, ids=lambda j: j.__name__)
def test_report_matches_its_sql(spark, data_dir, job, size):
    duck = duckdb.connect()
    for table in ("bills", "consumptions", "reading_loads", "meter_feed"):
        duck.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{size}/{table}.parquet')")
    problem = frame_diff(job(spark, f"{data_dir}/{size}").toPandas(), duck.execute(REPORTS[job]).df())
    assert not problem, problem


def test_contract_and_day_filters_skip_most_files(spark, data_dir):
    table = jobs.write_readings_by_contract_and_day(spark, f"{data_dir}/sf0.01")
    stored = jobs.read_table(spark, f"{data_dir}/sf0.01", "consumptions")
    assert table.count() == stored.count() and stored.exceptAll(table.drop("archivo")).count() == 0
    table = table.withColumn("day", F.to_date("date"))
    files = table.groupBy("archivo").agg(
        F.count("*").alias("n"), F.min("contract_id"), F.max("contract_id"), F.min("day"), F.max("day")
    ).collect()
    assert len(files) <= 64 and max(f["n"] for f in files) <= 2 * stored.count() / 64
    for place, column in ((2, "contract_id"), (4, "day")):
        values = [r[0] for r in table.select(column).distinct().where(F.col(column).isNotNull()).collect()]
        read = sum(f[place] is not None and f[place] <= v <= f[place + 1] for f in files for v in values)
        assert read / len(values) <= 24
