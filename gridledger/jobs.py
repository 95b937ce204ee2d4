"""Runnable jobs: each reads the tables from a folder of Parquet files and runs one report.

Every function takes ``(spark, folder)`` and returns a DataFrame. Batch reports
are lazy; jobs that store tables write them under a fresh run folder inside
the session's checkpoint folder (see ``sinks.workspace``) and return what they
read back; streaming jobs run their queries until the feed files present now
are consumed, then return the stored result.

Default parameters are those of the reports: July 2024 for the monthly figures,
``paid`` as the success status of collection cohorts, ``completed`` for
recovery, 30 days, horizons 7/30/60 and the ``contribution`` line type.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from gridledger.operators import anomalies, approximate, collections, consumption, contributions, forecast, metering, quality
from gridledger.operators import load_profiles, readings, receivables, spans
from gridledger.plans import dashboard, month_close, publishing, refresh
from gridledger.sinks import catalog, storage
from gridledger.sinks.workspace import run_folder
from gridledger.sources import feed, history, ingest, integrity, references
from gridledger.sources.schema import CONSUMPTIONS, METER_FEED, SCHEMAS
from gridledger.sources.tables import Tables, read_feed, read_table, read_tables
from gridledger.streaming import bill_streams, feed_streams, reading_periods

RUN_DATE = "2025-01-01"
AVAILABLE_NOW = {"availableNow": True}


def _t(spark: SparkSession, folder: str) -> Tables:
    return read_tables(spark, folder)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Ingest and integrity


def register_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The stored files of ``folder``, registered in place under a database named after it."""
    database = f"utility_{zlib.crc32(folder.rstrip('/').encode()):08x}"
    return catalog.register_tables(spark, _t(spark, folder), database, files=folder)


def _conform(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = run_folder(spark, f"conform_{table}")
    ingest.ingest_table(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table, path)
    return ingest.read_delivery(spark, path, table)


def conform_companies(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "companies")


def conform_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "contracts")


def conform_bills(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "bills")


def conform_bill_details(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "bill_details")


def conform_consumptions(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "consumptions")


def conform_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _conform(spark, folder, "payments")


def conform_meter_feed(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "conform_meter_feed")
    parsed = feed.parse_feed(read_feed(spark, folder)).checkpoint()
    parsed.where(F.col("reject_reason").isNull()).select(*feed.READING_COLUMNS).write.parquet(f"{root}/readings")
    parsed.where(F.col("reject_reason").isNotNull()).write.parquet(f"{root}/quarantine")
    return parsed


def enforce_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "enforce_foreign_keys")
    integrity.write_foreign_key_split(_t(spark, folder), root)
    return integrity.stored_verdicts(spark, root)


def restrict_expired_contract_deletes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return integrity.restrict_expired_contract_deletes(t.contracts, t.bills, t.consumptions)


def restrict_cancelled_bill_deletes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return integrity.restrict_cancelled_bill_deletes(t.bills, t.bill_details, t.payments)


def merge_meter_feed(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "merge_meter_feed")
    raw = read_feed(spark, folder)
    parse = feed.parse_feed(raw, reject_repeats=False)
    parse.where(F.col("reject_reason").isNotNull()).write.parquet(f"{root}/quarantine")
    store = f"{root}/readings"
    storage.write_readings_by_month(read_table(spark, folder, "consumptions"), store, source="stored")
    integrity.merge_feed_into_store(spark, store, raw)
    return storage.read_readings_by_month(spark, store, with_source=True).drop("month")


# Storage layouts


def write_bills_by_period(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "bills_by_period")
    storage.write_bills_by_period(read_table(spark, folder, "bills"), path)
    return storage.read_bills_by_period(spark, path)


def write_readings_by_month(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "readings_by_month")
    storage.write_readings_by_month(read_table(spark, folder, "consumptions"), path)
    return storage.read_readings_by_month(spark, path)


def _clustered(spark: SparkSession, folder: str, table: str, bucket_by, sort_by) -> DataFrame:
    path = run_folder(spark, f"{table}_clustered")
    name = f"{table}_clustered_{path.rsplit('-', 1)[-1]}"
    out = storage.write_clustered(read_table(spark, folder, table), name, path, bucket_by, sort_by)
    return out.select(*[f.name for f in SCHEMAS[table].fields])


def write_readings_clustered(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder, "consumptions", ["contract_id"], ["contract_id", "date"])


def write_payments_clustered(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder, "payments", ["bill_id"], ["bill_id", "status", "paid_at"])


def write_bill_details_clustered(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder, "bill_details", ["bill_id"], ["bill_id", "line_type"])


def write_bills_clustered(spark: SparkSession, folder: str) -> DataFrame:
    return _clustered(spark, folder, "bills", ["id"], ["id"])


def write_live_readings(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "live_readings")
    storage.write_live_readings(read_table(spark, folder, "consumptions"), path)
    return storage.read_live_readings(spark, path)


# Summary and refresh


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.kpi_summary(read_table(spark, folder, "bills"), RUN_DATE)


def refresh_kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "kpi_summary")
    refresh.refresh_kpi_table(refresh.kpi_summary(read_table(spark, folder, "bills"), RUN_DATE), path)
    return refresh.read_summary(spark, path)


def refresh_kpi_periods(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "kpi_summary")
    bills = read_table(spark, folder, "bills")
    refresh.refresh_kpi_table(refresh.kpi_summary(bills, "2025-01-01"), path)
    refresh.refresh_kpi_periods(spark, bills, path, ["2024-11", "2024-12"], "2025-01-02")
    return refresh.read_summary(spark, path)


def daily_kpi_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "daily_kpi_refresh")
    return refresh.daily_kpi_refresh(
        _t(spark, folder), f"{root}/kpi_dashboard", f"{root}/kpi_summary", RUN_DATE, f"{root}/checked"
    )


def month_end_close(spark: SparkSession, folder: str, period: str = "2024-07") -> DataFrame:
    root = run_folder(spark, "month_end_close")
    t = _t(spark, folder)
    storage.write_readings_by_month(t.consumptions, f"{root}/readings")
    storage.write_bills_by_period(t.bills, f"{root}/bills")
    return month_close.save_closed_month(spark, f"{root}/readings", f"{root}/bills", t.payments, f"{root}/closed", period)


def nightly_feed_load(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "nightly_feed_load")
    storage.write_readings_by_month(read_table(spark, folder, "consumptions"), f"{root}/readings", source="stored")
    month_close.save_monthly_consumption(spark, f"{root}/readings", f"{root}/monthly")
    raw = read_feed(spark, folder)
    feed.parse_feed(raw, reject_repeats=False).where(F.col("reject_reason").isNotNull()).write.parquet(f"{root}/quarantine")
    return month_close.load_feed_into_store(spark, f"{root}/readings", f"{root}/monthly", raw)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    return publishing.publish_reports(spark, _t(spark, folder), run_folder(spark, "reports"))


def reconcile_references(spark: SparkSession, folder: str) -> DataFrame:
    tables = dict(_t(spark, folder).items()) | {"meter_feed": read_feed(spark, folder)}
    return references.reconcile_references(spark, tables, run_folder(spark, "reconcile_references"))


# Consumption


def forecast_hourly_kwh(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_hourly_kwh(read_table(spark, folder, "consumptions"))


def monthly_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.monthly_consumption(read_table(spark, folder, "consumptions"))


def monthly_consumption_null_marker(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.monthly_consumption_null_marker(read_table(spark, folder, "consumptions"))


def monthly_consumption_any_marker(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.monthly_consumption_any_marker(read_table(spark, folder, "consumptions"))


def consumption_by_contract_month(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.consumption_by_contract_month(read_table(spark, folder, "consumptions"))


def daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.daily_consumption(read_table(spark, folder, "consumptions"))


def daily_variation(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.daily_variation(read_table(spark, folder, "consumptions"))


def top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.top_consumers(read_table(spark, folder, "consumptions"))


def readings_outside_contract(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return consumption.readings_outside_contract(t.consumptions, t.contracts)


def consumption_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return consumption.consumption_by_market_month(t.consumptions, t.contracts)


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.hourly_load_profile(read_table(spark, folder, "consumptions"))


def reading_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.reading_coverage(read_table(spark, folder, "consumptions"))


def active_contracts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.active_contracts_by_month(read_table(spark, folder, "contracts"), as_of=RUN_DATE)


def meter_changes(spark: SparkSession, folder: str) -> DataFrame:
    return consumption.meter_changes(read_table(spark, folder, "consumptions"))


def solar_consumption_change(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return consumption.solar_consumption_change(t.consumptions, t.contracts, t.companies)


# Billing and collections


def bill_reissues(spark: SparkSession, folder: str) -> DataFrame:
    return collections.bill_reissues(read_table(spark, folder, "bills"))


def unpaid_bills_aging(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.unpaid_bills_aging(t.bills, t.payments, as_of=RUN_DATE)


def payment_methods_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return collections.payment_methods_by_month(read_table(spark, folder, "payments"))


def bills_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.bills_without_readings(t.bills, t.consumptions)


def unbilled_consumption(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.unbilled_consumption(t.consumptions, t.bills)


def company_collections_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.company_collections_by_period(t.bills, t.contracts, t.payments)


def bill_amount_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return collections.bill_amount_anomalies(read_table(spark, folder, "bills"))


def billing_by_tax_regime(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.billing_by_tax_regime(t.bills, t.contracts, t.companies)


def payment_delay_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.payment_delay_by_period(t.bills, t.payments)


def bill_lines_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.bill_lines_by_period(t.bills, t.bill_details)


def billing_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return collections.billing_by_period(read_table(spark, folder, "bills"))


def payments_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.payments_by_period(t.bills, t.payments)


def collection_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.collection_cohort(t.bills, t.payments)


def collection_cohort_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.collection_cohort(t.bills, t.payments, first_payment_only=True)


def collection_cohort_any_success(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.collection_cohort(t.bills, t.payments, statuses=("paid", "completed"))


def recovery_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.recovery_by_horizon(t.bills, t.payments)


def recovery_first_payment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.recovery_by_horizon(t.bills, t.payments, first_payment_only=True)


def recovery_any_success(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return collections.recovery_by_horizon(t.bills, t.payments, statuses=("paid", "completed"))


# Contributions and anomalies


def bill_contribution_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return contributions.bill_contribution_flags(t.bills, t.bill_details)


def new_contributions_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return contributions.new_contributions_by_period(t.bills, t.bill_details)


def consumption_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.consumption_baseline(read_table(spark, folder, "consumptions"))


def consumption_baseline_by_days(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.consumption_baseline(read_table(spark, folder, "consumptions"), count="days")


def reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.reading_anomalies(read_table(spark, folder, "consumptions"))


def anomalous_contract_periods(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return anomalies.anomalous_contract_periods(t.consumptions, t.contracts, t.bills)


def anomalous_contract_periods_by_days(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return anomalies.anomalous_contract_periods(t.consumptions, t.contracts, t.bills, count="days")


def anomalous_contracts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return anomalies.anomalous_contracts_by_period(t.consumptions, t.contracts, t.bills)


def kpi_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.kpi_dashboard(_t(spark, folder))


# Data quality


def dq_orphan_contracts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.dq_orphan_contracts(t.contracts, t.companies)


def dq_orphan_bills(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.dq_orphan_bills(t.bills, t.contracts)


def dq_contract_dates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_contract_dates(read_table(spark, folder, "contracts"))


def dq_early_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.dq_early_payments(t.payments, t.bills)


def dq_consumption_range(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_consumption_range(read_table(spark, folder, "consumptions"))


def dq_consumption_range_live(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_consumption_range_live(read_table(spark, folder, "consumptions"))


def dq_bill_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_bill_amounts(read_table(spark, folder, "bills"))


def dq_required_fields(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.dq_required_fields(t.companies, t.contracts, t.bills)


def dq_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_duplicate_readings(read_table(spark, folder, "consumptions"))


def dq_duplicate_readings_strict(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_duplicate_readings_strict(read_table(spark, folder, "consumptions"))


def dq_duplicate_readings_live(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_duplicate_readings_live(read_table(spark, folder, "consumptions"))


def dq_multiple_payments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_multiple_payments(read_table(spark, folder, "payments"))


def dq_multiple_payments_strict(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_multiple_payments_strict(read_table(spark, folder, "payments"))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_report(_t(spark, folder))


def dq_offender_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_offender_rows(_t(spark, folder))


# Approximate aggregates


def approx_contracts_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_contracts_by_period(read_table(spark, folder, "bills"))


def approx_daily_distinct_meters(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_daily_distinct_meters(read_table(spark, folder, "consumptions"))


def approx_kwh_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_kwh_quantiles_by_month(read_table(spark, folder, "consumptions"))


# Streaming over the reading feed


def _feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return feed_streams.read_feed_stream(spark, folder, file_glob="meter_feed.parquet")


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def stream_meter_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_meter_feed_ingest")
    _await(
        feed_streams.start_feed_ingest(
            _feed_stream(spark, folder), f"{root}/readings", f"{root}/quarantine", f"{root}/checkpoints",
            AVAILABLE_NOW,
        )
    )
    schema = T.StructType(
        CONSUMPTIONS.fields + [T.StructField("received_at", T.TimestampNTZType())]
    )
    return _read_or_empty(spark, f"{root}/readings", schema)


def stream_feed_quality(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_feed_quality")
    _await([feed_streams.start_feed_quality(_feed_stream(spark, folder), f"{root}/counts", f"{root}/checkpoint", AVAILABLE_NOW)])
    schema = T.StructType(
        [T.StructField("reject_reason", T.StringType()), T.StructField("filas", T.LongType())]
    )
    return _read_or_empty(spark, f"{root}/counts", schema)


def _latest_changes(spark: SparkSession, folder: str, root: str) -> DataFrame:
    _await([feed_streams.start_latest_changes(_feed_stream(spark, folder), f"{root}/changes", f"{root}/checkpoints/changes", AVAILABLE_NOW)])
    return spark.readStream.schema(feed_streams.CHANGE_SCHEMA).parquet(f"{root}/changes")


def stream_daily_consumption(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_daily_consumption")
    changes = _latest_changes(spark, folder, root)
    _await([feed_streams.start_daily_totals(changes, f"{root}/daily", f"{root}/checkpoints/daily", AVAILABLE_NOW)])
    try:
        return feed_streams.read_daily_totals(spark, f"{root}/daily")
    except AnalysisException:
        return spark.createDataFrame([], "contract_id string, fecha date, kwh_diario double, lecturas bigint")


def stream_reading_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_reading_anomalies")
    anomalies.consumption_baseline(read_table(spark, folder, "consumptions")).write.parquet(f"{root}/baseline")
    baseline = spark.read.parquet(f"{root}/baseline")
    changes = _latest_changes(spark, folder, root)
    _await([feed_streams.start_anomaly_flags(changes, baseline, f"{root}/flags", f"{root}/checkpoints/flags", AVAILABLE_NOW)])
    try:
        flags = spark.read.parquet(f"{root}/flags")
    except AnalysisException:
        return spark.createDataFrame(
            [], "id string, contract_id string, fecha date, kwh double, kwh_promedio double, es_anomalia int"
        )
    return feed_streams.current_anomaly_flags(flags)


def stream_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_late_readings")
    _await([feed_streams.start_late_readings(_feed_stream(spark, folder), f"{root}/late", f"{root}/checkpoint", AVAILABLE_NOW)])
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("contract_id", T.StringType()),
            T.StructField("reading_time", T.TimestampNTZType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("delay_hours", T.DoubleType()),
        ]
    )
    return _read_or_empty(spark, f"{root}/late", schema)


def _ended_stream(spark: SparkSession, folder: str, name: str, closing: DataFrame, root: str) -> DataFrame:
    """A stored table as a stream that ends with the row ``closing``.

    All files come in one micro-batch, so none is late, whatever their order.
    The table may be one file or a folder: a pattern matches both.
    """
    closing.write.parquet(f"{root}/closing/{name}")
    stream = spark.readStream.schema(SCHEMAS.get(name, METER_FEED))
    return stream.parquet(f"{folder.rstrip('/')}/{name}[.]parquet").union(stream.parquet(f"{root}/closing/{name}"))


def stream_unpaid_bills(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_unpaid_bills")
    bills = _ended_stream(spark, folder, "bills", bill_streams.closing_bills(spark), root)
    payments = _ended_stream(spark, folder, "payments", bill_streams.closing_payments(spark), root)
    _await([bill_streams.start_unpaid_bills(bills, payments, f"{root}/bills", f"{root}/checkpoint", AVAILABLE_NOW)])
    return spark.read.schema(bill_streams.UNPAID_BILLS_SCHEMA).parquet(f"{root}/bills")


def stream_reading_periods(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_reading_periods")
    feed = _ended_stream(spark, folder, "meter_feed", reading_periods.closing_feed(spark), root)
    _await([reading_periods.start_reading_periods(feed, f"{root}/periods", f"{root}/checkpoint", AVAILABLE_NOW)])
    return spark.read.schema(reading_periods.READING_PERIODS_SCHEMA).parquet(f"{root}/periods")



# Single readings


def late_loaded_readings(spark: SparkSession, folder: str) -> DataFrame:
    loads = spark.read.parquet(f"{folder.rstrip('/')}/reading_loads.parquet")
    return readings.late_loaded_readings(read_table(spark, folder, "consumptions"), loads)


def billed_vs_metered(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return readings.billed_vs_metered(t.bills, t.consumptions)


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Live readings, stored apart by whether they stay or repeat another."""
    path = run_folder(spark, "deduplicate_readings")
    marked = readings.mark_repeated_readings(read_table(spark, folder, "consumptions"))
    marked.withColumn("stays", F.col("repite_a").isNull()).write.partitionBy("stays").parquet(path)
    return spark.read.schema(marked.schema).parquet(path).select(marked.columns)


# Receivables and metering over time


def time_to_payment(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return receivables.time_to_payment(t.bills, t.payments)


def collection_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return receivables.collection_subtotals(t.bills, t.payments, t.contracts)


def contract_statements(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return receivables.contract_statements(t.bills, t.payments)


def metering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return metering.metering_gaps(read_table(spark, folder, "consumptions"))


def consumption_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    return metering.consumption_level_changes(read_table(spark, folder, "consumptions"))


def approx_consumption_over_spans(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "approx_consumption_over_spans")
    spans.save_month_summaries(read_table(spark, folder, "consumptions"), path)
    return spans.consumption_over_spans(spark, path)


def _saved_history(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The history of the stored readings with the feed added, read back."""
    root = run_folder(spark, job)
    loads = spark.read.parquet(f"{folder.rstrip('/')}/reading_loads.parquet")
    history.start_history(read_table(spark, folder, "consumptions"), loads, f"{root}/versions")
    history.add_feed(spark, f"{root}/versions", read_feed(spark, folder), f"{root}/quarantine")
    return history.read_history(spark, f"{root}/versions")


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    return _saved_history(spark, folder, "reading_history")


def rebilling_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return readings.rebilling_after_corrections(read_table(spark, folder, "bills"), _saved_history(spark, folder, "rebilling"))


def write_readings_by_contract_and_day(spark: SparkSession, folder: str) -> DataFrame:
    path = run_folder(spark, "readings_by_contract_and_day")
    storage.write_readings_by_contract_and_day(read_table(spark, folder, "consumptions"), path)
    return storage.read_readings_by_contract_and_day(spark, path)


def load_profile_groups(spark: SparkSession, folder: str) -> DataFrame:
    return load_profiles.load_profile_groups(read_table(spark, folder, "consumptions"))
