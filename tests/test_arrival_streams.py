"""Unpaid bills and reading periods while rows arrive file by file, with a restart after each.

The bills, payments and readings below are made up for the tests.
"""

import tempfile
from datetime import datetime as dt

from gridledger.sources.schema import METER_FEED, SCHEMAS
from gridledger.sources.tables import conform_columns
from gridledger.streaming import bill_streams, reading_periods

ONCE = {"availableNow": True}


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def _rows(spark, path, schema):
    return sorted(tuple(r) for r in spark.read.schema(schema).parquet(path).collect())


class BillStreams:
    """Two landing folders, and a job that starts anew from its checkpoint after each arrival."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="bill-streams-")
        for name in ("bills", "payments"):
            _land(spark.createDataFrame([], SCHEMAS[name]), f"{self.root}/{name}")

    def bills(self, *rows):
        _land(conform_columns(self.spark.createDataFrame(rows, "id string, status string, total double, cuttoff_date timestamp_ntz"), "bills"),
              f"{self.root}/bills")

    def payments(self, *rows):
        _land(conform_columns(self.spark.createDataFrame(rows, "id string, bill_id string, status string, paid_at timestamp_ntz"), "payments"),
              f"{self.root}/payments")

    def run(self):
        streams = [
            self.spark.readStream.schema(SCHEMAS[n]).option("maxFilesPerTrigger", 1).parquet(f"{self.root}/{n}") for n in ("bills", "payments")
        ]
        query = bill_streams.start_unpaid_bills(*streams, f"{self.root}/out", f"{self.root}/checkpoint", ONCE)
        query.awaitTermination()
        operators = query.lastProgress.stateOperators if query.lastProgress else []
        remembered = operators[0].numRowsTotal if operators else None
        found = self.spark.read.schema(bill_streams.UNPAID_BILLS_SCHEMA).parquet(f"{self.root}/out")
        return sorted((r.bill_id, r.payment_id or "", r.estado) for r in found.collect()), remembered

    def close(self):
        _land(bill_streams.closing_bills(self.spark), f"{self.root}/bills")
        _land(bill_streams.closing_payments(self.spark), f"{self.root}/payments")


def test_matches_come_at_once_and_unpaid_bills_after_their_time(spark):
    s = BillStreams(spark)
    s.bills(("B1", "issued", 10.0, dt(2024, 1, 1)), ("B2", "issued", 10.0, dt(2024, 1, 1)), ("B3", "Cancelled", 10.0, dt(2024, 1, 1)),
            ("B4", "", 10.0, dt(2024, 1, 1)), ("B5", None, 10.0, dt(2024, 1, 1)), ("B6", "issued", 0.0, dt(2024, 1, 1)))
    s.payments(("P1", "B1", "PAID", dt(2024, 1, 5)), ("P2", "B2", "failed", dt(2024, 1, 6)))
    paid = [("B1", "P1", "pagada")]
    assert s.run()[0] == paid

    s.bills(("B7", "issued", 10.0, dt(2024, 6, 1)))
    assert s.run()[0] == paid, "payments up to March may still be on their way"
    s.bills(("B8", "issued", 10.0, dt(2024, 6, 2)))
    s.payments(("P7", "B7", "completed", dt(2024, 6, 2)))
    decided = [("B1", "P1", "pagada"), ("B2", "", "impaga"), ("B7", "P7", "pagada")]
    found, remembered = s.run()
    assert found == decided
    assert remembered == 3, "only the bills and the payment of June can still match"
    assert s.run()[0] == decided, "a restart without arrivals adds nothing"


def test_either_stream_may_run_ahead_and_bounds_are_included(spark):
    bills = [("B1", "issued", 5.0, dt(2024, 3, 1, 12)), ("B2", "issued", 5.0, dt(2024, 3, 1, 12)), ("B3", "issued", 5.0, dt(2024, 9, 1))]
    payments = [
        ("P0", "B1", "paid", dt(2024, 1, 31, 11, 59, 59)), ("P1", "B1", "paid", dt(2024, 1, 31, 12)),
        ("P2", "B1", "completed", dt(2024, 4, 30, 12)), ("P3", "B2", "paid", dt(2024, 4, 30, 12, 0, 1)), ("P4", None, "paid", dt(2024, 5, 1)),
    ]
    expected = [("B1", "P1", "pagada"), ("B1", "P2", "pagada"), ("B2", "", "impaga"), ("B3", "", "impaga")]
    for first, second in (("bills", "payments"), ("payments", "bills")):
        s = BillStreams(spark)
        for name in (first, second):
            for row in {"bills": bills, "payments": payments}[name]:
                getattr(s, name)(row)
            s.run()
        s.close()
        assert s.run()[0] == expected, f"{first} first"


def _reading(meter, day, hour, received, deleted="", reading="R"):
    return (reading, "CT1", meter, day, str(hour), "1.0", deleted, received)


def test_periods_join_across_restarts_and_end_when_meters_fall_silent(spark):
    root = tempfile.mkdtemp(prefix="reading-periods-")

    def arrive(*rows):
        _land(spark.createDataFrame(rows, METER_FEED), f"{root}/feed")
        return run()

    def run():
        feed = spark.readStream.schema(METER_FEED).option("maxFilesPerTrigger", 1).parquet(f"{root}/feed")
        reading_periods.start_reading_periods(feed, f"{root}/out", f"{root}/checkpoint", ONCE).awaitTermination()
        return _rows(spark, f"{root}/out", reading_periods.READING_PERIODS_SCHEMA)

    assert arrive(
        _reading("M1", "2024-01-01", 0, dt(2024, 1, 3)), _reading("M1", "2024-01-02", 0, dt(2024, 1, 3)),
        _reading("M1", "2024-01-02", 0, dt(2024, 1, 3)), _reading("M2", "2024-01-01", 5, dt(2024, 1, 3)),
        _reading("M2", "2024-01-02", 6, dt(2024, 1, 3)), _reading("M3", "2024-01-01", 5, dt(2024, 1, 3), deleted="2024-01-02"),
        _reading("M3", "2024-01-05", 5, dt(2024, 1, 3)), _reading(None, "2024-01-01", 5, dt(2024, 1, 3)),
        _reading("M3", "2024-01-01", 24, dt(2024, 1, 3)),
    ) == []
    arrive(_reading("M1", "2024-01-03", 23, dt(2024, 1, 5)), _reading("M1", "2024-01-02", 0, dt(2024, 1, 5), reading="again"))
    arrive(_reading("M1", "2024-01-02", 23, dt(2024, 2, 10)), _reading("M2", "2023-12-01", 0, dt(2024, 2, 10)))
    ended = [
        ("M1", dt(2024, 1, 1), dt(2024, 1, 3, 23), 4),
        ("M2", dt(2024, 1, 1, 5), dt(2024, 1, 1, 5), 1),
        ("M2", dt(2024, 1, 2, 6), dt(2024, 1, 2, 6), 1),
    ]
    assert arrive(_reading("M4", "2024-04-01", 1, dt(2024, 4, 1, 2))) == ended
    assert run() == ended
    _land(reading_periods.closing_feed(spark), f"{root}/feed")
    assert run() == [*ended, ("M4", dt(2024, 4, 1, 1), dt(2024, 4, 1, 1), 1)]
