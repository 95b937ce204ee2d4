"""Ingest, feed parsing and referential integrity on rows built here.

Keys, texts and values below are made up for the tests.
"""

import tempfile

from gridledger.sources import ingest
from gridledger.sources.schema import METER_FEED

LONG_KEY = "K" * 256


def test_conform_rejects_with_first_reason(spark):
    raw = spark.createDataFrame(
        [
            ("B1", "CT1", "2024-07", "12.5"),
            (None, "CT1", "2024-07", "1"),
            (LONG_KEY, "CT1", "2024-07", "1"),
            ("B2", LONG_KEY, "2024-07", "1"),
            ("B3", "CT1", "", "1"),
            ("B3", "CT1", None, "2"),
            ("B4", "CT1", "2024-07", "not a number"),
        ],
        "id string, contract_id string, period string, total string",
    )
    out = ingest.conform_table(raw, "bills")
    assert out.columns == ["id", "contract_id", "period", "cuttoff_date", "total", "status", "reject_reason"]
    got = {(r.id, r.period): r.reject_reason for r in out.collect()}
    assert got[("B1", "2024-07")] is None
    assert got[(None, "2024-07")] == "null_key"
    assert got[(LONG_KEY, "2024-07")] == "key_too_long"
    assert got[("B2", "2024-07")] == "key_too_long"
    assert got[("B3", "")] == "duplicate_key" and got[("B3", None)] == "duplicate_key"
    assert got[("B4", "2024-07")] == "bad_value"
    good, bad = ingest.split_conformed(out)
    assert good.count() + bad.count() == raw.count()
    assert good.first().total == 12.5 and good.first().status is None


def _feed_rows(spark, rows):
    return spark.createDataFrame(rows, METER_FEED)
