"""Fixed schemas of the stored tables and the raw reading feed.

Schemas are never inferred: every reader and every ingest job casts to these.
The first column of each stored table is its primary key; everything else is
nullable. Times carry no zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
D = T.DoubleType()
I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPANIES = _schema(
    ("company_id", S), ("name", S), ("tax_payer", S), ("sic_agpe", S), ("solar_starts_at", TS)
)
CONTRACTS = _schema(
    ("contract_id", S), ("company_id", S), ("start_date", TS), ("end_date", TS), ("market_type", S)
)
BILLS = _schema(
    ("id", S), ("contract_id", S), ("period", S), ("cuttoff_date", TS), ("total", D), ("status", S)
)
BILL_DETAILS = _schema(("id", S), ("bill_id", S), ("line_type", S), ("amount", D))
CONSUMPTIONS = _schema(
    ("id", S), ("contract_id", S), ("meter_id", S), ("date", TS), ("hour", I), ("kwh", D),
    ("deleted_at", S),
)
PAYMENTS = _schema(
    ("id", S), ("bill_id", S), ("paid_at", TS), ("method", S), ("token", S), ("status", S)
)

# The raw feed: every reading field arrives as text.
METER_FEED = _schema(
    ("reading_id", S), ("contract_id", S), ("meter_id", S), ("reading_date", S), ("hour", S),
    ("kwh", S), ("deleted_at", S), ("received_at", TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "companies": COMPANIES,
    "contracts": CONTRACTS,
    "bills": BILLS,
    "bill_details": BILL_DETAILS,
    "consumptions": CONSUMPTIONS,
    "payments": PAYMENTS,
}

STORED_TABLES = tuple(SCHEMAS)

PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str


# Parents come before children, so checking in this order lets a rejection cascade.
FOREIGN_KEYS = (
    ForeignKey("contracts", "company_id", "companies"),
    ForeignKey("bills", "contract_id", "contracts"),
    ForeignKey("consumptions", "contract_id", "contracts"),
    ForeignKey("bill_details", "bill_id", "bills"),
    ForeignKey("payments", "bill_id", "bills"),
)

# Key and reference columns, checked against the 255-character limit on ingest.
KEY_COLUMNS = {
    name: [PRIMARY_KEYS[name]] + [fk.column for fk in FOREIGN_KEYS if fk.child == name]
    for name in SCHEMAS
}

MAX_KEY_LENGTH = 255
