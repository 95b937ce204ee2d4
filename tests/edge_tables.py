"""A small hand-made supply system with one instance of each awkward case.

All rows are made up for the tests. Expected results in the tests were worked
out by hand from the rules of each report.
"""

from datetime import datetime as dt

from gridledger.sources.schema import SCHEMAS
from gridledger.sources.tables import Tables

N = None

COMPANIES = [("CO1", "Acme", N, N, N), ("CO2", "", N, N, N), ("CO3", N, N, N, N)]

CONTRACTS = [
    ("CT1", "CO1", dt(2024, 1, 1), N, N),
    ("CT2", "CO2", dt(2024, 6, 1), dt(2024, 5, 1), N),
    ("CT3", "CO9", dt(2024, 1, 1), dt(2024, 1, 1), N),
    ("CT4", N, N, dt(2024, 1, 1), N),
]

BILLS = [
    ("B1", "CT1", "2024-06", dt(2024, 6, 30, 12), 100.0, "issued"),
    ("B2", "CT1", "2024-07", dt(2024, 7, 31, 12), 200.0, "issued"),
    ("B3", "CT2", "2024-07", dt(2024, 7, 31, 12), 300.0, "issued"),
    ("B4", "CT1", "2024-08", dt(2024, 8, 31, 12), 400.0, "issued"),
    ("B5", "CT1", "2024-09", dt(2024, 9, 30, 12), 0.0, "issued"),
    ("B6", "CT9", "2024-10", dt(2024, 10, 31, 12), 50.0, ""),
    ("B7", N, N, dt(2024, 7, 31, 12), 80.0, "issued"),
    ("B8", "CT2", "2024-08", dt(2024, 8, 31, 12), N, N),
]

PAYMENTS = [
    ("P1", "B1", dt(2024, 6, 29, 12), N, N, "paid"),
    ("P2", "B1", dt(2024, 7, 5, 12), N, N, "PAID"),
    ("P3", "B2", dt(2024, 8, 31, 0), N, N, "paid"),
    ("P4", "B3", dt(2024, 8, 30, 23), N, N, "paid"),
    ("P5", "B2", dt(2024, 8, 7, 12), N, N, "completed"),
    ("P6", "B3", dt(2024, 8, 30, 23), N, N, "completed"),
    ("P7", "B4", dt(2024, 9, 1, 12), N, N, "completed"),
    ("P8", "B4", dt(2024, 10, 15, 12), N, N, "completed"),
    ("P9", "B7", dt(2024, 8, 1, 12), N, N, "paid"),
    ("P10", "B6", N, N, N, "paid"),
]

BILL_DETAILS = [
    ("D1", "B1", "contribution", N),
    ("D2", "B2", "contribution", N),
    ("D3", "B2", "contribution", N),
    ("D4", "B4", "energy", N),
    ("D5", "B5", "Contribution", N),
    ("D6", "B3", "contribution", N),
    ("D7", "B7", "contribution", N),
]

CONSUMPTIONS = [
    ("M1", "CT1", "MT1", dt(2024, 7, 1), 0, 10.0, ""),
    ("M2", "CT1", "MT1", dt(2024, 7, 2), 0, 15.0, ""),
    ("M3", "CT1", "MT1", dt(2024, 7, 3), 0, 7.5, ""),
    ("M4", "CT1", "MT1", dt(2024, 7, 4), 0, 0.0, ""),
    ("M5", "CT1", "MT1", dt(2024, 7, 5), 0, 0.0, ""),
    ("M6", "CT1", "MT1", dt(2024, 7, 6), 0, 10.0, ""),
    ("M7", "CT1", "MT1", dt(2024, 7, 8), 0, 11.0, ""),
    ("M8", "CT1", "MT1", dt(2024, 7, 9), 0, 1.0, ""),
    ("M9", "CT1", "MT1", dt(2024, 7, 9), 1, 25.5, ""),
    ("M10", "CT2", N, dt(2024, 7, 1), 0, -5.0, N),
    ("M11", "CT2", N, dt(2024, 7, 1), 0, 15001.0, N),
    ("M12", "CT2", "MT2", dt(2024, 7, 1), N, 15000.0, N),
    ("M13", "CT2", "MT2", dt(2024, 7, 2), 0, 99.0, "2024-07-03"),
    ("M14", "CT2", "MT2", dt(2024, 8, 1), 0, 20.0, ""),
]


def edge_tables(spark) -> Tables:
    rows = {
        "companies": COMPANIES,
        "contracts": CONTRACTS,
        "bills": BILLS,
        "bill_details": BILL_DETAILS,
        "consumptions": CONSUMPTIONS,
        "payments": PAYMENTS,
    }
    return Tables(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})


def empty_tables(spark) -> Tables:
    return Tables(**{n: spark.createDataFrame([], SCHEMAS[n]) for n in SCHEMAS})
