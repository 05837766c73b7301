"""A ledger made up for the test, small enough to clean by hand, goes in as CSV
and through the whole review; every expected value was worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerlens.operators import quality

LINES = [
    ("T1", "2024-03-05", "Engineering", "Cloud", "Acme", "100.00", "Approved"),
    ("T1", "03/04/2024", "Engineering", "Cloud", "Acme", "200.00", "Approved"),
    ("T1", "unknown", "Engineering", "Cloud", "Acme", "900.00", "Approved"),
    ("T2", "05-03-2024", "Engineering", "Cloud", None, "400.00", "Approved"),
    ("T3", "2024/3/6", "Engineering", "Cloud", "Acme", "tbd", "Approved"),
    ("T4", "2024-03-07", "Eng", "Cloud", "Acme", "10.02", "Approved"),
    ("T5", "2024-03-08", "Eng", "Cloud", "Acme", "10.03", "Pending"),
    ("T6", "2024-03-09", "Eng", "Cloud", "Acme", "1,000", "Approved"),
    ("T7", "2024-04-01", " OPS ", "Rent", "Birch", "400000", "Approved"),
    ("T8", "2024-04-02", "Ops", "Rent", "Birch", "400000.004", "Approved"),
    ("T9", "2024-04-03", "Ops", "Rent", "Birch", "-500000", "Flagged"),
    ("T10", "2024-04-04", "Human Resources", "Training", "Cedar", "-50.00", "Approved"),
    ("T11", "13/05/2024", "r&d", "Lab", "Cedar", "70.00", "Approved"),
    ("T12", "2024-10-01", None, "Misc", "Cedar", None, "Approved"),
    ("T13", "2025-03-01", "Sales", "Travel", "Dune", "25.00", "Flagged"),
    (None, None, None, None, None, None, None),
    ("  ", "2024-03-01", "Sales", "Travel", "Dune", "5.00", "Approved"),
]
BUDGET = [("Engineering", 3, "500"), ("Engineering", 4, "300"), ("Operations", 4, "400000"), ("Sales", 3, "0"), ("Finance", 3, "100")]
# id: date, department, vendor, amount, anomaly, refund
CLEAN = {
    "T1": (dt.date(2024, 3, 4), "Engineering", "Acme", D("200.00"), False, False),
    "T2": (dt.date(2024, 3, 5), "Engineering", "Unknown Vendor", D("400.00"), False, False),
    "T3": (dt.date(2024, 3, 6), "Engineering", "Acme", D("300.00"), False, False),
    "T4": (dt.date(2024, 3, 7), "Engineering", "Acme", D("10.02"), False, False),
    "T5": (dt.date(2024, 3, 8), "Engineering", "Acme", D("10.03"), False, False),
    "T6": (dt.date(2024, 3, 9), "Engineering", "Acme", D("10.02"), False, False),
    "T7": (dt.date(2024, 4, 1), "Operations", "Birch", D("400000.00"), False, False),
    "T8": (dt.date(2024, 4, 2), "Operations", "Birch", D("400000.00"), True, False),
    "T9": (dt.date(2024, 4, 3), "Operations", "Birch", D("-500000.00"), True, True),
    "T10": (dt.date(2024, 4, 4), "HR", "Cedar", D("-50.00"), False, True),
    "T11": (None, "R&D", "Cedar", D("70.00"), False, False),
    "T12": (dt.date(2024, 10, 1), None, "Cedar", None, False, False),
    "T13": (dt.date(2025, 3, 1), "Sales", "Dune", D("25.00"), False, False),
}
REPORT = {
    "Engineering": (D("930.07"), D("800.00"), D("130.07"), D("16.3"), "OVER BUDGET"),
    "Sales": (D("25.00"), D("0.00"), D("25.00"), None, "OVER BUDGET"),
    "Operations": (D("400000.00"), D("400000.00"), D("0.00"), D("0.0"), "Under Budget"),
    "R&D": (D("70.00"), None, None, None, "Under Budget"),
    None: (None, None, None, None, "Under Budget"),
}


def test_landing_days_are_utc_in_every_session(spark):
    lines = spark.createDataFrame([("A", "2024-01-01", "5", 1711929599), ("B", "2024-01-01", "7", 1711929600)], "txn_id string, txn_date string, amount string, at long")
    lines = lines.selectExpr("txn_id", "txn_date", "amount", "timestamp_seconds(at) AS received_at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = {(r.landed_year, r.landed_month): (r.landed, r.max_lag_days) for r in quality.late_posting_summary(lines).collect()}
            assert got == {(2024, 3): (1, 90), (2024, 4): (1, 91)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
