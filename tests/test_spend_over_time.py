"""Reports that follow spend from day to day, against plain loops over payments made up for the tests."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from ledgerlens.operators import forecast, slicing, variance, versions
from ledgerlens.operators.duplicates import split_payment_windows

LEDGER = "txn_id string, txn_date date, department string, category string, vendor string, amount decimal(18,2), status string, month int, year int, is_anomaly boolean, is_refund boolean"
BUDGET = "budget_id string, department string, month int, year int, budget_amount decimal(18,2)"


def ledger(spark, payments):
    """payments: department, vendor, date, amount."""
    rows = [
        (f"T{i}", day, dept, "Misc", vendor, None if amount is None else D(amount), "Approved", day and day.month, day and day.year, False, amount is not None and D(amount) < 0)
        for i, (dept, vendor, day, amount) in enumerate(payments)
    ]
    return spark.createDataFrame(rows, LEDGER).repartition(3)


def payments(seed, n=400):
    """Few vendors and days, so that many payments share one; round sums, so that limits are met exactly."""
    dice = random.Random(seed)
    days = [dt.date(2024, 2, 25) + dt.timedelta(days=k) for k in range(40)]
    return [
        (dice.choice(["Sales", "HR", None]), dice.choice(["Acme", "acme", "Dune", "Unknown Vendor"]), dice.choice([*days, None]), dice.choice(["50000", "100000", "399999.99", "0", "-5", None]))
        for _ in range(n // 4)
    ]


@pytest.mark.parametrize("seed", range(3))
def test_split_payments(spark, seed):
    paid = [p for p in payments(seed) if p[1] != "Unknown Vendor" and p[2] and p[3] and D(p[3]) > 0]
    want = set()
    for dept, vendor, last, _ in paid:
        week = [(d, D(a)) for x, v, d, a in paid if (x, v) == (dept, vendor) and dt.timedelta(0) <= last - d < dt.timedelta(days=7)]
        if len(week) > 1 and sum(a for _, a in week) > 400000:
            want.add((vendor, dept, last, min(d for d, _ in week), len(week), sum(a for _, a in week)))
    got = [tuple(r) for r in split_payment_windows(ledger(spark, payments(seed))).collect()]
    assert want and len(got) == len(want) and {(v, d, last, first, n, s) for v, d, last, first, n, s in got} == want


def test_split_payments_of_exactly_the_limit(spark):
    day = dt.date(2024, 1, 30)
    same_day = [("Sales", "Acme", day, "200000"), ("Sales", "Acme", day, "200000")]
    assert split_payment_windows(ledger(spark, same_day)).count() == 0
    after = [*same_day, ("Sales", "Acme", day + dt.timedelta(days=6), "0.01"), ("Sales", "Acme", day + dt.timedelta(days=7), "300000")]
    assert {r.last_date.day: r.payments for r in split_payment_windows(ledger(spark, after)).collect()} == {5: 3}


@pytest.mark.parametrize("seed", range(3))
def test_budget_breaches(spark, seed):
    paid, dice = payments(seed), random.Random(seed)
    plan = [(f"B{i}", dept, month, 2024, amount) for i, (dept, month) in enumerate([(d, m) for d in ("Sales", "HR", "Legal", None) for m in (2, 3, 4, 13, None)]) for amount in dice.sample([D(100000), D(1500000), None], 2)]
    groups = {}
    for _, dept, month, _, amount in plan:
        if dept and month in range(1, 13) and amount is not None:
            groups[dept, month] = groups.get((dept, month), 0) + amount
    want = {}
    for (dept, month), budget in groups.items():
        own = sorted((day, D(a)) for d, _, day, a in paid if d == dept and day and day.month == month and a is not None and D(a) >= 0)
        total = sum((a for _, a in own), D(0))
        upto = {day: sum(a for d, a in own if d <= day) for day, _ in own}
        breach = min((d for d, s in upto.items() if s > budget), default=None)
        want[dept, month] = (budget, breach, upto[breach] if breach else total, total)
    got = variance.budget_breach_dates(ledger(spark, paid), spark.createDataFrame(plan, BUDGET)).collect()
    assert {(r.department, r.month): tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_spend_equal_to_the_budget_is_no_breach(spark):
    plan = spark.createDataFrame([("B", "Sales", 1, 2024, D(100))], BUDGET)
    day = dt.date(2024, 1, 9)
    paid = [("Sales", "A", day, "60"), ("Sales", "A", day, "40")]
    assert tuple(variance.budget_breach_dates(ledger(spark, paid), plan).first())[4:] == (None, D(100), D(100))
    assert tuple(variance.budget_breach_dates(ledger(spark, [*paid, ("Sales", "A", day, "0.01")]), plan).first())[4:] == (day, D("100.01"), D("100.01"))


def test_forecast_looks_at_earlier_years_only(spark):
    months = [(d, "A", dt.date(y, m, 3), str(100 * m)) for d in ("Sales", "HR") for y in (2022, 2023, 2024) for m in range(1, 13)]
    early = lambda rows: {tuple(r) for r in forecast.forecast_spend(ledger(spark, rows), (2024, 2025), (2022, 2023)).collect() if r.year == 2024}
    assert early(months) == early([p if p[2].year < 2024 else (*p[:3], "9999999") for p in months]) and len(early(months)) == 24
    assert forecast.forecast_spend(ledger(spark, months[1:12]), (2024,), (2022, 2023)).count() == 0


def test_packs_rank_vendors_within_each_department(spark):
    day = dt.date(2024, 3, 1)
    paid = [(d, f"V{k:02}", day, str(k + 100 * (d == "Sales"))) for d in ("Sales", "HR", "Legal") for k in range(12)] + [("HR", "Unknown Vendor", day, "9999")]
    plan = spark.createDataFrame([("B", "HR", 1, 2023, D(7)), ("C", "HR", None, 2024, None), ("D", "Sales", 1, 2024, None)], BUDGET)
    packs = slicing.department_review_packs(ledger(spark, paid), plan)
    scans = packs._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD")
    assert scans == 2  # the ledger once, the budget once
    rows = packs.collect()
    assert {r.department: (r.amount, r.budget) for r in rows if r.panel == "budget"} == {"HR": (D(10065), D(7)), "Sales": (D(1266), D(0))}
    for dept in ("Sales", "HR", "Legal"):
        assert {r.item for r in rows if r.panel == "vendor" and r.department == dept} == {f"V{k:02}" for k in range(2, 12)}


def test_versions_of_a_transaction(spark):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    line = lambda txn, date, dept, amount, hour: (txn, date, dept, "Cloud", None, amount, "Approved", at(hour))
    rows = [
        line("A", "2024-01-05", "Eng", "10", 1), line("A", "01/05/2024", "engineering ", " 10.00", 2),  # the same, written otherwise
        line("A", "2024-01-05", "Eng", "12", 3), line("A", "2024-01-05", "Eng", "10", 4),  # a change and the old value again
        line("B", "2024-01-05", None, "7", 1), line("B", "2024-01-05", "Eng", "9", 1), line("B", "2024-01-05", "Eng", "9", 1),  # landed together
        line("a", "tbd", None, None, 5), line("  ", "2024-01-05", "Eng", "1", 1), line(None, "2024-01-05", "Eng", "1", 1),
    ]
    raw = spark.createDataFrame(rows, "txn_id string, txn_date string, department string, category string, vendor string, amount string, status string, received_at timestamp")
    history = versions.version_history(raw)
    got = {(r.txn_id, r.version): (r.amount, r.valid_from.hour, r.valid_to and r.valid_to.hour) for r in history.collect()}
    assert got == {("A", 1): (10, 1, 3), ("A", 2): (12, 3, 4), ("A", 3): (10, 4, None), ("B", 1): (9, 1, None), ("a", 1): (None, 5, None)}
    assert {(r.txn_id, r.amount) for r in versions.as_of(history, at(3)).collect()} == {("A", 12), ("B", 9)}
