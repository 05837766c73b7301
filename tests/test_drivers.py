"""What drives a change in spend, and suggested departments. Payments are made up for the tests."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal as D

from pyspark.sql import functions as F

from ledgerlens.operators import drivers
from tests.test_spend_over_time import ledger


def test_parts_of_a_change_against_a_loop(spark):
    dice = random.Random(4)
    paid = [(dice.choice(["Sales", "HR", None]), dice.choice(["Acme", "ACME ", "Dune", "Unknown Vendor", "Birch"]), dt.date(dice.choice([2019, 2021, 2022, 2023]), 5, 1),
             dice.choice(["10.01", "33.33", "-5", None, "0.05", "200"])) for _ in range(150)]
    normal = [(d, "dune" if v == "Dune" else v.strip().lower(), day.year, D(a)) for d, v, day, a in paid if d and a and D(a) >= 0]
    years = {y for *_, y, _ in normal}
    want = {}
    for dept in ("Sales", "HR"):
        for year in (y for y in years if y - 1 in years):
            sums = {v: [[a for d, w, y, a in normal if (d, w, y) == (dept, v, at)] for at in (year - 1, year)] for _, v, *_ in normal}
            new = sum(sum(now) for old, now in sums.values() if not old)
            lost = -sum(sum(old) for old, now in sums.values() if not now)
            both = [(old, now) for old, now in sums.values() if old and now]
            count = sum(((len(now) - len(old)) * sum(old) / len(old)).quantize(D("0.01"), ROUND_HALF_UP) for old, now in both)
            size = sum(sum(now) - sum(old) for old, now in both) - count
            want[dept, year] = (sum(sum(o) for o, _ in sums.values()), sum(sum(n) for _, n in sums.values()), new, lost, count, size)
    got = {(r.department, r.year): tuple(r)[3:] for r in drivers.spend_change_drivers(ledger(spark, paid)).collect()}
    assert got == want and len(want) == 4
    assert all(r[2] + r[3] + r[4] + r[5] == r[1] - r[0] for r in got.values())


def test_nothing_to_learn_from(spark):
    day = dt.date(2024, 1, 1)
    assert drivers.suggest_departments(ledger(spark, [(None, "Acme", day, "1"), ("", "Acme", day, "1")]), F.lit(False)).count() == 0
