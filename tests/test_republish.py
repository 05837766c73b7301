"""Publishing the review after corrections: what changed is listed, and nothing changes twice."""

from decimal import Decimal as D
from ledgerlens.plans import republish


def test_figures_with_missing_sides_and_keys(spark):
    schema = "result string, month int, department string, category string, vendor string, txn_id string, measure string, value decimal(38,2)"
    row = lambda month, dept, measure, value: ("r", month, dept, None, None, None, measure, None if value is None else D(value))
    before = spark.createDataFrame([row(1, None, "a", 1), row(2, "x", "a", 5), row(3, "x", "a", None), row(4, "x", "a", None)], schema)
    after = spark.createDataFrame([row(1, None, "a", 2), row(2, "x", "a", 5), row(3, "x", "a", None), row(5, "x", "a", 7)], schema)
    got = {(r.month, r.old_value, r.new_value) for r in republish.changed_figures(before, after).collect()}
    assert got == {(1, 1, 2), (5, None, 7)}
