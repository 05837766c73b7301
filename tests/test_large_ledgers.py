"""Steps whose cost decides how large a ledger may grow."""

from decimal import Decimal

from ledgerlens.operators import cleaning


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_are_sorted_only_where_their_id_gathers(spark):
    """Sorting whole input splits to find the few repeated ids spills once they are large."""
    rows = [("a", 3, "x"), ("a", 2, "y"), ("a", None, "z"), ("b", None, "y"), ("b", None, "x"), (None, 1, "x"), (None, 1, "x")]
    kept = cleaning.dedupe_earliest_date(spark.createDataFrame(rows, "txn_id string, txn_date int, memo string"))
    plan = plan_of(kept)
    assert plan.count("Sort [") == 1 and "GroupLimit" not in plan
    assert {tuple(r) for r in kept.collect()} == {("a", 2, "y"), ("b", None, "x"), (None, 1, "x")} and kept.count() == 3


def test_median_counts_only_values_near_the_middle(spark, monkeypatch):
    """Of 1001 different amounts, only those beside the median are counted one by one."""
    rows = spark.range(1001).selectExpr("'d' AS department", "CAST(id + 0.25 AS decimal(24,6)) AS amount")
    counted = []
    count = cleaning.value_counts
    monkeypatch.setattr(cleaning, "value_counts", lambda *a, **k: counted.append(count(*a, **k)) or counted[-1])
    assert [tuple(r) for r in cleaning.exact_group_median(rows, "amount", "department").collect()] == [("d", Decimal("500.25"))]
    assert counted[-1].count() == 1
