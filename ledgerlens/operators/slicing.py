"""Slices of the clean ledger and the panels an interactive review shows.

A slice is three optional lists -- departments, month numbers, statuses --
compiled to `isin` predicates over normal rows.  Defaults select every
non-NULL value except the status 'Flagged', and are expressed as
predicates, so no list of values is ever collected to the driver.  The
budget is narrowed by department only: one month's spend faces the whole
period's budget of the chosen departments.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import SUM_TYPE, money_sum0, pct_of
from ledgerlens.functions.text import UNKNOWN_VENDOR, currency_text, month_label
from ledgerlens.operators.spend import known_vendors
from ledgerlens.operators.variance import OVER, UNDER, normal_spend

FLAGGED = "Flagged"
SLICE_COLUMNS = ("txn_id", "txn_date", "department", "category", "vendor", "amount", "status", "month")


@dataclass(frozen=True)
class Slice:
    """Chosen departments, month numbers and statuses; None means the default."""

    departments: tuple | None = None
    months: tuple | None = None
    statuses: tuple | None = None

    def _member(self, col: str, values, default: Column) -> Column:
        if values is None:
            return default
        values = list(values)
        return F.col(col).isin(values) if values else F.lit(False)

    def predicate(self) -> Column:
        dept = self._member("department", self.departments, F.col("department").isNotNull())
        month = self._member("month", self.months, F.col("month").isNotNull())
        status = self._member(
            "status", self.statuses, F.col("status").isNotNull() & (F.col("status") != F.lit(FLAGGED))
        )
        # A NULL value is in no slice, even when a list is given.
        nonnull = F.col("department").isNotNull() & F.col("month").isNotNull() & F.col("status").isNotNull()
        return nonnull & dept & month & status

    def budget_predicate(self) -> Column:
        if self.departments is None:
            return F.col("department").isNotNull()
        values = list(self.departments)
        return F.col("department").isin(values) if values else F.lit(False)


DEFAULT_SLICE = Slice()


def in_slice(ledger: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    return normal_spend(ledger).filter(sl.predicate())


def slice_spend_lines(ledger: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    return in_slice(ledger, sl).select(*SLICE_COLUMNS)


def slice_totals(ledger: DataFrame) -> DataFrame:
    """The ledger summed up to what slices and their panels tell apart. amount is
    a group's sum; lines and amounts count its lines and those with an amount."""
    keys = ["department", "month", "status", "category", "vendor", "is_refund", "is_anomaly"]
    return ledger.groupBy(*keys).agg(
        F.sum("amount").cast(SUM_TYPE).alias("amount"), F.count(F.lit(1)).alias("lines"), F.count("amount").alias("amounts")
    )


def sliced_budget(ledger: DataFrame, budget: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Clean-budget lines of the chosen departments, every month and year.

    The default list is every department present in the clean ledger, so
    budget lines are kept by a semi join with the ledger's (aggregated)
    distinct departments.
    """
    chosen = budget.filter(sl.budget_predicate())
    if sl.departments is None:
        present = ledger.filter(F.col("department").isNotNull()).select("department").distinct()
        chosen = chosen.join(present, "department", "left_semi")
    return chosen


def sliced_kpis(ledger: DataFrame, budget: DataFrame, sl: Slice = DEFAULT_SLICE, lines: Column | None = None) -> DataFrame:
    """Slice spend, chosen departments' budget, variance, percent (0 unless
    the budget is positive), label, and the unsliced anomaly count and refund
    total -- all from one pass over the ledger.  lines: how many ledger lines
    a row stands for, one by default."""
    chosen = sl.predicate() & ~F.col("is_refund") & ~F.col("is_anomaly")
    anomalous = F.when(F.col("is_anomaly"), F.lit(1) if lines is None else lines)
    facts = ledger.agg(
        money_sum0(F.when(chosen, F.col("amount"))).alias("total_actual"),
        F.coalesce(F.sum(anomalous), F.lit(0)).cast("bigint").alias("anomaly_count"),
        money_sum0(F.when(F.col("is_refund"), F.col("amount"))).alias("refund_total"),
    )
    plan = sliced_budget(ledger, budget, sl).agg(money_sum0("budget_amount").alias("total_budget"))
    row = facts.crossJoin(plan)
    variance = (F.col("total_actual") - F.col("total_budget")).cast(SUM_TYPE)
    pct = F.when(F.col("total_budget") > 0, pct_of(variance, "total_budget")).otherwise(F.lit(0)).cast("decimal(38,1)")
    return row.select(
        "total_actual", "total_budget", variance.alias("variance"), pct.alias("variance_pct"),
        F.when(F.col("total_actual") > F.col("total_budget"), F.lit(OVER)).otherwise(F.lit(UNDER)).alias("budget_status"),
        "anomaly_count", "refund_total",
    )


def sliced_budget_vs_actual(ledger: DataFrame, budget: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    """Per department on both sides: slice spend against its whole budget."""
    actual = in_slice(ledger, sl).groupBy("department").agg(money_sum0("amount").alias("actual_spend"))
    plan = sliced_budget(ledger, budget, sl).groupBy("department").agg(money_sum0("budget_amount").alias("total_budget"))
    joined = actual.join(plan, "department", "inner")
    return joined.select(
        "department", "actual_spend", "total_budget",
        pct_of(F.col("actual_spend") - F.col("total_budget"), "total_budget", half_even=True).alias("variance_pct"),
        F.when(F.col("actual_spend") > F.col("total_budget"), F.lit(OVER)).otherwise(F.lit(UNDER)).alias("status"),
    )


def filter_domains(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL departments, months and statuses with labels,
    default selection and position.  Each dimension is reduced to its
    distinct values (a map-side combined aggregate) before the small
    per-dimension ranking window."""
    values = ledger.select(
        F.explode(
            F.array(
                F.struct(F.lit("department").alias("dimension"), F.col("department").alias("value"),
                         F.lit(None).cast("int").alias("num")),
                F.struct(F.lit("month").alias("dimension"), F.col("month").cast("string").alias("value"),
                         F.col("month").alias("num")),
                F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value"),
                         F.lit(None).cast("int").alias("num")),
            )
        ).alias("d")
    ).select("d.*").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy(F.col("num").asc_nulls_last(), F.col("value"))
    return values.select(
        "dimension", "value",
        F.when(F.col("dimension") == "month", month_label(F.col("num"))).otherwise(F.col("value")).alias("label"),
        (~((F.col("dimension") == "status") & (F.col("value") == F.lit(FLAGGED)))).alias("selected"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def sliced_monthly_trend(ledger: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    return in_slice(ledger, sl).groupBy("department", "month").agg(money_sum0("amount").alias("spend")).select(
        "department", "month", month_label("month").alias("month_label"), "spend"
    )


def sliced_category_spend(ledger: DataFrame, sl: Slice = DEFAULT_SLICE) -> DataFrame:
    return (
        in_slice(ledger, sl)
        .filter(F.col("category").isNotNull())
        .groupBy("department", "category")
        .agg(money_sum0("amount").alias("total_spend"))
        .filter(F.col("total_spend") > 0)
    )


def sliced_top_vendors(ledger: DataFrame, sl: Slice = DEFAULT_SLICE, k: int = 10, amounts: Column | None = None) -> DataFrame:
    """Top vendors of a slice with display headers; spend shown as currency
    text, counting non-NULL amounts.  Formatting happens after the limit.
    amounts: how many amounts a row stands for, by default its own."""
    groups = known_vendors(in_slice(ledger, sl)).groupBy("vendor", "department").agg(
        money_sum0("amount").alias("spend"), (F.count("amount") if amounts is None else F.sum(amounts)).alias("n")
    )
    top = groups.orderBy(F.col("spend").desc(), "vendor", "department").limit(k)
    return top.select(
        F.col("vendor").alias("Vendor"), F.col("department").alias("Department"),
        currency_text("spend").alias("Total Spend"), F.col("n").alias("# Transactions"),
    )


def anomaly_review_table(anomalies: DataFrame) -> DataFrame:
    """The anomaly list as display text: ISO dates and currency amounts."""
    return anomalies.select(
        F.col("txn_id").alias("Transaction ID"),
        F.date_format("txn_date", "yyyy-MM-dd").alias("Date"),
        F.col("department").alias("Department"),
        F.col("category").alias("Category"),
        F.col("vendor").alias("Vendor"),
        currency_text("amount").alias("Amount"),
        F.col("status").alias("Status"),
    )


# What each panel of a department's pack lists; the budget panel has the whole slice as its one item.
PACK_PANELS = {"trend": "month", "category": "category", "vendor": "vendor"}


def department_review_packs(ledger: DataFrame, budget: DataFrame, vendors: int = 10) -> DataFrame:
    """The spend panels of every department's own default slice: department, panel,
    item, amount, budget.

    One scan of the ledger fills all panels of all departments with grouping sets;
    the vendor panel keeps each department's largest.
    """
    lines = in_slice(ledger).select("department", F.col("month").cast("string").alias("month"), "category", "vendor", "amount")
    columns = list(PACK_PANELS.values())
    sets = [[F.col("department")], *[[F.col("department"), F.col(c)] for c in columns]]
    groups = lines.groupingSets(sets, "department", *columns).agg(
        money_sum0("amount").alias("amount"), *[(F.grouping(c) == 0).alias(f"by_{c}") for c in columns])
    panel = F.coalesce(*[F.when(F.col(f"by_{c}"), F.lit(p)) for p, c in PACK_PANELS.items()], F.lit("budget"))
    item = F.coalesce(*[F.when(F.col(f"by_{c}"), F.col(c)) for c in columns], F.when(panel == "budget", F.lit("total")))
    items = groups.select("department", panel.alias("panel"), item.alias("item"), "amount").filter(
        F.col("item").isNotNull() & ((F.col("panel") != "category") | (F.col("amount") > 0)) & ((F.col("panel") != "vendor") | (F.col("item") != UNKNOWN_VENDOR)))
    largest = Window.partitionBy("department", "panel").orderBy(F.col("amount").desc(), "item")
    items = items.withColumn("place", F.row_number().over(largest)).filter((F.col("panel") != "vendor") | (F.col("place") <= vendors))
    plan = budget.filter(F.col("department").isNotNull()).groupBy("department").agg(money_sum0("budget_amount").alias("budget"))
    return items.join(plan, "department", "left").filter((F.col("panel") != "budget") | F.col("budget").isNotNull()).select(
        "department", "panel", "item", "amount", F.when(F.col("panel") == "budget", F.col("budget")).alias("budget"))
