"""Budget-versus-actual operators.

Spend and budget are always aggregated *separately* to the report grain and
only then joined: joining raw rows would multiply both sums.  Both join
inputs are therefore one row per key, so the join shuffles a few rows per
department however large the ledger is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import SUM_TYPE, money_sum, money_sum0, pct_of
from ledgerlens.functions.text import month_label, signed_pct_label

OVER = "OVER BUDGET"
UNDER = "Under Budget"

NORMAL_LINE_COLUMNS = ("txn_id", "txn_date", "department", "category", "vendor", "amount", "status", "month", "quarter", "year")


def normal_spend(ledger: DataFrame) -> DataFrame:
    """Rows that count as spend: neither refund nor anomaly; status is ignored."""
    return ledger.filter(~F.col("is_refund") & ~F.col("is_anomaly"))


def status_label(actual, budget):
    return F.when(F.col(actual) > F.col(budget), F.lit(OVER)).otherwise(F.lit(UNDER))


def spend_totals(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """Normal spend and row count per key; NULL keys are groups."""
    return normal_spend(ledger).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("spend")
    )


def budget_totals(budget: DataFrame, keys: list[str]) -> DataFrame:
    """Plan lines and budget per key; NULL keys are groups, every line counts."""
    return budget.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), money_sum("budget_amount").alias("budget"))


def department_spend_totals(ledger: DataFrame) -> DataFrame:
    """Per (department, year, month), grain 'month', plus per department,
    grain 'department'; department rows are summed from the month rows."""
    months = spend_totals(ledger, ["department", "year", "month"])
    depts = months.groupBy("department").agg(
        F.sum("txn_count").cast("bigint").alias("txn_count"), F.sum("spend").cast(SUM_TYPE).alias("spend")
    )
    cols = ["grain", "department", "year", "month", "txn_count", "spend"]
    return months.withColumn("grain", F.lit("month")).select(*cols).unionByName(
        depts.select(
            F.lit("department").alias("grain"), "department",
            F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "txn_count", "spend",
        )
    )


def budget_totals_report(budget: DataFrame) -> DataFrame:
    """Per (department, year, month), grain 'month', plus per department."""
    months = budget_totals(budget, ["department", "year", "month"])
    depts = months.groupBy("department").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("budget").cast(SUM_TYPE).alias("budget")
    )
    cols = ["grain", "department", "year", "month", "lines", "budget"]
    return months.withColumn("grain", F.lit("month")).select(*cols).unionByName(
        depts.select(
            F.lit("department").alias("grain"), "department",
            F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "lines", "budget",
        )
    )


def budget_vs_actual(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Per department with normal rows: spend, whole budget, variance,
    percent (1 place, NULL for a 0 or missing budget) and over/under label."""
    actual = normal_spend(ledger).groupBy("department").agg(money_sum("amount").alias("actual_spend"))
    planned = budget.groupBy("department").agg(money_sum("budget_amount").alias("total_budget"))
    joined = actual.join(planned, actual.department == planned.department, "left").select(
        actual.department, "actual_spend", "total_budget"
    )
    variance = (F.col("actual_spend") - F.col("total_budget")).cast(SUM_TYPE)
    return joined.select(
        "department",
        "actual_spend",
        "total_budget",
        variance.alias("variance"),
        pct_of(variance, "total_budget").alias("variance_pct"),
        status_label("actual_spend", "total_budget").alias("budget_status"),
    )


def over_budget_departments(report: DataFrame) -> DataFrame:
    return report.filter(F.col("budget_status") == OVER)


def monthly_budget_vs_actual(ledger: DataFrame, budget: DataFrame, by_year: bool = False) -> DataFrame:
    """Per (month, department) -- or (year, month, department) -- spend against
    the matching budget lines; months merge across years unless by_year."""
    keys = (["year"] if by_year else []) + ["month", "department"]
    actual = normal_spend(ledger).groupBy(*keys).agg(money_sum("amount").alias("actual_spend"))
    planned = budget.groupBy(*keys).agg(money_sum("budget_amount").alias("budget_amount"))
    cond = [actual[k] == planned[k] for k in keys]
    joined = actual.join(planned, cond, "left").select(*[actual[k] for k in keys], "actual_spend", "budget_amount")
    return joined.withColumn("variance", (F.col("actual_spend") - F.col("budget_amount")).cast(SUM_TYPE))


def quarterly_budget_vs_actual(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Per (year, quarter, department): spend against the quarter's budget lines."""
    keys = ["year", "quarter", "department"]
    actual = normal_spend(ledger).groupBy(*keys).agg(money_sum("amount").alias("actual_spend"))
    planned = (
        budget.filter(F.col("month").between(1, 12))
        .withColumn("quarter", ((F.col("month") - 1) / 3 + 1).cast("int"))
        .groupBy(*keys)
        .agg(money_sum("budget_amount").alias("budget"))
    )
    cond = [actual[k] == planned[k] for k in keys]
    joined = actual.join(planned, cond, "left").select(*[actual[k] for k in keys], "actual_spend", "budget")
    return joined.select(
        *keys, "actual_spend", "budget",
        (F.col("actual_spend") - F.col("budget")).cast(SUM_TYPE).alias("variance"),
        status_label("actual_spend", "budget").alias("budget_status"),
    )


def overall_summary(ledger: DataFrame, budget: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """One row: total normal spend, whole budget, variance, percent, anomaly
    count, and departments reported / over budget in budget_vs_actual."""
    report = budget_vs_actual(ledger, budget) if report is None else report
    spend = ledger.agg(
        money_sum0(F.when(~F.col("is_refund") & ~F.col("is_anomaly"), F.col("amount"))).alias("total_spend"),
        F.count_if(F.col("is_anomaly")).cast("bigint").alias("anomaly_count"),
    )
    plan = budget.agg(money_sum0("budget_amount").alias("total_budget"))
    reps = report.agg(
        F.count_if(F.col("budget_status") == OVER).cast("bigint").alias("departments_over_budget"),
        F.count(F.lit(1)).cast("bigint").alias("departments_reported"),
    )
    row = spend.crossJoin(plan).crossJoin(reps)
    variance = (F.col("total_spend") - F.col("total_budget")).cast(SUM_TYPE)
    return row.select(
        "total_spend", "total_budget", variance.alias("variance"),
        pct_of(variance, "total_budget").alias("variance_pct"),
        "anomaly_count", "departments_over_budget", "departments_reported",
    )


def variance_ranking(report: DataFrame) -> DataFrame:
    """Positions by variance (largest first) and by percent (smallest first),
    NULLs last, with an above-budget mark and a signed percent label.

    The report has one row per department, so the unpartitioned ranking
    windows see a handful of rows.
    """
    by_var = Window.orderBy(F.col("variance").desc_nulls_last(), F.col("department").asc_nulls_last())
    by_pct = Window.orderBy(F.col("variance_pct").asc_nulls_last(), F.col("department").asc_nulls_last())
    return report.select(
        "department", "variance", "variance_pct",
        F.row_number().over(by_var).cast("int").alias("variance_position"),
        F.row_number().over(by_pct).cast("int").alias("pct_position"),
        F.coalesce(F.col("variance_pct") > 0, F.lit(False)).alias("is_above"),
        signed_pct_label("variance_pct").alias("pct_label"),
    )


DEFAULT_SERIES_DEPARTMENTS = ("Engineering", "Marketing", "Sales", "Finance", "Operations", "HR")


def department_monthly_series(monthly: DataFrame, departments=DEFAULT_SERIES_DEPARTMENTS) -> DataFrame:
    """monthly_budget_vs_actual rows of the listed departments, with month labels."""
    departments = list(departments)
    keep = F.col("department").isin(departments) if departments else F.lit(False)
    return monthly.filter(keep).select(
        "month", month_label("month").alias("month_label"), "department", "actual_spend", "budget_amount", "variance"
    )


def cumulative_budget_burn(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Year-to-date spend against year-to-date budget per department-month.

    Both sides are aggregated to (department, year, month) first; running
    sums are windows over one department-year (at most twelve rows).
    """
    keys = ["department", "year", "month"]
    plan = (
        budget.filter(F.col("month").between(1, 12) & F.col("department").isNotNull() & F.col("year").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("budget_amount").alias("b"), F.lit(True).alias("planned"))
    )
    spent = (
        normal_spend(ledger)
        .filter(F.col("month").isNotNull() & F.col("department").isNotNull() & F.col("year").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("amount").alias("s"))
    )
    merged = plan.join(spent, keys, "full").select(
        *keys,
        F.coalesce("b", F.lit(0)).alias("b"),
        F.coalesce("s", F.lit(0)).alias("s"),
        F.col("planned").isNotNull().alias("planned"),
    )
    ytd = Window.partitionBy("department", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = merged.select(
        *keys,
        "planned",
        F.sum("s").over(ytd).cast(SUM_TYPE).alias("ytd_spend"),
        F.sum("b").over(ytd).cast(SUM_TYPE).alias("ytd_budget"),
    ).filter(F.col("planned"))
    return out.select(*keys, "ytd_spend", "ytd_budget", pct_of("ytd_spend", "ytd_budget").alias("burn_pct"))


def budget_coverage_gaps(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Department-months with spend but no budget line, or lines but no spend."""
    keys = ["department", "year", "month"]
    nonnull = F.col("department").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull()
    spent = normal_spend(ledger).filter(nonnull).groupBy(*keys).agg(money_sum("amount").alias("spend"),
                                                                     F.lit(True).alias("has_spend"))
    plan = budget.filter(nonnull).groupBy(*keys).agg(money_sum("budget_amount").alias("budget"),
                                                     F.lit(True).alias("has_budget"))
    both = spent.join(plan, keys, "full")
    return both.filter(F.col("has_spend").isNull() | F.col("has_budget").isNull()).select(
        *keys,
        F.when(F.col("has_budget").isNull(), F.lit("spend_without_budget"))
        .otherwise(F.lit("budget_without_spend")).alias("gap"),
        "spend",
        "budget",
    )


def monthly_budgets(budget: DataFrame) -> DataFrame:
    """The budget of each department, year and month 1 to 12 that has one."""
    planned = budget.filter(F.col("department").isNotNull() & F.col("year").isNotNull() & F.col("month").between(1, 12))
    planned = planned.groupBy("department", "year", "month").agg(money_sum("budget_amount").alias("budget"))
    return planned.filter(F.col("budget").isNotNull())


def budget_breach_dates(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """The day on which each department's normal spend passed its budget for the month.

    Spend is summed per day before it is added up over the month, so the order of
    payments within a day doesn't matter and no window holds more than a month's days.
    Months without a budget give no row; breach_date is NULL where the budget held.
    """
    keys, planned = ["department", "year", "month"], monthly_budgets(budget)
    daily = normal_spend(ledger).filter(F.col("amount").isNotNull() & F.col("txn_date").isNotNull())
    daily = daily.groupBy(*keys, "txn_date").agg(money_sum("amount").alias("spend"))
    upto = Window.partitionBy(*keys).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("so_far", F.sum("spend").over(upto).cast(SUM_TYPE)).join(planned, keys)
    breached = F.when(F.col("so_far") > F.col("budget"), F.struct("txn_date", "so_far"))
    months = running.groupBy(*keys).agg(F.min(breached).alias("breach"), money_sum("spend").alias("month_spend"))
    month_spend = F.coalesce("month_spend", F.lit(0)).cast(SUM_TYPE)
    return planned.join(months, keys, "left").select(
        *keys, "budget", F.col("breach.txn_date").alias("breach_date"),
        F.coalesce("breach.so_far", month_spend).cast(SUM_TYPE).alias("spend_to_breach"), month_spend.alias("month_spend"))


def department_variance_history(ledger: DataFrame, budget: DataFrame) -> DataFrame:
    """Per department and year: normal spend against budget, and how spend and variance
    moved against the calendar year before. Budget lines count whatever their month."""
    keys = ["department", "year"]
    actual = spend_totals(ledger, keys).select(*keys, F.col("spend").alias("actual_spend"))
    planned = budget_totals(budget, keys).select(*keys, F.col("budget").alias("total_budget"))
    joined = actual.join(planned, [actual[k] == planned[k] for k in keys], "left").select(*[actual[k] for k in keys], "actual_spend", "total_budget")
    variance = (F.col("actual_spend") - F.col("total_budget")).cast(SUM_TYPE)
    rows = joined.withColumn("variance", variance)
    # The range holds only the year before; a row without a year has none.
    last_year = Window.partitionBy("department").orderBy("year").rangeBetween(-1, -1)

    def change(c: str):
        return F.when(F.col("year").isNotNull(), F.col(c) - F.first(c).over(last_year)).cast(SUM_TYPE)

    return rows.select(
        *keys, "actual_spend", "total_budget", "variance", pct_of("variance", "total_budget").alias("variance_pct"),
        status_label("actual_spend", "total_budget").alias("budget_status"),
        change("actual_spend").alias("spend_change"), change("variance").alias("variance_change"))
