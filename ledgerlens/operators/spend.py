"""Where the money goes: rankings, anomalies, refunds, trends and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import SUM_TYPE, money_sum, money_sum0, pct_of
from ledgerlens.functions.text import UNKNOWN_VENDOR, month_label
from ledgerlens.operators.variance import normal_spend

ANOMALY_COLUMNS = ("txn_id", "txn_date", "department", "category", "vendor", "amount", "status")


def _ranked_top(groups: DataFrame, k: int, keys: list[str]) -> DataFrame:
    """The k groups with the largest total_spend (NULL totals last), with a
    1..k rank.  orderBy+limit plans as a per-partition top-k followed by a
    merge of k rows per partition; the rank window then sees only k rows."""
    order = [F.col("total_spend").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in keys]]
    top = groups.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_categories(ledger: DataFrame, k: int = 15) -> DataFrame:
    """The k (department, category) pairs with the largest normal spend."""
    keys = ["department", "category"]
    groups = normal_spend(ledger).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        money_sum("amount").alias("total_spend"),
        F.round(F.avg("amount"), 2).cast(SUM_TYPE).alias("avg_per_txn"),
    )
    return _ranked_top(groups, k, keys).select("rank", *keys, "txn_count", "total_spend", "avg_per_txn")


def known_vendors(ledger: DataFrame, fill: str = UNKNOWN_VENDOR) -> DataFrame:
    """Drop the placeholder vendor (and NULL vendors)."""
    return ledger.filter(F.col("vendor") != F.lit(fill))


def top_vendors(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k (vendor, department) pairs with the largest normal spend."""
    keys = ["vendor", "department"]
    groups = known_vendors(normal_spend(ledger)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("total_spend")
    )
    return _ranked_top(groups, k, keys).select("rank", *keys, "txn_count", "total_spend")


def list_anomalies(ledger: DataFrame) -> DataFrame:
    """Every anomaly, refunds included, in no particular order."""
    return ledger.filter(F.col("is_anomaly")).select(*ANOMALY_COLUMNS)


def refunds_by_department(ledger: DataFrame) -> DataFrame:
    """Refund count and (negative) total per department, anomalies included."""
    return (
        ledger.filter(F.col("is_refund"))
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("refund_count"), money_sum("amount").alias("total_refunded"))
        .orderBy(F.col("total_refunded").asc_nulls_last())
    )


def monthly_totals(ledger: DataFrame, by_year: bool = False) -> DataFrame:
    """Row count and normal spend per month number (years merged), or per
    (year, month) with a month label."""
    keys = (["year"] if by_year else []) + ["month"]
    out = normal_spend(ledger).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("total_spend")
    )
    if by_year:
        out = out.select("year", "month", month_label("month").alias("month_label"), "txn_count", "total_spend")
    return out.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def month_over_month_change(ledger: DataFrame) -> DataFrame:
    """Each department-month's spend beside the previous calendar month's.

    lag() over the department's months gives the previous *row*; comparing
    its month index with this one tells whether it is the previous calendar
    month (else 0 spend) or absent (first month: NULL).  The window holds a
    department's months, not its rows.
    """
    monthly = (
        normal_spend(ledger)
        .filter(F.col("txn_date").isNotNull() & F.col("department").isNotNull())
        .groupBy("department", "year", "month")
        .agg(money_sum0("amount").alias("spend"))
        .withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    )
    w = Window.partitionBy("department").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_spend = F.lag("spend").over(w)
    out = monthly.select(
        "department", "year", "month", "spend",
        F.when(prev_idx.isNull(), F.lit(None))
        .when(prev_idx == F.col("idx") - 1, prev_spend)
        .otherwise(F.lit(0))
        .cast(SUM_TYPE)
        .alias("previous_spend"),
    )
    change = (F.col("spend") - F.col("previous_spend")).cast(SUM_TYPE)
    return out.select(
        "department", "year", "month", "spend", "previous_spend",
        change.alias("change"), pct_of(change, "previous_spend").alias("change_pct"),
    )


def anomalies_vs_baseline(ledger: DataFrame) -> DataFrame:
    """Each anomaly beside the mean amount of all non-anomalous rows
    (refunds included) and its ratio to that mean."""
    baseline = ledger.filter(~F.col("is_anomaly")).agg(F.avg("amount").cast("double").alias("baseline"))
    anomalies = ledger.filter(F.col("is_anomaly")).select("txn_id", "amount")
    return anomalies.crossJoin(baseline).select(
        "txn_id", "amount", "baseline",
        F.try_divide(F.col("amount").cast("double"), F.nullif(F.col("baseline"), F.lit(0.0))).alias("ratio"),
    )


def spend_by_status(ledger: DataFrame) -> DataFrame:
    """Normal spend per (department, status) and its share of the department.

    The department total is a sum over that department's status groups,
    a window over a handful of aggregated rows."""
    groups = normal_spend(ledger).groupBy("department", "status").agg(
        F.count(F.lit(1)).alias("txn_count"), money_sum("amount").alias("total_spend")
    )
    dept_total = F.sum("total_spend").over(Window.partitionBy("department"))
    return groups.select(
        "department", "status", "txn_count", "total_spend",
        pct_of("total_spend", dept_total).alias("share_pct"),
    )


def department_category_cube(ledger: DataFrame) -> DataFrame:
    """Normal spend for every subset of (department, category, year).

    level_mask is Spark's grouping_id: bit 4 department, 2 category, 1 year
    set when that column is rolled up.  Rows are summed up first, so only the
    groups are expanded into subsets.
    """
    keys = ["department", "category", "year"]
    groups = normal_spend(ledger).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), money_sum("amount").alias("spend"))
    return groups.cube(*keys).agg(
        F.grouping_id().cast("int").alias("level_mask"),
        F.sum("n").alias("txn_count"),
        money_sum("spend").alias("total_spend"),
    ).select("department", "category", "year", "level_mask", "txn_count", "total_spend")


def spend_hierarchy(category_spend: DataFrame) -> DataFrame:
    """Category leaves with department subtotals (no grand total), for a treemap."""
    leaves = category_spend.select(F.lit("category").alias("level"), "department", "category", "total_spend")
    depts = category_spend.groupBy("department").agg(F.sum("total_spend").cast(SUM_TYPE).alias("total_spend"))
    return leaves.unionByName(
        depts.select(F.lit("department").alias("level"), "department", F.lit(None).cast("string").alias("category"),
                     "total_spend")
    )
