"""Suspicious groups of payments: the same one made twice, or one split into several.

Possible double payments have the same vendor, the same amount and dates close together.

Pairs are found with an equi-join on (vendor, amount, date bucket) rather
than a join on (vendor, amount) alone: buckets are as wide as the allowed
gap plus one, so two matching dates lie in the same or adjacent buckets.
A vendor paid the same amount every week for years then meets only its
neighbours, not every other payment.

Clusters are the connected components of those pairs.  All edges of a
component share vendor and amount and join dates at most `max_days` apart,
so a component is a run of dates with no gap wider than `max_days` -- a
gaps-and-islands problem, solved without iterative graph traversal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import SUM_TYPE
from ledgerlens.functions.text import UNKNOWN_VENDOR
from ledgerlens.operators.cleaning import ANOMALY_THRESHOLD
from ledgerlens.operators.variance import normal_spend

MAX_DAYS = 3


def payment_candidates(ledger: DataFrame, fill: str = UNKNOWN_VENDOR) -> DataFrame:
    """Rows that can be double payments: dated, positive amount, known vendor."""
    return ledger.filter(
        F.col("txn_date").isNotNull() & (F.col("amount") > 0) & (F.col("vendor") != F.lit(fill))
    ).select("txn_id", "vendor", "amount", "txn_date", F.unix_date("txn_date").alias("day"))


def duplicate_payment_candidates(ledger: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Pairs a < b of distinct ids with equal vendor and amount and dates at
    most `max_days` apart."""
    width = max_days + 1
    rows = payment_candidates(ledger).withColumn("bucket", F.floor(F.col("day") / width))
    left = rows.select(
        F.col("txn_id").alias("txn_id_a"), "vendor", "amount", F.col("txn_date").alias("date_a"),
        F.col("day").alias("day_a"), "bucket",
    )
    right = rows.select(
        F.col("txn_id").alias("txn_id_b"), "vendor", "amount", F.col("txn_date").alias("date_b"),
        F.col("day").alias("day_b"),
        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"),
    )
    pairs = left.join(right, ["vendor", "amount", "bucket"], "inner").filter(
        (F.col("txn_id_a") < F.col("txn_id_b")) & (F.abs(F.col("day_a") - F.col("day_b")) <= max_days)
    )
    return pairs.select(
        "txn_id_a", "txn_id_b", "vendor", "amount", "date_a", "date_b",
        F.abs(F.datediff("date_b", "date_a")).cast("int").alias("days_apart"),
    )


def duplicate_payment_clusters(ledger: DataFrame, max_days: int = MAX_DAYS, span_days: int = 30) -> DataFrame:
    """One row per id with at least one candidate pair, with its cluster.

    Islands are first found inside (vendor, amount, span) partitions, then
    islands that touch across span boundaries are chained at the island
    level, so no task has to sort all payments of one vendor and amount.
    """
    rows = payment_candidates(ledger).withColumn("span", F.floor(F.col("day") / span_days))
    key = ["vendor", "amount"]
    # Level 1: islands inside each span.
    w1 = Window.partitionBy(*key, "span").orderBy("day", "txn_id")
    gap1 = F.coalesce(F.col("day") - F.lag("day").over(w1), F.lit(max_days + 1))
    rows = rows.withColumn("new1", (gap1 > max_days).cast("int"))
    rows = rows.withColumn("island", F.sum("new1").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    islands = rows.groupBy(*key, "span", "island").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # Level 2: chain islands whose gap is within max_days.
    w2 = Window.partitionBy(*key).orderBy("first", "span", "island")
    gap2 = F.coalesce(F.col("first") - F.max("last").over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(max_days + 1))
    islands = islands.withColumn("new2", (gap2 > max_days).cast("int"))
    islands = islands.withColumn("cluster", F.sum("new2").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    members = rows.join(islands.select(*key, "span", "island", "cluster"), [*key, "span", "island"])
    ckey = [*key, "cluster"]
    stats = members.groupBy(*ckey).agg(
        F.min("txn_id").alias("cluster_id"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    ).filter(F.col("cluster_size") >= 2)
    return members.join(stats, ckey).select(
        "txn_id", "cluster_id", F.col("cluster_size").cast("bigint"), "vendor", "amount", "first_date", "last_date"
    )


def split_payment_windows(ledger: DataFrame, days: int = 7, threshold=ANOMALY_THRESHOLD) -> DataFrame:
    """Weeks in which normal payments of one department to one vendor add up to
    more than the anomaly threshold: one row for each day that ends such a week.

    Payments are first summed per day, so the running window holds at most
    `days` rows and a vendor with many payments a day is combined before the shuffle.
    """
    group = ["vendor", "department"]
    paid = normal_spend(ledger).filter(F.col("txn_date").isNotNull() & (F.col("amount") > 0) & (F.col("vendor") != F.lit(UNKNOWN_VENDOR)))
    daily = paid.groupBy(*group, "txn_date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("paid"))
    week = Window.partitionBy(*group).orderBy(F.unix_date("txn_date")).rangeBetween(1 - days, Window.currentRow)
    weeks = daily.select(
        *group, F.col("txn_date").alias("last_date"), F.min("txn_date").over(week).alias("first_date"),
        F.sum("n").over(week).cast("bigint").alias("payments"), F.sum("paid").over(week).cast(SUM_TYPE).alias("total_amount"))
    return weeks.filter((F.col("payments") >= 2) & (F.col("total_amount") > threshold))
