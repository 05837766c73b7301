"""Why spend changed from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import SUM_TYPE
from ledgerlens.operators.quality import vendor_key
from ledgerlens.operators.variance import normal_spend

GROUP = ("department", "category", "year")


def spend_change_drivers(ledger: DataFrame) -> DataFrame:
    """Each department's and category's change in spend against the year before, in four
    parts: vendors that are new, vendors that are gone, and for all others how much follows
    from the number of payments and how much from their size.

    Lines are summed per vendor name and year before names are brought to one spelling, so
    the only shuffle of the ledger carries one row per name and year.
    """
    paid = normal_spend(ledger).filter(F.col("department").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
    names = paid.groupBy(*GROUP, "vendor").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("paid"))
    # A year's payments are the present of that year and the past of the next one.
    roles = F.explode(F.array(F.struct("year", F.lit(True).alias("now")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now"))))
    rows = names.select("department", "category", vendor_key("vendor").alias("vendor"), "n", "paid", roles.alias("role")).select("*", "role.*")

    def total(c: str, now: bool):
        return F.coalesce(F.sum(F.when(F.col("now") == now, F.col(c))), F.lit(0))

    vendors = rows.groupBy(*GROUP, "vendor").agg(
        total("n", True).alias("n"), total("paid", True).cast(SUM_TYPE).alias("now_paid"),
        total("n", False).alias("n_before"), total("paid", False).cast(SUM_TYPE).alias("before_paid"))
    compared = vendors.groupBy("year").agg(F.sum("n").alias("a"), F.sum("n_before").alias("b")).filter("a > 0 AND b > 0").select("year")

    change = F.col("now_paid") - F.col("before_paid")
    # Change in number times mean payment, in cents, rounded half away from zero without leaving whole numbers.
    twice = "CAST(abs(n - n_before) * before_paid * 200 + n_before AS decimal(38,0)) DIV CAST(2 * n_before AS decimal(38,0))"
    by_count = F.expr(f"CAST(sign(n - n_before) * ({twice}) AS decimal(38,0)) / 100").cast(SUM_TYPE)
    stays = (F.col("n") > 0) & (F.col("n_before") > 0)
    parts = vendors.join(compared, "year").select(
        *GROUP, "now_paid", "before_paid",
        F.when(F.col("n_before") == 0, change).alias("new"), F.when(F.col("n") == 0, change).alias("lost"),
        F.when(stays, by_count).alias("count"), F.when(stays, change - by_count).alias("size"))
    summed = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)
    return parts.groupBy(*GROUP).agg(
        summed("before_paid").alias("previous_spend"), summed("now_paid").alias("spend"), summed("new").alias("from_new_vendors"),
        summed("lost").alias("from_lost_vendors"), summed("count").alias("from_payment_count"), summed("size").alias("from_payment_size"))


def suggest_departments(ledger: DataFrame, held_out) -> DataFrame:
    """A department for every line that names none, and for the `held_out` lines as proof:
    txn_id, held_out, suggested_department.

    A line gets the department that most lines of its category have, whatever the
    category's case and spacing; without a known category, the one that most lines have.
    Learned from the other lines that name a department. Ties go to the first by name.
    """
    named = F.coalesce(F.col("department") != "", F.lit(False))
    lines = ledger.select("txn_id", "department", "category", (named & held_out).alias("held_out"), named.alias("named"))
    counts = lines.filter("named AND NOT held_out").groupBy("category", "department").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(vendor_key("category").alias("kind"), "department", "n")

    def most_frequent(name: str, *keys: str) -> DataFrame:
        per = counts.groupBy(*keys, "department").agg((-F.sum("n")).alias("n"))
        return per.groupBy(*keys).agg(F.min_by("department", F.struct("n", "department")).alias(name))

    asked = lines.filter("held_out OR NOT named").withColumn("kind", vendor_key("category"))
    usual = most_frequent("usual").filter(F.col("usual").isNotNull())  # one row, none if nothing was learned
    found = asked.join(most_frequent("likely", "kind"), "kind", "left").crossJoin(usual)
    return found.select("txn_id", "held_out", F.coalesce("likely", "usual").alias("suggested_department"))
