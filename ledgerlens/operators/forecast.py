"""Monthly spend expected in coming years, as a baseline for realistic budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.variance import spend_totals

# How much of the measured season counts. Two years tell it only roughly, so the
# other half is a year without seasons.
SEASON_WEIGHT = 0.5


def forecast_spend(ledger: DataFrame, years: tuple[int, ...], steady: tuple[int, ...]) -> DataFrame:
    """Each department's expected normal spend for every month of `years`: department,
    year, month, forecast_spend.

    A year is forecast from the two years before it only:

        level of the department x growth of all departments x season of the month

    The level is the mean of both years' monthly spend, the earlier one brought
    up by the growth between them. Growth and seasons are taken from all
    departments together, which are too small to tell theirs from chance.

    steady: departments take part that have normal rows in every month of these years.
    """
    months = spend_totals(ledger.filter(F.col("department").isNotNull() & F.col("txn_date").isNotNull()), ["department", "year", "month"])
    regular = months.filter(F.col("year").isin(*steady)).groupBy("department").agg(F.count(F.lit(1)).alias("n"))
    regular = regular.filter(F.col("n") == 12 * len(steady)).select("department")
    # One row for each year that a month's spend helps to forecast.
    helps = F.explode(F.array(*[F.struct(F.lit(y).alias("target"), (F.lit(y) - F.col("year")).alias("age")) for y in years]))
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast("double").alias("spend")
    known = months.join(regular, "department").select("department", "month", spend, helps.alias("h")).select("department", "month", "spend", "h.*")
    known = known.filter(F.col("age").isin(1, 2))

    def total(age: int):
        return F.coalesce(F.sum(F.when(F.col("age") == age, F.col("spend"))), F.lit(0.0))

    departments = known.groupBy("target", "department").agg(total(1).alias("last"), total(2).alias("before"))
    overall = departments.groupBy("target").agg(F.sum("last").alias("all_last"), F.sum("before").alias("all_before"))
    seasons = known.groupBy("target", "month").agg(total(1).alias("month_last"), total(2).alias("month_before"))

    growth = F.coalesce(F.try_divide("all_last", "all_before"), F.lit(1.0))
    even = F.lit(1 / 12)
    share = (F.coalesce(F.try_divide("month_last", "all_last"), even) + F.coalesce(F.try_divide("month_before", "all_before"), even)) / 2
    level = (F.col("last") + F.col("before") * growth) / 2
    expected = level * growth * (SEASON_WEIGHT * share + (1 - SEASON_WEIGHT) * even)
    return departments.join(overall, "target").join(seasons, "target").select(
        "department", F.col("target").cast("int").alias("year"), F.col("month").cast("int").alias("month"), expected.alias("forecast_spend"))
