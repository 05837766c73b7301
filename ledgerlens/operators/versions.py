"""What the ledger said about a transaction, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import parse_mixed_date
from ledgerlens.functions.money import PARSED_TYPE, parse_plain_decimal
from ledgerlens.functions.text import canonical_department
from ledgerlens.operators.cleaning import drop_blank_ids

VALUES = ("txn_date", "department", "category", "vendor", "amount", "status")


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of each transaction with the time during which it held.

    A version begins with a row whose VALUES differ from those of the row that
    landed before it (NULL equals NULL) and ends where the next one begins; the
    latest has no end. Re-sent lines without a change add nothing. Of rows of an
    id that land at the same moment the least counts, NULLs last.

    Lines are shuffled once, by id; what follows keeps that partitioning.
    """
    values = [
        parse_mixed_date("txn_date").alias("txn_date"), canonical_department("department").alias("department"), "category", "vendor",
        parse_plain_decimal("amount", PARSED_TYPE).alias("amount"), "status",
    ]
    rows = drop_blank_ids(raw).select("txn_id", "received_at", *values).repartition("txn_id")
    # A struct orders by its fields; a field before each value puts NULLs last.
    ordered = F.struct(*[x for v in VALUES for x in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))])
    landed = rows.groupBy("txn_id", "received_at").agg(F.min(ordered).alias("row"))

    of_id = Window.partitionBy("txn_id").orderBy("received_at")
    before = F.lag("row").over(of_id)
    begun = landed.withColumn("changed", ~before.eqNullSafe(F.col("row"))).filter("changed")
    return begun.select(
        "txn_id", F.row_number().over(of_id).alias("version"), *[F.col(f"row.{v}").alias(v) for v in VALUES],
        F.col("received_at").alias("valid_from"), F.lead("received_at").over(of_id).alias("valid_to"))


def as_of(history: DataFrame, moment) -> DataFrame:
    """The version of every transaction that held at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
