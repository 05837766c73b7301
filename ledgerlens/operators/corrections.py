"""Merging a later correction extract into the clean ledger.

The kept row of an id is the minimum of its rows under the cleaning order
(earliest date, NULL last, then earliest landing time, then the row's
remaining columns).  A minimum is associative and idempotent, so

    keep(keep(lines) + corrections) == keep(lines + corrections)

and applying the same corrections twice changes nothing.  The merge therefore
needs the stored kept rows of the corrected ids only.
Imputation and department names are derived from the merged kept rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import SUM_TYPE
from ledgerlens.operators import cleaning
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.sources.storage import materialize

COMPARED = ("txn_date", "department", "category", "vendor", "amount", "status")


def kept_rows(raw: DataFrame) -> DataFrame:
    """Non-blank lines with parsed dates, one per id; amounts still text."""
    return cleaning.dedupe_earliest_date(cleaning.parse_txn_dates(cleaning.drop_blank_ids(raw)))


# What the base says of a changed row, so that totals can be brought up to date from the changes alone.
REPLACED = ("txn_date", "department", "amount")


def changed_rows(kept: DataFrame, changes: DataFrame | None, raw: DataFrame, pruned: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """The kept rows of every id in `raw` or in earlier `changes` to `kept`, each with
    `was`, the REPLACED values that `kept` has for its id; NULL for a new id.

    pruned: narrows `kept` to where the ids of a table may be. Only rows whose id is
    in `raw` are compared; the others are not shuffled while the ids of `raw` are few
    enough to broadcast.
    """
    incoming = materialize(kept_rows(raw), "incoming-lines")
    columns = [c for c in incoming.columns if c in kept.columns]
    incoming, ids = incoming.select(*columns), incoming.select("txn_id")
    rivals = pruned(kept, ids).join(broadcast_if_small(ids), "txn_id", "left_semi").select(*columns, F.struct(*REPLACED).alias("was"))
    rows = rivals.unionByName(incoming, allowMissingColumns=True)
    rows = rows if changes is None else rows.unionByName(changes)
    # All rows of an id that is in `kept` know what it had there.
    rows = rows.withColumn("was", F.first("was", ignorenulls=True).over(Window.partitionBy("txn_id")))
    return cleaning.dedupe_earliest_date(rows)


def replace_rows(kept: DataFrame, changes: DataFrame) -> DataFrame:
    """`kept` with the rows of `changes` in place of those with the same id."""
    others = kept.join(broadcast_if_small(changes.select("txn_id")), "txn_id", "left_anti")
    return others.select(*kept.columns).unionByName(changes.drop("was"), allowMissingColumns=True).select(*kept.columns)


def clean_from_kept(kept: DataFrame, method: str = "exact", medians: DataFrame | None = None) -> DataFrame:
    """The clean ledger of already deduplicated rows."""
    staged = cleaning.flag_amounts(cleaning.coerce_amounts(kept))
    return cleaning.finish_ledger(staged, method, medians=medians)


def anomalies_from_kept(kept: DataFrame) -> DataFrame:
    """The clean ledger's anomalies. They have amounts of their own, so none
    waits for a median and no other row is needed."""
    staged = cleaning.flag_amounts(cleaning.coerce_amounts(kept)).filter("is_anomaly")
    return cleaning.finish_ledger(staged)


def correction_impact_by_department(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per department: normal spend, refunds and anomalies before and after,
    and how many ids changed or arrived (counted under their new department)."""
    def side(df, tag):
        normal = ~F.col("is_refund") & ~F.col("is_anomaly")
        return df.groupBy("department").agg(
            F.sum(F.when(normal, F.col("amount"))).cast(SUM_TYPE).alias(f"spend_{tag}"),
            F.sum(F.when(F.col("is_refund"), F.col("amount"))).cast(SUM_TYPE).alias(f"refunds_{tag}"),
            F.count_if(F.col("is_anomaly")).cast("bigint").alias(f"anomalies_{tag}"),
        )

    b, a = side(before, "before"), side(after, "after")
    cols = [c for c in before.columns]
    old = before.select("txn_id", F.struct(*cols).alias("old"))
    new = after.select("txn_id", "department", F.struct(*cols).alias("new"))
    changed = (
        new.join(old, "txn_id", "left")
        .filter(F.col("old").isNull() | ~F.col("old").eqNullSafe(F.col("new")))
        .groupBy("department")
        .agg(F.count(F.lit(1)).cast("bigint").alias("changed_ids"))
    )
    both = b.join(a, b.department.eqNullSafe(a.department), "full").select(
        F.coalesce(b.department, a.department).alias("department"),
        "spend_before", "spend_after", "refunds_before", "refunds_after",
        F.coalesce("anomalies_before", F.lit(0)).cast("bigint").alias("anomalies_before"),
        F.coalesce("anomalies_after", F.lit(0)).cast("bigint").alias("anomalies_after"),
    )
    return both.join(changed, both.department.eqNullSafe(changed.department), "left").select(
        both.department, "spend_before", "spend_after", "refunds_before", "refunds_after",
        "anomalies_before", "anomalies_after",
        F.coalesce("changed_ids", F.lit(0)).cast("bigint").alias("changed_ids"),
    )


def correction_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per id that is new, or whose date, department, category,
    vendor, amount or status changed (NULL equals NULL)."""
    old = before.select("txn_id", *[F.col(c).alias(f"old_{c}") for c in COMPARED], F.lit(True).alias("existed"))
    new = after.select("txn_id", *[F.col(c).alias(f"new_{c}") for c in COMPARED])
    j = new.join(old, "txn_id", "left")
    differs = F.lit(False)
    for c in COMPARED:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    inserted = F.col("existed").isNull()
    delta = F.when(
        inserted, F.coalesce(F.col("new_amount"), F.lit(0)) - F.lit(0)
    ).otherwise(F.col("new_amount") - F.col("old_amount"))
    return j.filter(inserted | differs).select(
        "txn_id",
        F.when(inserted, F.lit("inserted")).otherwise(F.lit("updated")).alias("change"),
        "old_txn_date", "new_txn_date", "old_department", "new_department",
        "old_amount", "new_amount", "old_status", "new_status",
        delta.cast(SUM_TYPE).alias("amount_delta"),
    )

