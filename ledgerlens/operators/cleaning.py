"""Cleaning operators: raw extract lines to the typed clean ledger and budget.

The clean ledger is built in a fixed order, and the order is observable:
blank ids are dropped, dates parsed, one row kept per id (earliest date), the
amount coerced, anomaly and refund flags set on the unrounded amount, missing
amounts imputed with their raw department's median, every amount rounded,
vendors filled, and only then departments normalised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import calendar_parts, parse_mixed_date
from ledgerlens.functions.money import MONEY_TYPE, PARSED_TYPE, parse_plain_decimal, round_even
from ledgerlens.functions.text import canonical_department, fill_vendor, is_blank
from ledgerlens.operators.joins import bounded_side
from ledgerlens.sources.storage import materialize

ANOMALY_THRESHOLD = 400000

CLEAN_LEDGER_COLUMNS = (
    "txn_id", "txn_date", "department", "category", "vendor", "amount", "status",
    "memo", "source_file", "received_at", "month", "quarter", "year", "is_anomaly", "is_refund",
)


# ---------------------------------------------------------------- row steps

def drop_blank_ids(raw: DataFrame, key: str = "txn_id") -> DataFrame:
    """Rows whose key is not NULL, empty or white space only; keys stay untrimmed."""
    return raw.filter(~is_blank(key))


def parse_txn_dates(df: DataFrame, col: str = "txn_date") -> DataFrame:
    """Replace the date text with a DATE (NULL when unparseable) and add
    month, quarter and year.  Rows are never dropped."""
    return df.withColumn(col, parse_mixed_date(col)).withColumns(calendar_parts(col))


def dedupe_earliest_date(
    df: DataFrame, key: str | list[str] = "txn_id", date: str = "txn_date", landed: str = "received_at"
) -> DataFrame:
    """One row per key: the earliest date, NULL dates last, then the earliest
    landing time; remaining ties go to the smallest row in column order.

    The first row of a key is the one that no other precedes. Asked like this,
    and not by row number, rows are sorted once, after the shuffle. To forward a
    single row per key, Spark would sort every input split too, and a large split
    of whole rows spills, while few ids are repeated.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(date).asc_nulls_last()]
    if landed in df.columns:
        order.append(F.col(landed).asc_nulls_last())
    order += [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in (*keys, date, landed)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__later", F.lag(F.lit(True)).over(w)).filter(F.col("__later").isNull()).drop("__later")


def coerce_amounts(df: DataFrame, col: str = "amount", out: str | None = None) -> DataFrame:
    """Amount text to DECIMAL(24,6); NULL unless it is a plain decimal."""
    return df.withColumn(out or col, parse_plain_decimal(col, PARSED_TYPE))


def flag_amounts(df: DataFrame, col: str = "amount", threshold=ANOMALY_THRESHOLD) -> DataFrame:
    """is_anomaly: |amount| > threshold; is_refund: amount < 0; false for NULL."""
    a = F.col(col)
    return df.withColumns({
        "is_anomaly": F.coalesce(F.abs(a) > F.lit(threshold), F.lit(False)),
        "is_refund": F.coalesce(a < F.lit(0), F.lit(False)),
    })


def fill_missing_vendors(df: DataFrame, col: str = "vendor") -> DataFrame:
    return df.withColumn(col, fill_vendor(col))


def normalize_departments(df: DataFrame, col: str = "department", aliases=None) -> DataFrame:
    return df.withColumn(col, canonical_department(col, aliases))


# ------------------------------------------------------------ group medians

def value_counts(df: DataFrame, value: str, by: str | None, times: Column | int = 1) -> DataFrame:
    """How often each value occurs in each group: g, v, c. NULL groups and values don't count.
    times: how often a row counts, negative for one that is taken back."""
    g = F.col(by) if by is not None else F.lit(0)
    v = df.select(g.alias("g"), F.col(value).alias("v"), (F.lit(times) if isinstance(times, int) else times).alias("n"))
    return v.filter(F.col("g").isNotNull() & F.col("v").isNotNull()).groupBy("g", "v").agg(F.sum("n").alias("c"))


def exact_group_quantiles(df: DataFrame, value: str, by: str | None, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of `value` per `by` group (or overall when `by` is
    None), with linear interpolation: quantile p sits at position p x (n-1)
    of the ascending values, counted from 0, between its two neighbours.
    Returns (by, <name> ...) with one decimal column per entry of `probs`.

    No task ever holds a whole group.  Rows are first counted per group and
    integer part of the value; a cumulative count over those buckets finds the
    buckets holding the wanted ranks, and only the values of those buckets are
    counted and ranked exactly.  Window partitions are bounded by the number of
    integer buckets of a group and by the distinct values inside one bucket,
    never by the group's row count.
    """
    rows = df.select((F.col(by) if by is not None else F.lit(0)).alias("g"), F.col(value).alias("v"))
    buckets = value_counts(rows.withColumn("b", F.floor("v")), "b", "g").withColumnRenamed("v", "b")

    def counts_in(wanted: DataFrame) -> DataFrame:
        return value_counts(rows.withColumn("b", F.floor("v")).join(wanted, ["g", "b"], "left_semi"), "v", "g")

    return _quantiles(buckets, counts_in, by, probs)


def quantiles_of_counts(counts: DataFrame, by: str | None, probs: dict[str, float]) -> DataFrame:
    """`exact_group_quantiles` from the counts of `value_counts`."""
    buckets = counts.groupBy("g", F.floor("v").alias("b")).agg(F.sum("c").alias("c"))
    return _quantiles(buckets, lambda wanted: counts, by, probs)


def _quantiles(buckets: DataFrame, counts_in: Callable[[DataFrame], DataFrame], by: str | None, probs: dict[str, float]) -> DataFrame:
    """Quantiles from the number of values per group and integer part (g, b, c) and
    a function that counts the values (g, v, c) of at least the buckets it is given."""
    upto = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("end", F.sum("c").over(upto))
        .withColumn("n", F.sum("c").over(Window.partitionBy("g")))
        .withColumn("start", F.col("end") - F.col("c"))
    )
    # Wanted ranks: floor and ceil of each position p x (n - 1).
    rank_cols = {}
    for name, p in probs.items():
        pos = F.lit(p).cast("decimal(20,10)") * (F.col("n") - 1).cast("decimal(20,0)")
        rank_cols[f"{name}__lo"] = F.floor(pos)
        rank_cols[f"{name}__hi"] = F.ceil(pos)
        rank_cols[f"{name}__w"] = pos - F.floor(pos)
    buckets = buckets.withColumns(rank_cols)
    ranks = [c for c in rank_cols if not c.endswith("__w")]

    def covers(r):
        return (F.col(r) >= F.col("start")) & (F.col(r) < F.col("end"))

    hit = covers(ranks[0])
    for r in ranks[1:]:
        hit = hit | covers(r)
    # At most two buckets per group and quantile: broadcast after a size
    # check, so the value counts are never shuffled again or broadcast.
    targets = bounded_side(buckets.filter(hit).select("g", "b", F.col("start").alias("offset"), *rank_cols))
    fine = counts_in(targets.select("g", "b")).withColumn("b", F.floor("v")).join(targets, ["g", "b"], "inner")
    within = Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fine = fine.withColumn("end", F.col("offset") + F.sum("c").over(within)).withColumn(
        "start", F.col("end") - F.col("c")
    )
    picks = fine.select("g", *[F.when(covers(r), F.col("v")).alias(r) for r in ranks],
                        *[F.col(c) for c in rank_cols if c.endswith("__w")])
    agg = picks.groupBy("g").agg(*[F.max(r).alias(r) for r in ranks],
                                  *[F.max(c).alias(c) for c in rank_cols if c.endswith("__w")])
    out = [F.col("g").alias(by)] if by is not None else []
    for name in probs:
        lo, hi, w = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__w")
        out.append((lo + (hi - lo) * w).alias(name))
    return agg.select(*out)


def exact_group_median(df: DataFrame, value: str, by: str) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two
    middle values.  Returns (by, median)."""
    return exact_group_quantiles(df, value, by, {"median": 0.5})


APPROX_MEDIAN_ACCURACY = 10_000


def approx_group_median(df: DataFrame, value: str, by: str, accuracy: int = APPROX_MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median per group from a bounded-memory quantile sketch.

    The result is a value of the group whose rank is within n / accuracy of
    the middle rank; memory per group is bounded by the accuracy, not by n.
    """
    return (
        df.filter(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.percentile_approx(value, 0.5, accuracy).cast(PARSED_TYPE).alias("median"))
    )


def impute_group_median(
    df: DataFrame,
    value: str = "amount",
    by: str = "department",
    method: str = "exact",
    accuracy: int = APPROX_MEDIAN_ACCURACY,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill NULL `value` with its group's median, then round every value half
    to even to 2 places.  A NULL group or a group without values stays NULL.

    The median table has one row per group; it is broadcast only after its
    size is measured, so the ledger is never shuffled by department (one
    department may hold a large share of all rows).  medians: (by, median), if
    they are known already.
    """
    pool = df.filter(F.col(value).isNotNull() & F.col(by).isNotNull())
    if medians is not None:
        med = medians
    elif method == "exact":
        med = exact_group_median(pool, value, by)
    elif method == "approx":
        med = approx_group_median(pool, value, by, accuracy)
    else:
        raise ValueError(f"unknown median method {method!r}")
    med = bounded_side(med.withColumnRenamed("median", "__median"))
    filled = df.join(med, by, "left")
    return filled.withColumn(value, round_even(F.coalesce(F.col(value), F.col("__median")), 2, MONEY_TYPE)).drop(
        "__median"
    )


# ------------------------------------------------------------- whole tables

def stage_ledger(raw: DataFrame, threshold=ANOMALY_THRESHOLD) -> DataFrame:
    """Deduplicated, typed and flagged rows, before imputation and renaming.

    amount is the exact parsed DECIMAL(24,6), department the raw text.
    """
    kept = dedupe_earliest_date(parse_txn_dates(drop_blank_ids(raw)))
    return flag_amounts(coerce_amounts(kept), "amount", threshold)


def finish_ledger(staged: DataFrame, method: str = "exact", aliases=None, medians: DataFrame | None = None) -> DataFrame:
    """Impute and round amounts, fill vendors, normalise departments."""
    out = impute_group_median(staged, "amount", "department", method, medians=medians)
    out = normalize_departments(fill_missing_vendors(out), "department", aliases)
    extras = [c for c in staged.columns if c not in CLEAN_LEDGER_COLUMNS]
    return out.select(*CLEAN_LEDGER_COLUMNS, *[F.col(f"`{c}`") for c in extras])


def clean_expense_ledger(
    raw: DataFrame,
    threshold=ANOMALY_THRESHOLD,
    method: str = "exact",
    aliases=None,
    reuse: bool = True,
) -> DataFrame:
    """The clean ledger: one typed row per transaction id.

    With `reuse` the deduplicated rows are checkpointed into the shared
    checkpoint folder: imputation reads them twice (for medians and for the
    rows themselves), and later consumers start from the checkpoint instead
    of the raw extract.
    """
    staged = stage_ledger(raw, threshold)
    if reuse:
        staged = materialize(staged, "deduplicated-ledger")
    return finish_ledger(staged, method, aliases)


def clean_budget_plan(budget: DataFrame, aliases=None) -> DataFrame:
    """Typed budget lines: canonical department, amount parsed and rounded
    half to even to 2 places.  Nothing is dropped, merged or imputed."""
    return budget.select(
        "budget_id",
        canonical_department("department", aliases).alias("department"),
        F.col("month").cast("int").alias("month"),
        F.col("year").cast("int").alias("year"),
        round_even(parse_plain_decimal("budget_amount", PARSED_TYPE), 2, MONEY_TYPE).alias("budget_amount"),
    )


# ------------------------------------------------------- mapping summaries

def department_spellings(raw_ledger: DataFrame, raw_budget: DataFrame, aliases=None) -> DataFrame:
    """Every raw department text of the ledger or the plan (NULL as one row),
    its canonical name and how many rows of each table carry it."""
    led = raw_ledger.groupBy(F.col("department").alias("raw_department")).agg(F.count(F.lit(1)).alias("ledger_rows"))
    bud = raw_budget.groupBy(F.col("department").alias("raw_department")).agg(F.count(F.lit(1)).alias("budget_rows"))
    both = led.join(bud, led.raw_department.eqNullSafe(bud.raw_department), "full")
    raw = F.coalesce(led.raw_department, bud.raw_department)
    return both.select(
        raw.alias("raw_department"),
        canonical_department(raw, aliases).alias("department"),
        F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce(F.col("budget_rows"), F.lit(0)).cast("bigint").alias("budget_rows"),
    )


def vendor_fills(raw_ledger: DataFrame) -> DataFrame:
    """Every raw vendor text (NULL as one row), its filled value and row count."""
    return raw_ledger.groupBy(F.col("vendor").alias("raw_vendor")).agg(F.count(F.lit(1)).alias("rows")).select(
        "raw_vendor", fill_vendor("raw_vendor").alias("vendor"), F.col("rows").cast("bigint")
    )
