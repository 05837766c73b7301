"""Data-quality operators: what cleaning removed, flagged and filled, which
raw lines carry which problems, and which deliveries were bad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import parse_mixed_date, utc_date
from ledgerlens.functions.money import PARSED_TYPE, SUM_TYPE, money_sum, parse_plain_decimal
from ledgerlens.functions.text import fold_case, is_blank
from ledgerlens.operators.variance import normal_spend

SPAN_START, SPAN_END = "2022-01-01", "2024-12-31"


def _count(pred) -> F.Column:
    return F.count_if(pred).cast("bigint")


def cleaning_audit(raw: DataFrame, staged: DataFrame, raw_budget: DataFrame, clean_budget: DataFrame) -> DataFrame:
    """One row of counts explaining the cleaning.

    `staged` is the deduplicated, flagged ledger before imputation (one row
    per id), so its size is the clean row count and the number of distinct
    non-blank ids.  Each input is scanned once by a global aggregate.
    """
    blank = is_blank("txn_id")
    r = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        _count(blank).alias("blank_rows"),
        _count(~blank & parse_mixed_date("txn_date").isNull()).alias("unparseable_dates"),
    )
    s = staged.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        _count(F.col("is_anomaly")).alias("anomalies"),
        _count(F.col("is_refund")).alias("refunds"),
        _count(F.col("amount").isNull()).alias("null_amounts"),
        _count(F.col("vendor").isNull() | (F.col("vendor") == "")).alias("missing_vendors"),
    )
    b = raw_budget.agg(F.count(F.lit(1)).alias("budget_raw_rows"))
    c = clean_budget.agg(F.count(F.lit(1)).alias("budget_clean_rows"))
    row = r.crossJoin(s).crossJoin(b).crossJoin(c)
    return row.select(
        "raw_rows", "blank_rows", "unparseable_dates",
        (F.col("raw_rows") - F.col("blank_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        "anomalies", "refunds", "null_amounts", "missing_vendors", "clean_rows",
        (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        "budget_raw_rows", "budget_clean_rows",
    )


def validate_clean_ledger(ledger: DataFrame) -> DataFrame:
    """Size, exact distinct departments, remaining NULL amounts, flags (NULL
    rather than 0 when nothing matches) and the date range."""
    def nz(pred):
        return F.sum(F.when(pred, F.lit(1))).cast("bigint")

    return ledger.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_distinct("department").cast("bigint").alias("unique_depts"),
        nz(F.col("amount").isNull()).alias("null_amounts"),
        nz(F.col("is_anomaly")).alias("anomalies"),
        nz(F.col("is_refund")).alias("refunds"),
        F.min("txn_date").alias("earliest_date"),
        F.max("txn_date").alias("latest_date"),
    )


def _issue_flags(raw: DataFrame) -> DataFrame:
    d = parse_mixed_date("txn_date")
    a = parse_plain_decimal("amount", PARSED_TYPE)
    return raw.select(
        "*",
        is_blank("txn_id").alias("blank_id"),
        d.isNull().alias("bad_date"),
        a.isNull().alias("bad_amount"),
        (F.col("vendor").isNull() | (F.col("vendor") == "")).alias("missing_vendor"),
        is_blank("department").alias("missing_department"),
        (d.isNotNull() & ~d.between(F.lit(SPAN_START).cast("date"), F.lit(SPAN_END).cast("date"))).alias("outside_span"),
        a.alias("parsed_amount"),
    )


ISSUES = ("blank_id", "bad_date", "bad_amount", "missing_vendor", "missing_department", "outside_span")


def with_issues(raw: DataFrame) -> DataFrame:
    """Every raw row with `issues`, the problems it has; rows with blank ids have only blank_id."""
    tags = F.array_compact(F.array(*[F.when(F.col(i), F.lit(i)) for i in ISSUES]))
    issues = F.when(F.col("blank_id"), F.array(F.lit("blank_id"))).otherwise(tags)
    return _issue_flags(raw).withColumn("issues", issues).drop(*ISSUES, "parsed_amount")


def line_quality_issues(rows: DataFrame) -> DataFrame:
    """One row per row and issue of `with_issues`, without a shuffle."""
    return rows.select("txn_id", "source_file", "received_at", F.explode("issues").alias("issue"))


def row_digest(rows: DataFrame) -> F.Column:
    """SHA-256 of all of a row's values; NULL and empty text differ."""
    values = [
        F.unix_micros(f"`{f.name}`").alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f"`{f.name}`")
        for f in rows.schema.fields
    ]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def extract_file_audit(raw: DataFrame) -> DataFrame:
    """Per landed extract file: rows, problems, exact copies, landing window
    and the parsed total.  Exact copies are counted as rows minus distinct
    digests of whole rows, so long texts are not shuffled."""
    flagged = _issue_flags(raw)
    nb = ~F.col("blank_id")
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        _count(F.col("blank_id")).alias("blank_ids"),
        _count(nb & F.col("bad_date")).alias("bad_dates"),
        _count(nb & F.col("bad_amount")).alias("bad_amounts"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.sum(F.when(nb, F.col("parsed_amount"))).cast("decimal(38,3)").alias("parsed_total"),
    )
    distinct_rows = raw.select("source_file", row_digest(raw).alias("digest")).distinct()
    distinct_rows = distinct_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.join(distinct_rows, "source_file", "left").select(
        "source_file", "rows", "blank_ids", "bad_dates", "bad_amounts",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        "first_received", "last_received", "parsed_total",
    )


def vendor_key(c) -> F.Column:
    """Case-folded, trimmed vendor text with inner white space collapsed."""
    s = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)\s+", " ")
    s = F.regexp_replace(s, r"(?U)^\s+|\s+$", "")
    return fold_case(s)


def vendor_spelling_groups(ledger: DataFrame) -> DataFrame:
    """Vendor names that split into several spellings by case or spacing.

    Rows are first reduced to (spelling, rows, normal spend) -- at most one
    row per distinct vendor text -- and only those are grouped by key, so a
    vendor holding a large share of rows is combined map-side.
    """
    normal = ~F.col("is_refund") & ~F.col("is_anomaly")
    per_text = ledger.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(normal, F.col("amount"))).alias("spend"),
    )
    grouped = per_text.groupBy(vendor_key("vendor").alias("vendor_key")).agg(
        F.sort_array(F.collect_list("vendor")).alias("spellings"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("spend").cast(SUM_TYPE).alias("normal_spend"),
    )
    return grouped.filter(F.size("spellings") >= 2)


def late_posting_summary(raw: DataFrame) -> DataFrame:
    """Per landing month (UTC): lines landed, dated, late (> 30 days after
    the parsed date), their parsed money and the largest lag."""
    rows = raw.filter(~is_blank("txn_id")).select(
        F.year(utc_date("received_at")).alias("landed_year"),
        F.month(utc_date("received_at")).alias("landed_month"),
        parse_mixed_date("txn_date").alias("d"),
        parse_plain_decimal("amount", PARSED_TYPE).alias("a"),
        utc_date("received_at").alias("r"),
    )
    lag = F.datediff("r", "d")
    late = lag > 30
    return rows.groupBy("landed_year", "landed_month").agg(
        F.count(F.lit(1)).alias("landed"),
        _count(F.col("d").isNotNull()).alias("dated"),
        _count(F.coalesce(late, F.lit(False))).alias("late"),
        F.sum(F.when(late, F.col("a"))).cast("decimal(38,6)").alias("late_amount"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def normal_lines(ledger: DataFrame) -> DataFrame:
    from ledgerlens.operators.variance import NORMAL_LINE_COLUMNS

    return normal_spend(ledger).select(*NORMAL_LINE_COLUMNS)
