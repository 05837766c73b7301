"""Batch reports over a folder holding the raw input tables.

Each function takes a SparkSession and the folder that holds
`expense_lines`, `expense_corrections` and `budget_plan` (Parquet), and
returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import calendar_parts, parse_mixed_date
from ledgerlens.functions.money import parse_plain_decimal
from ledgerlens.operators import approx, cleaning, corrections, drivers, duplicates, forecast, model, quality, slicing, spend, variance, versions
from ledgerlens.sources import ledger as src
from ledgerlens.sources.storage import checkpoint_root, input_paths, materialize, scratch_path


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.expense_lines(spark, data_dir)


# Tables written in this process, keyed by application, checkpoint folder,
# the state of the input files and what was written.
_WRITTEN: dict[tuple, DataFrame] = {}


def _files_state(raw: DataFrame) -> tuple | None:
    """Tells one state of the files behind `raw` from another by their names,
    sizes and times of change; None for rows that don't come from files."""
    paths = input_paths(raw)
    if not paths:
        return None
    listed = raw.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.xxhash64("path", "length", "modificationTime")
    return tuple(listed.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(digest)).first())


def _written(raw: DataFrame, what: str, build) -> DataFrame:
    spark = raw.sparkSession
    state = _files_state(raw)
    if state is None:
        return build()
    key = (spark.sparkContext.applicationId, checkpoint_root(spark), state, what)
    table = _WRITTEN.get(key)
    if table is None:
        table = build()
        _WRITTEN[key] = table
    return table


def kept_rows_of(raw: DataFrame) -> DataFrame:
    """One line per id of `raw` (dates parsed, amounts still text), written
    once per session and state of the input files."""
    return _written(raw, "kept", lambda: materialize(corrections.kept_rows(raw), "deduplicated-ledger"))


def staged_ledger_of(raw: DataFrame) -> DataFrame:
    """The deduplicated, typed and flagged lines of `raw`: the written kept
    rows with amounts coerced and flags set."""
    return cleaning.flag_amounts(cleaning.coerce_amounts(kept_rows_of(raw)))


def clean_ledger_of(raw: DataFrame, method: str = "exact") -> DataFrame:
    """The clean ledger of `raw`, written once per session and state of the input files."""
    return _written(
        raw, f"clean-{method}",
        lambda: materialize(cleaning.finish_ledger(staged_ledger_of(raw), method), "clean-ledger"),
    )


def clean_ledger(spark: SparkSession, data_dir: str, method: str = "exact") -> DataFrame:
    """The clean ledger of the lines in `data_dir`, written once per session.

    Cleaning takes several shuffles (deduplication, exact group medians), so
    the deduplicated lines and the finished ledger are written to the shared
    checkpoint folder and every report of the same session reads those
    tables.  New, replaced or changed input files give a new ledger.
    `forget_clean_ledgers` drops the memo.
    """
    return clean_ledger_of(src.expense_lines(spark, data_dir), method)


def forget_clean_ledgers() -> None:
    """Make the next report clean its input again."""
    _WRITTEN.clear()


def clean_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_budget_plan(src.budget_plan(spark, data_dir))


# ------------------------------------------------------------------ cleaning

def clean_expense_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ledger: one typed, flagged, imputed row per transaction id."""
    return clean_ledger(spark, data_dir)


def _table(df: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write a result to the folder `out`, or to a new one, and read it back."""
    if out is None:
        return materialize(df, name)
    df.write.mode("overwrite").parquet(out)
    return df.sparkSession.read.parquet(out)


def clean_budget_plan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The clean budget: canonical departments and numeric amounts, every line. Written to `out`."""
    return _table(clean_budget(spark, data_dir), "clean-budget", out)


def normalize_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw department spelling of ledger and plan, with its canonical name."""
    return cleaning.department_spellings(src.expense_lines(spark, data_dir), src.budget_plan(spark, data_dir))


def drop_blank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose transaction id holds more than spaces, unchanged."""
    lines = src.expense_lines(spark, data_dir).select(*[c for c, _ in src.RAW_LEDGER_COLUMNS])
    return lines.filter(F.trim("txn_id") != F.lit(""))


def parse_txn_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's date text parsed, with month, quarter and year."""
    raw = src.expense_lines(spark, data_dir)
    d = parse_mixed_date("txn_date")
    return raw.select("txn_id", F.col("txn_date").alias("raw_date"), d.alias("txn_date")).withColumns(
        calendar_parts("txn_date")
    )


def dedupe_earliest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw line per transaction id: the earliest parsed date wins."""
    raw = src.expense_lines(spark, data_dir)
    kept = cleaning.dedupe_earliest_date(cleaning.parse_txn_dates(cleaning.drop_blank_ids(raw)))
    return kept.select("txn_id", "txn_date", "department", "category", "vendor", "amount", "status", "received_at")


def coerce_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line's amount text as an exact decimal, NULL unless plain."""
    raw = src.expense_lines(spark, data_dir)
    return raw.select("txn_id", F.col("amount").alias("raw_amount"), parse_plain_decimal("amount").alias("amount"))


def flag_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly and refund flags of every raw line's parsed amount."""
    raw = src.expense_lines(spark, data_dir)
    parsed = raw.select("txn_id", parse_plain_decimal("amount").alias("amount"))
    return cleaning.flag_amounts(parsed)


def _impute(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    typed = cleaning.coerce_amounts(kept_rows_of(src.expense_lines(spark, data_dir))).select(
        "txn_id", "department", "amount", F.col("amount").isNull().alias("was_null")
    )
    filled = cleaning.impute_group_median(typed, "amount", "department", method)
    return filled.select("txn_id", F.col("department").alias("raw_department"), "amount", "was_null")


def impute_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing amounts filled with their raw department's exact median, rounded."""
    return _impute(spark, data_dir, "exact")


def approx_impute_median_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """As impute_median_amounts with a bounded-memory approximate median."""
    return _impute(spark, data_dir, "approx")


def fill_missing_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw vendor text with its filled value and row count."""
    return cleaning.vendor_fills(src.expense_lines(spark, data_dir))


# ------------------------------------------------------------------- quality

def cleaning_audit(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row of counts: what cleaning removed, flagged and filled. Written to `out`."""
    raw = src.expense_lines(spark, data_dir)
    raw_budget = src.budget_plan(spark, data_dir)
    audit = quality.cleaning_audit(raw, staged_ledger_of(raw), raw_budget, cleaning.clean_budget_plan(raw_budget))
    return _table(audit, "cleaning-audit", out)


def validate_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity row over the clean ledger."""
    return quality.validate_clean_ledger(clean_ledger(spark, data_dir))


def line_quality_issues(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine list: one row per raw line and problem.

    Writes the raw lines to `out` in one pass, those with problems (quarantined=true)
    apart from clean ones, and reads the list back from the former.
    """
    path = out or scratch_path(spark, "checked-lines")
    rows = quality.with_issues(src.expense_lines(spark, data_dir))
    rows.withColumn("quarantined", F.size("issues") > 0).write.mode("overwrite").partitionBy("quarantined").parquet(path)
    # A table without rows has no files to take a schema from.
    schema = T.StructType([*rows.schema, T.StructField("quarantined", T.BooleanType())])
    return quality.line_quality_issues(spark.read.schema(schema).parquet(path).where("quarantined"))


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed extract file: rows and the problems in them."""
    return quality.extract_file_audit(src.expense_lines(spark, data_dir))


def vendor_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor names split into several spellings by case or spacing."""
    return quality.vendor_spelling_groups(clean_ledger(spark, data_dir))


def late_posting_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month: lines landing more than thirty days after their date."""
    return quality.late_posting_summary(src.expense_lines(spark, data_dir))


def normal_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-ledger rows that count as spend."""
    return quality.normal_lines(clean_ledger(spark, data_dir))


# ------------------------------------------------------------------ variance

def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: normal spend against total budget."""
    return variance.budget_vs_actual(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def over_budget_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments whose normal spend exceeds their budget."""
    return variance.over_budget_departments(budget_vs_actual(spark, data_dir))


def monthly_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month number and department, years merged."""
    return variance.monthly_budget_vs_actual(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def monthly_budget_vs_actual_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, month and department."""
    return variance.monthly_budget_vs_actual(clean_ledger(spark, data_dir), clean_budget(spark, data_dir), by_year=True)


def quarterly_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, quarter and department."""
    return variance.quarterly_budget_vs_actual(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def department_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal spend per department and per department-month."""
    return variance.department_spend_totals(clean_ledger(spark, data_dir))


def budget_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget per department and per department-month."""
    return variance.budget_totals_report(clean_budget(spark, data_dir))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row over the whole review."""
    return variance.overall_summary(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def variance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by variance and by variance percent."""
    return variance.variance_ranking(budget_vs_actual(spark, data_dir))


def department_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly budget-versus-actual of the six core departments, labelled."""
    return variance.department_monthly_series(monthly_budget_vs_actual(spark, data_dir))


def cumulative_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date spend against year-to-date budget per department-month."""
    return variance.cumulative_budget_burn(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def budget_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department-months with spend but no budget, or budget but no spend."""
    return variance.budget_coverage_gaps(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


# --------------------------------------------------------------------- spend

def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen department-category pairs with the largest normal spend."""
    return spend.top_categories(clean_ledger(spark, data_dir), 15)


def top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vendor-department pairs with the largest normal spend."""
    return spend.top_vendors(clean_ledger(spark, data_dir), 10)


def list_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction beyond the anomaly threshold."""
    return spend.list_anomalies(clean_ledger(spark, data_dir))


def refunds_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund count and total per department."""
    return spend.refunds_by_department(clean_ledger(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and normal spend per month number, years merged."""
    return spend.monthly_totals(clean_ledger(spark, data_dir))


def monthly_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and normal spend per year and month."""
    return spend.monthly_totals(clean_ledger(spark, data_dir), by_year=True)


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, each month's spend beside the previous month's."""
    return spend.month_over_month_change(clean_ledger(spark, data_dir))


def anomalies_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each anomaly beside the mean non-anomalous amount."""
    return spend.anomalies_vs_baseline(clean_ledger(spark, data_dir))


def spend_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal spend per department and approval status."""
    return spend.spend_by_status(clean_ledger(spark, data_dir))


def department_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal spend for every subset of department, category and year."""
    return spend.department_category_cube(clean_ledger(spark, data_dir))


def spend_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department to category spend tree for a treemap."""
    return spend.spend_hierarchy(slicing.sliced_category_spend(clean_ledger(spark, data_dir)))


# ------------------------------------------------------------------- slicing

def slice_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal rows of the default slice."""
    return slicing.slice_spend_lines(clean_ledger(spark, data_dir))


def sliced_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the default slice."""
    return slicing.sliced_kpis(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def sliced_budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, default-slice spend against whole budget."""
    return slicing.sliced_budget_vs_actual(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values a reviewer can filter on, with labels and defaults."""
    return slicing.filter_domains(clean_ledger(spark, data_dir))


def sliced_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-slice spend per department and month number."""
    return slicing.sliced_monthly_trend(clean_ledger(spark, data_dir))


def sliced_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-slice spend per department and category, positive totals only."""
    return slicing.sliced_category_spend(clean_ledger(spark, data_dir))


# ------------------------------------------------------ duplicates and sketches

def duplicate_payment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of same-vendor, same-amount payments at most three days apart."""
    return duplicates.duplicate_payment_candidates(clean_ledger(spark, data_dir))


def duplicate_payment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of possible double payments grouped into clusters."""
    return duplicates.duplicate_payment_clusters(clean_ledger(spark, data_dir))


def approx_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest vendors by normal spend from a bounded-memory summary."""
    return approx.approx_top_vendors(clean_ledger(spark, data_dir), 20)


def iqr_fence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts above Q3 + 3 x IQR with exact quartiles."""
    return approx.iqr_fence_anomalies(clean_ledger(spark, data_dir))


def approx_iqr_fence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts above Q3 + 3 x IQR with sketch quartiles."""
    return approx.approx_iqr_fence_anomalies(clean_ledger(spark, data_dir))


def approx_department_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per department."""
    return approx.approx_department_amount_quantiles(clean_ledger(spark, data_dir))


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vendors per department and month."""
    return approx.approx_distinct_vendors(clean_ledger(spark, data_dir))


def flagged_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of being flagged for held-out transactions."""
    return model.flagged_status_model(clean_ledger(spark, data_dir))


def sliced_top_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten vendors of the default slice, as the review table shows them."""
    return slicing.sliced_top_vendors(clean_ledger(spark, data_dir))


def anomaly_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anomaly as display text, for export from the review."""
    return slicing.anomaly_review_table(spend.list_anomalies(clean_ledger(spark, data_dir)))


def department_review_packs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review's spend panels for every department by itself."""
    return slicing.department_review_packs(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


# ------------------------------------------------- budgets over time, suspicions, history

def budget_breach_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each department's spend passed its budget for the month."""
    return variance.budget_breach_dates(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def department_variance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and year: spend against budget, with the change against the year before."""
    return variance.department_variance_history(clean_ledger(spark, data_dir), clean_budget(spark, data_dir))


def department_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's expected monthly spend of 2025, and of 2024 as if that year were still to come."""
    return forecast.forecast_spend(clean_ledger(spark, data_dir), (2024, 2025), steady=(2022, 2023))


def split_payment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which small payments to one vendor add up to more than the anomaly threshold."""
    return duplicates.split_payment_windows(clean_ledger(spark, data_dir))


def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction across extracts and corrections, and when it held."""
    return versions.version_history(src.expense_lines(spark, data_dir).unionByName(src.expense_corrections(spark, data_dir), allowMissingColumns=True))


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each category's spend changed against the year before."""
    return drivers.spend_change_drivers(clean_ledger(spark, data_dir))


def suggest_missing_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A department for lines that name none; ids that end in 7 are held out as proof."""
    return drivers.suggest_departments(clean_ledger(spark, data_dir), F.col("txn_id").endswith("7"))
