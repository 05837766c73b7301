"""Whole jobs: corrections, publishing, CSV export and the full review run.

Each function takes a SparkSession and the folder holding the raw input
tables; outputs go to folders under the session's shared checkpoint
folder unless an output folder is given.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, corrections, quality, restatement, spend, variance
from ledgerlens.plans import extracts, reports
from ledgerlens.plans.ledger_state import LedgerState
from ledgerlens.sources import csv as csvio
from ledgerlens.sources import ledger as src
from ledgerlens.sources.storage import materialize, read_if_present, scratch_path


# ---------------------------------------------------------------- corrections

def merge_ledger_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The clean ledger after upserting the correction extract.

    root: folder of the ledger's kept rows. The corrections are merged into
    what it holds; merging them again, also after a run that was cut off,
    changes nothing. A new folder starts with the extract's lines.
    """
    state = LedgerState(spark, root or scratch_path(spark, "ledger-state"))
    if state.latest() is None:
        kept = reports.kept_rows_of(src.expense_lines(spark, data_dir))
        state.start(kept) if root else state.start_from(kept)
    state.apply(src.expense_corrections(spark, data_dir), state.latest() + 1)
    return state.clean()


def merged_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(before, after): the clean ledger of the lines, and after merging the
    correction extract into it, written because both are read several times."""
    return reports.clean_ledger(spark, data_dir), materialize(merge_ledger_corrections(spark, data_dir), "merged-ledger")


def correction_impact_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: how merging the corrections moves spend, refunds, anomalies."""
    before, after = merged_ledger(spark, data_dir)
    return corrections.correction_impact_by_department(before, after)


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level audit of what the correction extract changed."""
    before, after = merged_ledger(spark, data_dir)
    return corrections.correction_changes(before, after)


# ----------------------------------------------------------------- publishing

def publish_ledger(ledger: DataFrame, path: str) -> None:
    """Write the clean ledger laid out by year and month.

    With dynamic partition overwrite only the (year, month) folders present
    in `ledger` are replaced; other months keep their contents, and a rerun
    replaces rather than doubles rows.  NULL dates land in the default
    partition folder and read back as NULL.  Rows are gathered by month, and
    a month too large for one task is split over several.
    """
    gathered = ledger.hint("rebalance", F.col("year"), F.col("month"))
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*cleaning.CLEAN_LEDGER_COLUMNS)


def changed_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """(year, month) groups whose rows differ between two clean ledgers."""
    keys = ["year", "month"]
    diff = old.exceptAll(new).unionByName(new.exceptAll(old))
    return diff.select(*keys).distinct()


def publish_changed_months(path: str, new: DataFrame) -> None:
    """Rewrite only the (year, month) groups of the published table whose rows changed."""
    touched = materialize(changed_months(read_published(new.sparkSession, path), new), "touched-months")
    same_month = F.expr("n.year <=> t.year AND n.month <=> t.month")
    rows = materialize(new.alias("n").join(touched.alias("t"), same_month, "left_semi"), "changed-months")
    publish_ledger(rows, path)
    # A month without rows any more has nothing to replace its old ones with, so an empty file does.
    emptied = touched.alias("t").join(rows.alias("n"), same_month, "left_anti").collect()  # one row per month
    for month in emptied:
        folder = "/".join(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in month.asDict().items())
        rows.drop("year", "month").limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def publish_clean_ledger_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish the clean ledger by year and month, then read the table back.

    Where `out` already holds a published ledger, only its changed months are
    rewritten."""
    path = out or scratch_path(spark, "clean-ledger-table")
    ledger = reports.clean_ledger(spark, data_dir)
    if read_if_present(spark, path) is None:
        publish_ledger(ledger, path)
    else:
        publish_changed_months(path, ledger)
    return read_published(spark, path)


# ----------------------------------------------------------------- CSV export

def clean_ledger_csv_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean ledger as a headed CSV folder and read it back typed."""
    path = out or scratch_path(spark, "clean-ledger-csv")
    ledger = reports.clean_ledger(spark, data_dir).select(
        "txn_id", "txn_date", "department", "category", "vendor", "amount", "status", "memo",
        "month", "quarter", "year", "is_anomaly", "is_refund",
    )
    types = csvio.schema_types(ledger)
    csvio.write_csv(ledger, path)
    return csvio.read_csv_typed(spark, path, types).select(*ledger.columns)


# ------------------------------------------------------------- the full review

REVIEW_OUTPUTS = (
    "clean_ledger", "clean_budget", "cleaning_audit", "validation", "budget_vs_actual", "top_categories",
    "top_vendors", "anomalies", "refunds", "monthly_budget_vs_actual", "monthly_totals", "overall_summary",
)


WRITES_AT_ONCE = 4


def run_review(spark: SparkSession, ledger_path: str, budget_path: str, out_dir: str,
               fmt: str = "parquet", source_fmt: str = "parquet") -> DataFrame:
    """Clean both inputs, answer the four questions, write every result
    (overwriting an earlier run) and return the overall summary read back.

    The inputs are Parquet or headed CSV (`source_fmt`), the results too (`fmt`).

    The deduplicated and clean ledgers come from the session's written
    tables (cleaned once per input file list); the clean ledger is copied to
    the output and read back before the reports run, so no report
    recomputes the cleaning.
    """
    if source_fmt == "csv":
        raw, raw_budget = extracts.read_extracts(spark, ledger_path, budget_path)
    else:
        raw = src.read_raw_ledger(spark, ledger_path)
        raw_budget = src.read_budget_plan(spark, budget_path)
    staged = reports.staged_ledger_of(raw)
    budget = cleaning.clean_budget_plan(raw_budget)

    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        if fmt == "csv":
            types = csvio.schema_types(df)
            csvio.write_csv(df, path)
            return csvio.read_csv_typed(spark, path, types)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    ledger = write(reports.clean_ledger_of(raw), "clean_ledger")
    budget = write(budget, "clean_budget")
    write(quality.cleaning_audit(raw, staged, raw_budget, budget), "cleaning_audit")
    write(quality.validate_clean_ledger(ledger), "validation")
    return write_results(ledger, budget, write)["overall_summary"]


def write_results(ledger: DataFrame, budget: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> dict[str, DataFrame]:
    """Answer the review's questions from a clean ledger and budget. `write` takes each
    result with its name and returns it read back; those that don't need each other are
    written side by side, as most are too small to fill a cluster."""
    results = {
        "budget_vs_actual": variance.budget_vs_actual(ledger, budget),
        "top_categories": spend.top_categories(ledger, 15),
        "top_vendors": spend.top_vendors(ledger, 10),
        "anomalies": spend.list_anomalies(ledger),
        "refunds": spend.refunds_by_department(ledger),
        "monthly_budget_vs_actual": variance.monthly_budget_vs_actual(ledger, budget),
        "monthly_totals": spend.monthly_totals(ledger),
    }
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        written = dict(zip(results, pool.map(write, results.values(), results), strict=True))
    return written | {"overall_summary": write(variance.overall_summary(ledger, budget, written["budget_vs_actual"]), "overall_summary")}


def expense_review_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole review over the folder's tables; returns the overall summary."""
    out = out_dir or scratch_path(spark, "expense-review")
    return run_review(
        spark, os.path.join(data_dir, "expense_lines.parquet"), os.path.join(data_dir, "budget_plan.parquet"), out
    )



def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of 2022-2024: normal spend at close against final spend."""
    return restatement.month_close_restatement(src.expense_lines(spark, data_dir), reports.clean_ledger(spark, data_dir))
