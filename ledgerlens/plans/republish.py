"""Publishing the review again after a correction extract."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.money import SUM_TYPE
from ledgerlens.plans import jobs
from ledgerlens.sources.storage import materialize, read_if_present, scratch_path

KEYS = {"month": "int", "department": "string", "category": "string", "vendor": "string", "txn_id": "string"}
# Each result's folder, the name that the list of changes gives it, and its key.
RESULTS = {
    "budget_vs_actual": ("budget_vs_actual", ("department",)),
    "monthly_budget_vs_actual": ("monthly_budget_vs_actual", ("month", "department")),
    "monthly_totals": ("monthly_totals", ("month",)),
    "refunds": ("refunds_by_department", ("department",)),
    "top_categories": ("top_categories", ("department", "category")),
    "top_vendors": ("top_vendors", ("vendor", "department")),
    "anomalies": ("list_anomalies", ("txn_id",)),
    "overall_summary": ("overall_summary", ()),
}


def figures(results: dict[str, DataFrame]) -> DataFrame:
    """Every number of the results in a row of its own: result, its key, measure and value."""
    parts = []
    for folder, (name, key) in RESULTS.items():
        table = results[folder]
        measures = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType) and f.name not in key]
        each = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(SUM_TYPE).alias("value")) for m in measures]))
        keys = [(F.col(k) if k in key else F.lit(None)).cast(kind).alias(k) for k, kind in KEYS.items()]
        parts.append(table.select(F.lit(name).alias("result"), *keys, each.alias("m")).select("result", *KEYS, "m.*"))
    return reduce(DataFrame.unionByName, parts)


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """The figures whose value differs between two publications. One that is missing on a
    side counts as NULL there, and NULL equals NULL.

    Both sides are added up by key rather than joined, so NULL keys meet like any others."""
    both = before.select("*", F.lit(0).alias("side")).unionByName(after.select("*", F.lit(1).alias("side")))
    value = lambda side: F.max(F.when(F.col("side") == side, F.col("value")))
    rows = both.groupBy("result", *KEYS, "measure").agg(value(0).alias("old_value"), value(1).alias("new_value"))
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def republish_corrected_review(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the correction extract, write every result of the review anew in place of the
    earlier one, and return the figures that changed, also written as `changed_figures`.

    out_dir: a folder that a review was published to; without one, the review of the
    uncorrected ledger is published first. The merged rows are kept beside the results, so
    publishing the same corrections again changes nothing.
    """
    out = out_dir or scratch_path(spark, "expense-review")
    if read_if_present(spark, os.path.join(out, "overall_summary")) is None:
        jobs.expense_review_run(spark, data_dir, out)
    # Written apart, as the results are about to be replaced.
    before = materialize(figures({name: spark.read.parquet(os.path.join(out, name)) for name in RESULTS}), "earlier-figures")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    ledger = write(jobs.merge_ledger_corrections(spark, data_dir, os.path.join(out, "kept_rows")), "clean_ledger")
    results = jobs.write_results(ledger, spark.read.parquet(os.path.join(out, "clean_budget")), write)
    return write(changed_figures(before, figures(results)), "changed_figures")
