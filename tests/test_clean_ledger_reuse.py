"""The report functions clean a folder's ledger once per session and clean
again when the input files change."""
import os
import shutil
import tempfile

from ledgerlens.operators import cleaning
from ledgerlens.plans import reports
from ledgerlens.sources import ledger as src


def _copy_tables(spark, from_dir, to_dir, lines):
    lines.write.parquet(os.path.join(to_dir, "expense_lines.parquet"))
    spark.read.parquet(os.path.join(from_dir, "budget_plan.parquet")).write.parquet(
        os.path.join(to_dir, "budget_plan.parquet")
    )


def test_second_report_reads_the_written_ledger(spark, small_dir):
    first = reports.clean_ledger(spark, small_dir)
    second = reports.clean_ledger(spark, small_dir)
    assert first is second
    fresh = cleaning.clean_expense_ledger(src.expense_lines(spark, small_dir), reuse=False)
    assert first.exceptAll(fresh).count() == 0 and fresh.exceptAll(first).count() == 0


def test_changed_input_is_cleaned_again(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ledgerlens-reuse-")
    raw = spark.read.parquet(os.path.join(small_dir, "expense_lines.parquet"))
    _copy_tables(spark, small_dir, work, raw)
    before = reports.department_spend_totals(spark, work).collect()
    # Replace the lines with half of them: new part files, a new ledger.
    half = raw.filter("txn_id < '5'")
    half.write.mode("overwrite").parquet(os.path.join(work, "expense_lines.parquet"))
    after = reports.clean_ledger(spark, work)
    expected = cleaning.clean_expense_ledger(src.expense_lines(spark, work), reuse=False)
    assert after.count() == expected.count()
    assert after.exceptAll(expected).count() == 0
    assert sorted(map(repr, before)) != sorted(map(repr, reports.department_spend_totals(spark, work).collect()))


def test_file_replaced_in_place_is_cleaned_again(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ledgerlens-reuse-")
    file = os.path.join(work, "expense_lines.parquet")
    shutil.copyfile(os.path.join(small_dir, "expense_lines.parquet"), file)
    before = reports.clean_ledger(spark, work).count()
    part = os.path.join(work, "half")
    spark.read.parquet(file).where("hash(txn_id) % 2 = 0").coalesce(1).write.parquet(part)
    shutil.copyfile(next(os.path.join(part, f) for f in os.listdir(part) if f.endswith(".parquet")), file)
    after = reports.clean_ledger(spark, work)
    assert 0 < after.count() < before
    assert after.count() == cleaning.clean_expense_ledger(src.expense_lines(spark, work), reuse=False).count()


def test_forget_drops_the_memo(spark, small_dir):
    first = reports.clean_ledger(spark, small_dir)
    reports.forget_clean_ledgers()
    assert reports.clean_ledger(spark, small_dir) is not first
