"""Jobs that promise a written table leave one behind."""

from ledgerlens.functions.text import fold_case, folded_letters
from ledgerlens.plans import reports
from ledgerlens.sources import ledger as src
from ledgerlens.sources.storage import scratch_path


def test_budget_and_audit_are_written(spark, small_dir):
    for job in (reports.clean_budget_plan, reports.cleaning_audit):
        path = scratch_path(spark, "test-table")
        for _ in range(2):
            assert job(spark, small_dir, path).exceptAll(spark.read.parquet(path)).count() == 0
        assert job(spark, small_dir).exceptAll(spark.read.parquet(path)).count() == 0


def test_quarantined_lines_are_apart_from_clean_ones(spark, odd_dir):
    path = scratch_path(spark, "test-lines")
    issues = reports.line_quality_issues(spark, odd_dir, path)
    raw, lines = src.expense_lines(spark, odd_dir), spark.read.parquet(path)
    assert lines.select(*raw.columns).exceptAll(raw).count() == 0 == raw.exceptAll(lines.select(*raw.columns)).count()
    clean, quarantined = lines.where("quarantined = 'false'"), lines.where("quarantined = 'true'")
    assert clean.where("size(issues) > 0 OR trim(txn_id) = '' OR txn_id IS NULL OR vendor IS NULL").count() == 0 < clean.count()
    assert quarantined.selectExpr("sum(size(issues))").first()[0] == issues.count()


def test_case_folding_is_that_of_unicode(spark):
    texts = ["STRASSE", "straße", "ΣΊΣΥΦΟΣ", "σίσυφος", "Ŀﬁ ﬃ", "İI ıi", "𐐀𐐨 🙂\n", "", "ÀÉ", None, "".join(folded_letters())]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_case("t").alias("folded")).collect()
    assert [r.folded for r in rows] == [t and t.casefold() for t in texts]
