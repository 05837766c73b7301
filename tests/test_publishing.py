"""The ledger published by month: only changed months are rewritten."""

from pyspark.sql import functions as F

from ledgerlens.plans import jobs, reports
from ledgerlens.sources.storage import scratch_path


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_moved_rows_and_emptied_months(spark, small_dir):
    ledger = reports.clean_ledger(spark, small_dir)
    path = scratch_path(spark, "test-published")
    assert _same(jobs.publish_clean_ledger_table(spark, small_dir, path), ledger)
    # Every row of one month moves to another, and those without a date go.
    march = (F.col("year") == 2023) & (F.col("month") == 3)
    moved = ledger.where("year IS NOT NULL").withColumn("month", F.when(march, 4).otherwise(F.col("month")).cast("int"))
    untouched = set(spark.read.parquet(path).where("year = 2022").inputFiles())
    for _ in range(2):
        jobs.publish_changed_months(path, moved)
        assert _same(jobs.read_published(spark, path), moved)
    assert set(spark.read.parquet(path).where("year = 2022").inputFiles()) & untouched
