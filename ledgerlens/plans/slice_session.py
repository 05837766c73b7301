"""Serve many slice requests against one loaded, typed ledger.

The clean ledger is summed up once to what slices tell apart, and every panel
of every request is answered from those few rows.  They are written under the
checkpoint folder, so a lost executor costs nothing and there is no cache to
hold; closing the session deletes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import slicing, spend
from ledgerlens.operators.slicing import Slice
from ledgerlens.plans import reports
from ledgerlens.sources.storage import discard, materialize


class SliceSession:
    def __init__(self, ledger: DataFrame, budget: DataFrame):
        self.ledger = ledger
        self.totals = materialize(slicing.slice_totals(ledger), "slice-totals")
        self.budget = materialize(budget, "slice-budget")

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> SliceSession:
        return cls(reports.clean_ledger(spark, data_dir), reports.clean_budget(spark, data_dir))

    def domains(self) -> DataFrame:
        return slicing.filter_domains(self.totals)

    def panels(self, sl: Slice = slicing.DEFAULT_SLICE) -> dict[str, DataFrame]:
        """Every panel that depends on the slice."""
        totals, budget = self.totals, self.budget
        return {
            "kpis": slicing.sliced_kpis(totals, budget, sl, lines=F.col("lines")),
            "budget_vs_actual": slicing.sliced_budget_vs_actual(totals, budget, sl),
            "monthly_trend": slicing.sliced_monthly_trend(totals, sl),
            "category_spend": slicing.sliced_category_spend(totals, sl),
            "top_vendors": slicing.sliced_top_vendors(totals, sl, amounts=F.col("amounts")),
        }

    def anomalies(self) -> DataFrame:
        """The panel that is the same for every slice."""
        return slicing.anomaly_review_table(spend.list_anomalies(self.ledger))

    def close(self) -> None:
        discard(self.totals, self.budget)


# A day of typical requests: the default view, each quarter, one approval
# status, and an empty selection.
SAMPLE_REQUESTS = {
    "default": Slice(),
    "q1": Slice(months=(1, 2, 3)),
    "q2": Slice(months=(4, 5, 6)),
    "q3": Slice(months=(7, 8, 9)),
    "q4": Slice(months=(10, 11, 12)),
    "approved": Slice(statuses=("Approved",)),
    "nothing": Slice(departments=()),
}


def interactive_slice_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the sample requests from one session: request, panel and content,
    a row of that panel as JSON. The anomalies, which no slice narrows, have no
    request."""
    session = SliceSession.load(spark, data_dir)

    def rows(request: str | None, panel: str, content: DataFrame) -> DataFrame:
        return content.select(
            F.lit(request).cast("string").alias("request"), F.lit(panel).alias("panel"), F.to_json(F.struct("*")).alias("content")
        )

    answers = [rows(name, panel, content) for name, sl in SAMPLE_REQUESTS.items() for panel, content in session.panels(sl).items()]
    answered = materialize(reduce(DataFrame.unionByName, [*answers, rows(None, "anomalies", session.anomalies())]), "slice-answers")
    session.close()
    return answered
