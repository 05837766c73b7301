"""The panels of a slice session equal those computed from the ledger's lines."""

from ledgerlens.operators import slicing
from ledgerlens.operators.slicing import Slice
from ledgerlens.plans import reports
from ledgerlens.plans.slice_session import SAMPLE_REQUESTS, SliceSession, interactive_slice_session


def rows(df):
    return sorted(map(str, df.collect()))


def test_panels_of_a_partial_and_an_empty_slice(spark, small_dir):
    ledger, budget = reports.clean_ledger(spark, small_dir), reports.clean_budget(spark, small_dir)
    session = SliceSession(ledger, budget)
    for sl in (Slice(months=(2, 3), statuses=("Approved", "Pending")), Slice(departments=())):
        panels = session.panels(sl)
        assert rows(panels["kpis"]) == rows(slicing.sliced_kpis(ledger, budget, sl))
        assert rows(panels["budget_vs_actual"]) == rows(slicing.sliced_budget_vs_actual(ledger, budget, sl))
        assert rows(panels["monthly_trend"]) == rows(slicing.sliced_monthly_trend(ledger, sl))
        assert rows(panels["category_spend"]) == rows(slicing.sliced_category_spend(ledger, sl))
        assert rows(panels["top_vendors"]) == rows(slicing.sliced_top_vendors(ledger, sl))
    assert rows(session.domains()) == rows(slicing.filter_domains(ledger))
    session.close()


def test_every_request_gets_its_panels(spark, small_dir):
    answered = interactive_slice_session(spark, small_dir).groupBy("request", "panel").count().collect()
    found = {(r.request, r.panel) for r in answered}
    assert {(name, "kpis") for name in SAMPLE_REQUESTS} | {("default", "top_vendors"), (None, "anomalies")} <= found
    assert ("nothing", "monthly_trend") not in found
