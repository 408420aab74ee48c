"""The report's physical plan: no pair explosion, no Python, no global window, filters at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from adfunnel.operators.report import campaign_report
from adfunnel.plans import queries
from adfunnel.session import read_tables


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "extended").split("== Physical Plan ==")[-1]


def _scans(df) -> list[str]:
    """The detail blocks of the Parquet scans in the formatted plan."""
    text = _explain(df, "formatted")
    return [b for b in re.split(r"\n(?=\(\d+\) )", text) if re.match(r"\(\d+\) Scan parquet", b)]


@pytest.mark.parametrize("mode", ["min_gap", "nearest_prior"])
def test_report_plan(spark, sf0001, mode):
    ads, leads, purchases = read_tables(spark, sf0001, "ads", "leads", "purchases")
    plan = _plan(campaign_report(ads, leads, purchases, mode=mode))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "InPandas", "InArrow"):
        assert bad not in plan, bad
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows, "the attribution should use a partitioned window"
    for line in windows:
        assert "], [], [" not in line, f"unpartitioned window: {line}"
    leads_scans = [b for b in _scans(campaign_report(ads, leads, purchases, mode=mode)) if "leads.parquet" in b]
    assert leads_scans
    for block in leads_scans:
        assert "IsNotNull(client_id)" in block and "EqualTo(d_lead_utm_source,yandex)" in block
        assert "d_lead_utm_term" not in block, "the term column should be pruned from the scan"


@pytest.mark.parametrize("name", ["unmatched_leads_by_reason", "client_placeholder_report", "sales_by_purchase_month"])
def test_diagnostic_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "InPandas", "InArrow"):
        assert bad not in plan, bad


def test_stage_counts_read_each_table_twice_at_most(spark, sf0001):
    scans = _scans(queries.stage_row_counts(spark, sf0001))
    for table in ("ads", "leads", "purchases"):
        assert 1 <= sum(f"/{table}.parquet" in scan for scan in scans) <= 2, scans
