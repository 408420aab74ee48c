"""The diagnostic jobs on small hand-built tables, and their invariants on the given tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from adfunnel.operators import attribution as attr
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.diagnostics import (
    client_placeholder_report,
    placeholder_clients,
    sales_by_purchase_month,
    unmatched_leads_by_reason,
)
from adfunnel.operators.matching import matched_leads
from adfunnel.operators.report import campaign_report
from adfunnel.schemas import ADS_SCHEMA, LEADS_SCHEMA
from adfunnel.session import read_tables

# Every ad, lead and purchase row built in this module is made up for the tests.
D = dt.date
LOADED = dt.datetime(2024, 1, 1)


def _ad(day, medium, campaign, content, cost="10.00"):
    return (day, "yandex", medium, campaign, content, None, 1, Decimal(cost), LOADED)


def _lead(lead_id, day, medium, campaign, content, client="c1"):
    return (day, lead_id, "yandex", medium, campaign, content, None, client, LOADED)


def test_unmatched_reasons(spark):
    ads = spark.createDataFrame(
        [
            _ad(D(2023, 3, 1), "cpc", "100", "1"),
            _ad(D(2023, 3, 1), "cpc", "100", "1"),  # a re-delivered row must not double counts
            _ad(D(2023, 3, 2), "cpm", "200", "5"),
        ],
        ADS_SCHEMA,
    )
    leads = spark.createDataFrame(
        [
            _lead("L1", D(2023, 3, 1), "cpc", "100", "1"),  # matched: not listed
            _lead("L2", D(2023, 3, 9), "cpc", "100", "1"),  # no ad that day
            _lead("L3", None, "cpc", "100", "1"),  # no day at all
            _lead("L4", D(2023, 3, 1), "cpm", "100", "1"),  # day ok, medium not
            _lead("L5", D(2023, 3, 1), "cpc", "999", "1"),  # medium ok, campaign not
            _lead("L6", D(2023, 3, 1), "cpc", "100", "7"),  # campaign ok, content not
            _lead("L6", D(2023, 3, 1), "cpc", "100", "7"),  # the same lead sent again
            _lead("L7", D(2023, 3, 2), "cpc", "100", "1"),  # the ad is a day earlier
        ],
        LEADS_SCHEMA,
    )
    got = {
        (r.lead_year_month, r.reason): (r.n_rows, r.n_leads, r.n_day_before)
        for r in unmatched_leads_by_reason(ads, clean_leads(leads)).collect()
    }
    assert got == {
        ("2023-03", "day"): (1, 1, 0),
        (None, "day"): (1, 1, 0),
        ("2023-03", "medium"): (2, 2, 1),
        ("2023-03", "campaign"): (1, 1, 0),
        ("2023-03", "content"): (2, 1, 0),
    }


def test_placeholder_clients_bounded_and_exact(spark):
    rows = [_lead(f"P{i}", D(2023, 1, 1), "cpc", "1", "1", "0") for i in range(6)]
    rows += [_lead(f"A{i}", D(2023, 1, 1), "cpc", "1", "1", f"a{i}") for i in range(13)]
    rows += [_lead("P0", D(2023, 1, 1), "cpc", "1", "1", "0")]  # a copy is one lead
    rows += [_lead("N1", D(2023, 1, 1), "cpc", "1", "1", None)]  # no client, but a lead
    leads = spark.createDataFrame(rows, LEADS_SCHEMA)
    # 6 of 20 leads is 30%: "0" qualifies at 0.3, nobody at 0.31; a 5% cut lets each
    # single-lead client in as well.
    assert [r.client_id for r in placeholder_clients(leads, 0.3).collect()] == ["0"]
    assert placeholder_clients(leads, 0.31).count() == 0
    assert placeholder_clients(leads, 0.05).count() == 14


def test_placeholder_report_splits_the_report(spark, sf0001):
    ads, leads, purchases = read_tables(spark, sf0001, "ads", "leads", "purchases")
    split = client_placeholder_report(ads, leads, purchases)
    plain = campaign_report(ads, leads, purchases)
    key = ["ad_year_month", "d_utm_source", "d_utm_medium", "d_utm_campaign"]
    common = ["clicks", "ad_cost", "n_leads", "n_sales", "revenue", "cpl", "roas"]
    left = sorted(tuple(r) for r in split.select(*key, *common).collect())
    right = sorted(tuple(r) for r in plain.select(*key, *common).collect())
    assert left == right
    bad = split.filter(
        (F.col("n_leads_placeholder") > F.col("n_leads"))
        | (F.col("n_sales_placeholder") > F.col("n_sales"))
    )
    assert bad.count() == 0


def test_purchase_month_totals_agree(spark, sf0001):
    ads, leads, purchases = read_tables(spark, sf0001, "ads", "leads", "purchases")
    attributed = attr.attribute_purchases(matched_leads(ads, clean_leads(leads)), purchases)
    t = sales_by_purchase_month(attributed).agg(
        F.sum("n_sales_ad_month").alias("a"),
        F.sum("n_sales_purchase_month").alias("p"),
        F.sum("revenue_ad_month").alias("ra"),
        F.sum("revenue_purchase_month").alias("rp"),
    ).first()
    assert t.a == t.p and t.ra == t.rp
    assert t.a == attributed.select("purchase_id").distinct().count()


def test_purchase_month_shift(spark):
    schema = (
        "purchase_id string, client_id string, lead_id string, purchase_created_at date, "
        "lead_created_at date, m_purchase_amount decimal(18,2), ad_year_month string, "
        "d_utm_source string, d_utm_medium string, d_utm_campaign string, d_utm_content string, "
        "day_gap int"
    )
    rows = [
        ("p1", "c", "l1", D(2023, 2, 3), D(2023, 1, 30), Decimal("5.00"), "2023-01", "y", "m", "k", "x", 4),
        ("p2", "c", "l2", D(2023, 1, 31), D(2023, 1, 30), None, "2023-01", "y", "m", "k", "x", 1),
    ]
    got = {tuple(r[:4]): tuple(r[4:]) for r in sales_by_purchase_month(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("2023-01", "y", "m", "k"): (2, Decimal("5.00"), 1, Decimal("0.00")),
        ("2023-02", "y", "m", "k"): (0, Decimal("0.00"), 1, Decimal("5.00")),
    }
