"""The report and attribution rules on the hand-made data set in ``golden.py``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from adfunnel.functions.expressions import (
    day_gap_timestamps,
    normalize_id,
    normalize_numeric_id,
    return_on_ad_spend,
    round_half_even,
)
from adfunnel.operators import attribution as attr
from adfunnel.operators import profiling
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import (
    lead_purchase_pairs,
    match_leads_to_ads,
    matched_leads,
    time_order_violations,
)
from adfunnel.operators.report import campaign_report
from adfunnel.schemas import REPORT_KEY


@pytest.fixture(scope="module")
def gold(spark):
    return golden.tables(spark)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "mode, expected",
    [("min_gap", golden.REPORT_MIN_GAP), ("nearest_prior", golden.REPORT_NEAREST_PRIOR)],
)
def test_report_matches_expected(gold, mode, expected):
    ads, leads, purchases = gold
    got = _rows(campaign_report(ads, leads, purchases, mode=mode).orderBy(*REPORT_KEY))
    assert got == sorted(expected)


def test_attributed_pairs_min_gap(gold):
    ads, leads, purchases = gold
    matched = matched_leads(ads, clean_leads(leads))
    got = {
        (r.lead_id, r.purchase_id)
        for r in attr.attribute_purchases(matched, purchases, 15, "min_gap").collect()
    }
    # C02 at day 15 counts, C03 at day 16 does not; C05's later lead voids its sale;
    # C07's zero first purchase uses up the lead; C08 keeps one of two same-day leads.
    assert got == {
        ("L01", "P01"), ("L02", "P02"), ("L05", "P04"), ("L08", "P06"), ("L10", "P10"),
        ("L12", "P12"), ("L14", "P14"), ("L15", "P15"), ("L21", "P18"), ("L22", "P19"),
    }


def test_attributed_pairs_nearest_prior(gold):
    ads, leads, purchases = gold
    matched = matched_leads(ads, clean_leads(leads))
    got = {
        (r.lead_id, r.purchase_id)
        for r in attr.attribute_purchases(matched, purchases, 15, "nearest_prior").collect()
    }
    assert ("L06", "P05") in got and len(got) == 11


def test_stage_counts(gold):
    ads, leads, purchases = gold
    clean = clean_leads(leads)
    matched_rows = match_leads_to_ads(ads, clean)
    matched = matched_leads(ads, clean)
    assert clean.count() == 18
    assert matched_rows.count() == 17
    assert lead_purchase_pairs(matched_rows, purchases).count() == 22
    assert attr.lookback_join_min_gap(matched_rows, matched, purchases).count() == 16
    # One row per purchase with a lead 0-15 days before it.
    assert attr.lookback_join_nearest_prior(matched, purchases).count() == 15


def test_lead_after_purchase(gold):
    ads, leads, purchases = gold
    pairs = lead_purchase_pairs(match_leads_to_ads(ads, clean_leads(leads)), purchases)
    got = {(r.lead_id, r.purchase_id) for r in time_order_violations(pairs, "lead_created_at", "purchase_created_at").collect()}
    assert got == {("L07", "P05"), ("L13", "P13")}


def test_box_and_describe(gold):
    ads, _, purchases = gold
    cols = [("purchases", purchases, "m_purchase_amount"), ("ads", ads, "m_cost"), ("ads", ads, "m_clicks")]
    box = {(r.table_name, r.column_name): r for r in profiling.box_stats(cols).collect()}
    amt = box[("purchases", "m_purchase_amount")]
    assert (amt.q25, amt.q50, amt.q75) == (78.5, 300.0, 650.0)
    assert (amt.lower_whisker, amt.upper_whisker, amt.n_outliers) == (-40.0, 1000.0, 1)
    cost = box[("ads", "m_cost")]
    assert (cost.lower_whisker, cost.upper_whisker, cost.n_outliers) == (0.0, 100.0, 2)
    clicks = box[("ads", "m_clicks")]
    assert (clicks.q25, clicks.q50, clicks.q75, clicks.upper_whisker, clicks.n_outliers) == (3, 5, 8, 10, 1)
    desc = {r.column_name: r for r in profiling.describe_columns(cols).collect()}
    assert desc["m_purchase_amount"].n == 19
    assert round(desc["m_purchase_amount"].mean, 4) == 13493.4737
    assert round(desc["m_purchase_amount"].std, 4) == 57273.6791
    assert round(desc["m_cost"].std, 4) == 246.8524


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [(0.125, 56531453.0, "101.0", dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 11))],
        "x double, f double, t string, a timestamp, b timestamp",
    )
    r = df.select(
        round_half_even("x").alias("r"),
        normalize_numeric_id("f").alias("f"),
        normalize_id("t").alias("t"),
        day_gap_timestamps("b", "a").alias("g"),
    ).first()
    assert (r.r, r.f, r.t, r.g) == (0.12, "56531453", "101", -1)
    vals = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.675,)], "x double")
    assert [v[0] for v in vals.select(round_half_even("x")).collect()] == [0.12, 0.55, 1.01, 2.68]
    late = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp, b timestamp")
    assert late.select(day_gap_timestamps("b", "a")).first()[0] == 0


def test_key_uniqueness_counts_null_keys_once(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    row = profiling.key_uniqueness({"t": (df, ["a", "b"])}).first()
    assert (row.n_rows, row.n_keys) == (3, 2)


def test_zero_cost_campaign_sale_is_attributed_but_not_reported(gold):
    ads, leads, purchases = gold
    matched = matched_leads(ads, clean_leads(leads))
    a = attr.attribute_purchases(matched, purchases)
    assert a.filter(F.col("d_utm_campaign") == "104").count() == 1
    report = campaign_report(ads, leads, purchases)
    assert report.filter(F.col("d_utm_campaign") == "104").count() == 0


def test_null_amount_is_a_sale_with_zero_revenue(gold):
    ads, leads, purchases = gold
    feb = campaign_report(ads, leads, purchases).filter(F.col("ad_year_month") == "2022-02").first()
    assert (feb.n_sales, feb.revenue) == (1, Decimal("0.00"))


def test_ratio_of_large_amounts_does_not_tip_over_a_tie(spark):
    pairs = [("30000.01", "2000000.67", 0.01), ("0.25", "2.00", 0.12), ("5.45", "10.00", 0.55), ("2.03", "2.00", 1.01), ("5.35", "2.00", 2.68)]
    rows = spark.createDataFrame(pairs, "revenue string, cost string, want double")
    got = rows.select(return_on_ad_spend(F.col("revenue").cast("decimal(28,2)"), F.col("cost").cast("decimal(28,2)")).alias("got"), "want")
    assert all(r["got"] == r["want"] for r in got.collect())
