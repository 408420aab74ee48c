"""Restored tags, search phrases and lead scores on a few made-up rows, and scores against the plain share of buyers."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from adfunnel.operators.lead_outcomes import lead_purchase_scores, search_phrase_sales
from adfunnel.operators.tag_repair import changed_leads, repair_lead_tags
from adfunnel.plans import queries
from adfunnel.schemas import LEADS_SCHEMA
from test_journeys import ads, at, day, leads, purchases

SCORE_FROM = dt.date(2024, 4, 1)


def tagged(spark, *rows):
    """(lead, source, medium, campaign, content), all on the day of the ads"""
    return spark.createDataFrame([(day("2023-01-10"), i, *tags, None, "C1", at("2023-01-10")) for i, *tags in rows], LEADS_SCHEMA)


def searched(spark, *rows):
    """(day, lead, term, client)"""
    return spark.createDataFrame([(day(d), i, "vk", "cpc", "1", "1", term, who, at("2024-01-01")) for d, i, term, who in rows], LEADS_SCHEMA)


def test_tags_come_back_from_the_only_ad_that_fits(spark):
    ran = ads(spark, ("2023-01-10", "101", "1", "2023-01-11"), ("2023-01-10", "102", "1", "2023-01-11"), ("2023-01-10", "101", "1", "2023-01-12"))
    own = tagged(
        spark,
        ("L1", "Yandex ", "cpc", "101", "1"),  # spelling
        ("L2", None, "{medium}", "102", " "),  # missing, macro, blank
        ("L3", "yandex", "cpc", None, "1"),  # two campaigns fit
        ("L4", None, None, None, None),
        ("L5", "yandex", "cpc", "101", "1"),
        ("L6", "vk", "cpc", "101", "1"),  # another source
    )
    repaired = repair_lead_tags(ran, own)
    assert repaired.count() == 6 and repaired.columns == [*own.columns, "n_changed"]
    found = {r[0]: tuple(r[3:]) for r in changed_leads(repaired).collect()}
    assert found == {"L1": ("yandex", "cpc", "101", "1", 1), "L2": ("yandex", "cpc", "102", "1", 3)}
    assert repair_lead_tags(ran.limit(0), own).where("n_changed > 0").count() == 0


def test_a_phrase_counts_each_lead_and_purchase_once(spark):
    found = search_phrase_sales(
        searched(
            spark,
            ("2023-01-01", "L1", "Nail  salon nail salon", "C1"),
            ("2023-01-05", "L2", "salon", "C1"),
            ("2023-01-05", "L3", "salon", None),
            ("2023-03-01", "L4", "  ", "C1"),
            *[("2023-01-05", f"M{i}", None, f"M{i}") for i in range(60)],
        ),
        purchases(
            spark,
            ("2023-01-06", "P1", "C1", "10", "2023-01-06"),
            ("2023-01-06", "P2", "C1", "-3", "2023-01-06"),
            ("2023-01-16", "P3", "C1", None, "2023-01-16"),
            ("2023-01-20", "P4", "C1", "100", "2023-01-20"),
            ("2023-01-05", "P5", "C1", "0", "2023-01-05"),
        ),
    )
    first_only = (1, 1, 3, 7)
    assert {r[0]: (*r[1:4], int(r[4])) for r in found.collect()} == {
        "nail": first_only,
        "salon": (3, 2, 4, 107),
        "nail salon": first_only,
        "salon nail": first_only,
        "nail salon nail": first_only,
        "salon nail salon": first_only,
    }


def test_scores_learn_from_earlier_leads_alone(spark):
    own = [("2024-01-10", f"A{i}", "vk" if i % 2 else "yandex", "1", f"A{i}", "2024-01-10") for i in range(400)]
    fresh = [("2024-04-01", "N1", "vk", "1", "N1", "2024-04-01"), ("2024-04-01", "N2", "yandex", "1", "N2", "2024-04-01"), ("2024-04-01", "N3", None, "1", "N3", "2024-04-01")]
    bought = [("2024-01-20", f"P{i}", f"A{i}", "5", "2024-01-20") for i in range(1, 400, 2)]
    later = [("2024-04-02", "Q", "N2", "5", "2024-04-02")]

    def scores(sales):
        found = lead_purchase_scores(leads(spark, *own, *fresh), purchases(spark, *sales), SCORE_FROM)
        return {r["lead_id"]: r["score"] for r in found.collect()}

    found = scores(bought)
    assert found["N1"] > 0.8 and found["N2"] < 0.2 and found["N3"] == pytest.approx(0.5)
    assert scores(bought + later) == found
    unknown = lead_purchase_scores(leads(spark, *fresh), purchases(spark, *later), SCORE_FROM, min_share=1.0)
    assert [r["score"] for r in unknown.collect()] == [0.5] * 3


def test_scores_are_no_worse_than_the_share_of_buyers_by_source(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.register("scores", queries.lead_purchase_scores(spark, tables).toPandas())
    con.execute(f"CREATE VIEW purchases AS FROM read_parquet('{tables}/purchases.parquet') WHERE m_purchase_amount IS DISTINCT FROM 0")
    con.execute(f"CREATE VIEW leads AS SELECT DISTINCT ON (lead_id) * FROM read_parquet('{tables}/leads.parquet') ORDER BY lead_id, loaded_at DESC")
    n, loss, plain = con.execute("""
        WITH big AS (SELECT client_id FROM leads GROUP BY client_id HAVING count(*) >= 0.05 * (SELECT count(*) FROM leads)),
        known AS (
          SELECT *, EXISTS (FROM purchases p WHERE p.client_id = l.client_id AND p.purchase_created_at - l.lead_created_at BETWEEN 0 AND 15)::INT AS buys
          FROM leads l WHERE lead_created_at IS NOT NULL AND client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM big WHERE client_id IS NOT NULL)
        ), earlier AS (FROM known WHERE lead_created_at < DATE '2024-04-01' - 15),
        shares AS (SELECT d_lead_utm_source, avg(buys) AS share FROM earlier GROUP BY ALL),
        both_ways AS (
          SELECT k.buys, s.score, greatest(1e-6, least(1 - 1e-6, coalesce(share, (SELECT avg(buys) FROM earlier)))) AS guess
          FROM scores s JOIN known k USING (lead_id) LEFT JOIN shares h ON k.d_lead_utm_source IS NOT DISTINCT FROM h.d_lead_utm_source
        )
        SELECT count(*), -avg(ln(CASE WHEN buys = 1 THEN score ELSE 1 - score END)), -avg(ln(CASE WHEN buys = 1 THEN guess ELSE 1 - guess END)) FROM both_ways
    """).fetchone()
    assert n > 2000 and loss < 1.01 * plain, (n, loss, plain)
