"""Zip ingest on archives built in the test (all content made up), with dirty lines on purpose."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest

from adfunnel.operators.accounts import per_account_report
from adfunnel.operators.report import campaign_report
from adfunnel.schemas import ARCHIVES_SCHEMA
from adfunnel.sources import archives as arc

ADS_CSV = (
    "﻿created_at,d_utm_source,d_utm_medium,d_utm_campaign,d_utm_content,m_clicks,m_cost\r\n"
    "2023-01-05,yandex,cpc,101.0,1.0,10,100.50\r\n"
    "2023-01-06,yandex,cpc,101,1,5,NA\r\n"
    "\r\n"
    "31.02.2023,yandex,cpc,101,1,5,1.00\r\n"
    "2023-01-07,yandex,cpc,101,1,5\r\n"
    "2023-01-08,yandex,cpc,101,1,5,1.005\r\n"
    "garbage;line;with;semicolons\r\n"
)
LEADS_CSV = (
    "lead_created_at,lead_id,d_lead_utm_source,d_lead_utm_medium,d_lead_utm_campaign,"
    "d_lead_utm_content,d_lead_utm_term,client_id\n"
    '2023-01-05,7.0,yandex,cpc,101.0,1,"массаж, спа",40.0\n'
    "2023-01-05,8,Yandex ,cpc,101,1,NA,41\n"
)
PURCHASES_CSV = (
    "purchase_created_at,purchase_id,client_id,m_purchase_amount\n"
    "2023-01-09,900,40,2500.00\n"
    "2023-01-10,901,40\n"
)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, text.encode("utf-8"))
    return buf.getvalue()


@pytest.fixture(scope="module")
def uploads(spark):
    good = _zip({"ads.csv": ADS_CSV, "leads.csv": LEADS_CSV, "purchases.csv": PURCHASES_CSV})
    nested = _zip(
        {
            "export/": "",
            "export/ads.csv": ADS_CSV,
            "export/leads.csv": LEADS_CSV,
            "export/purchases.csv": PURCHASES_CSV,
            "notes.txt": "exported by hand\r\n",
        }
    )
    truncated = good[: len(good) // 2]
    at = dt.datetime(2023, 2, 1)
    rows = [
        (1, "a.zip", at, bytearray(good)),
        (2, "b.zip", at, bytearray(nested)),
        (3, "c.zip", at, bytearray(truncated)),
        (4, "d.zip", at, bytearray(b"not a zip at all")),
    ]
    return spark.createDataFrame(rows, ARCHIVES_SCHEMA)


@pytest.fixture(scope="module")
def parsed(uploads):
    return arc.parse_archives(uploads).cache()


def test_ads_rows(parsed):
    got = sorted(tuple(r) for r in arc.ads_rows(parsed).filter("archive_id = 1").collect())
    assert got == [
        (1, 2, dt.date(2023, 1, 5), "yandex", "cpc", "101", "1", 10, Decimal("100.50")),
        (1, 3, dt.date(2023, 1, 6), "yandex", "cpc", "101", "1", 5, None),
    ]


def test_rejects(parsed):
    got = sorted(
        (r.archive_id, r.member, r.line_no, r.reason, r.raw_line)
        for r in arc.reject_rows(parsed).collect()
    )
    for aid, member in ((1, "ads.csv"), (2, "export/ads.csv")):
        assert (aid, member, 5, "bad_value", "31.02.2023,yandex,cpc,101,1,5,1.00") in got
        assert (aid, member, 6, "field_count", "2023-01-07,yandex,cpc,101,1,5") in got
        assert (aid, member, 7, "bad_value", "2023-01-08,yandex,cpc,101,1,5,1.005") in got
        assert (aid, member, 8, "field_count", "garbage;line;with;semicolons") in got
    assert (3, None, None, "unreadable_archive", None) in got
    assert (4, None, None, "unreadable_archive", None) in got
    purchases_rejects = [g for g in got if g[1] == "purchases.csv"]
    assert purchases_rejects == [(1, "purchases.csv", 3, "field_count", "2023-01-10,901,40")]


def test_leads_keep_text_and_normalise_ids(parsed):
    rows = {r.lead_id: r for r in arc.leads_rows(parsed).filter("archive_id = 1").collect()}
    assert rows["7"].client_id == "40"
    assert rows["7"].d_lead_utm_campaign == "101.0"
    assert rows["7"].d_lead_utm_term == "массаж, спа"
    assert rows["8"].d_lead_utm_source == "Yandex "
    assert rows["8"].d_lead_utm_term is None


def test_members(parsed):
    got = sorted((r.archive_id, r.member_name, r.size_bytes) for r in arc.member_rows(parsed).collect())
    names = [(a, n) for a, n, _ in got]
    assert (2, "notes.txt") in names and (2, "export/ads.csv") in names
    assert all(a in (1, 2) for a, _ in names)
    assert not any(n.endswith("/") for _, n in names)
    assert dict(((a, n), s) for a, n, s in got)[(1, "ads.csv")] == len(ADS_CSV.encode("utf-8"))


def test_per_account_report_equals_one_archive_at_a_time(parsed):
    ads, leads, purchases = arc.ads_rows(parsed), arc.leads_rows(parsed), arc.purchases_rows(parsed)
    together = sorted(tuple(r) for r in per_account_report(ads, leads, purchases).collect())
    one_by_one = []
    for aid in (1, 2):
        f = f"archive_id = {aid}"
        from adfunnel.functions.expressions import normalize_id

        lf = leads.filter(f).withColumn("d_lead_utm_campaign", normalize_id("d_lead_utm_campaign"))
        r = campaign_report(ads.filter(f), lf, purchases.filter(f))
        one_by_one += [(aid, *tuple(x)) for x in r.collect()]
    assert together == sorted(one_by_one)
    # Lead 7 (campaign written 101.0) matches the ad of campaign 101 and its client buys 4 days later.
    row = [t for t in together if t[0] == 1][0]
    assert row[1:5] == ("2023-01", "yandex", "cpc", "101")
    assert row[7:10] == (1, 1, Decimal("2500.00"))


def test_long_fields_and_lone_carriage_returns_are_kept(spark):
    term = "спа " * 50_000
    leads = LEADS_CSV + f'2023-01-05,9,yandex,cpc,101,1,{term},42\n2023-01-05,10,yandex,cpc,101,1,"a\rb ""c""",43\n2023-01-05,11,yandex,cpc,101,1,a\rb,44\n'
    rows = {r["lead_id"]: r for r in arc.parse_archive(1, _zip({"leads.csv": leads})) if r["kind"] == "leads"}
    assert rows["9"]["d_lead_utm_term"] == term
    assert rows["10"]["d_lead_utm_term"] == 'a\rb "c"'
    assert rows["11"]["d_lead_utm_term"] == "a\rb"


def test_one_damaged_member_costs_no_other():
    content = bytearray(_zip({"ads.csv": ADS_CSV * 50, "purchases.csv": PURCHASES_CSV}))
    at = content.index(b"ads.csv") + 60
    content[at : at + 20] = b"\xff" * 20
    rows = list(arc.parse_archive(1, bytes(content)))
    assert [r["member"] for r in rows if r["kind"] == "member"] == ["ads.csv", "purchases.csv"]
    assert [(r["member"], r["reason"]) for r in rows if r["kind"] == "reject"] == [("ads.csv", "unreadable_member"), ("purchases.csv", "field_count")]
    assert [r["purchase_id"] for r in rows if r["kind"] == "purchases"] == ["900"]
    assert [r["kind"] for r in arc.parse_archive(1, bytes(content), ["member"])] == ["member", "member"]


def test_quotes():
    assert arc._split_fields('a,"b,c",,"d""e",') == ["a", "b,c", "", 'd"e', ""]
    assert arc._split_fields('a,b"c') == ["a", 'b"c']
    assert arc._split_fields('a,"b') is arc._split_fields('"a"b,c') is None
