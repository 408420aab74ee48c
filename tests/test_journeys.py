"""Paths, payback and restated months on a few made-up clients, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from adfunnel.operators.diagnostics import placeholder_clients
from adfunnel.operators.dedup import latest_record
from adfunnel.operators.journeys import campaign_payback, conversion_paths
from adfunnel.operators.restatement import month_close_restatement, record_versions
from adfunnel.schemas import ADS_SCHEMA, LEADS_SCHEMA, PURCHASES_SCHEMA


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def ads(spark, *rows):
    """(day, campaign, cost, load time)"""
    return spark.createDataFrame([(day(d), "yandex", "cpc", c, "1", None, 1, Decimal(m), at(t)) for d, c, m, t in rows], ADS_SCHEMA)


def leads(spark, *rows):
    """(day, lead, source, campaign, client, load time)"""
    return spark.createDataFrame([(day(d), i, s, "cpc", c, "1", None, who, at(t)) for d, i, s, c, who, t in rows], LEADS_SCHEMA)


def purchases(spark, *rows):
    """(day, purchase, client, amount, load time)"""
    return spark.createDataFrame([(day(d), i, who, None if m is None else Decimal(m), at(t)) for d, i, who, m, t in rows], PURCHASES_SCHEMA)


def figures(df) -> dict:
    return {(r[0], r[3]): tuple(int(v) for v in r[4:]) for r in df.collect()}


SPEND = [("2023-01-10", "101", "100", "2023-01-11"), ("2023-02-03", "102", "50", "2023-02-04")]


def test_a_later_lead_voids_a_closed_sale(spark):
    # January closes on 11 February; the lead of 3 February loads a day too late for it
    found = month_close_restatement(
        ads(spark, *SPEND, ("2023-01-10", "101", "7", "2023-02-11")),
        leads(
            spark,
            ("2023-01-10", "L1", "yandex", "101", "C1", "2023-01-10"),
            ("2023-02-03", "L2", "yandex", "102", "C1", "2023-02-12"),
            ("2023-01-10", "L3", "yandex", "101", "C2", "2023-01-10"),
        ),
        purchases(
            spark,
            ("2023-01-20", "P1", "C1", "500", "2023-01-21"),
            ("2023-01-12", "P2", "C2", "30", "2023-02-10T23:59:59"),
        ),
    )
    assert figures(found) == {("2023-01", "101"): (100, 2, 2, 530, 107, 2, 1, 30), ("2023-02", "102"): (50, 1, 0, 0, 50, 1, 0, 0)}


def test_newer_versions_replace_records_after_the_closing(spark):
    found = month_close_restatement(
        ads(spark, SPEND[0], ("2023-01-10", "103", "9", "2023-03-01")),
        leads(
            spark,
            ("2023-01-10", "L1", "yandex", "101", "C1", "2023-01-10"),
            ("2023-01-10", "L1", "yandex", "103", "C1", "2023-02-11"),
            ("2023-01-10", "L1", "yandex", "103", "C1", "2023-02-11"),
        ),
        purchases(spark, ("2023-01-20", "P1", "C1", "5", "2023-01-21"), ("2023-01-20", "P1", "C1", "6", "2023-03-01")),
    )
    assert figures(found) == {("2023-01", "101"): (100, 1, 1, 5, 100, 0, 0, 0), ("2023-01", "103"): (0, 0, 0, 0, 9, 1, 1, 6)}


def test_paths_keep_order_repeats_and_spelling(spark):
    found = conversion_paths(
        leads(
            spark,
            ("2023-01-05", "L2", "vk", "1", "C1", "2023-01-05"),
            ("2023-01-05", "L10", "Yandex ", "1", "C1", "2023-01-05"),
            ("2023-01-20", "L3", "vk", "1", "C1", "2023-01-20"),
            ("2023-01-20", "L3", "vk", "1", "C1", "2023-01-21"),
            ("2023-01-04", "L4", "vk", "1", "C1", "2023-01-04"),
            ("2023-01-21", "L5", "vk", "1", "C1", "2023-01-21"),
            ("2023-01-20", "L6", None, "1", "C1", "2023-01-20"),
            ("2023-01-20", "L7", "vk", "1", None, "2023-01-20"),
        ),
        purchases(
            spark,
            ("2023-01-20", "P1", "C1", "10", "2023-01-20"),
            ("2023-01-20", "P1", "C1", "10", "2023-01-22"),
            ("2023-01-20", "P2", "C1", None, "2023-01-20"),
            ("2023-01-20", "P3", "C1", "0", "2023-01-20"),
            ("2023-01-20", "P4", None, "-4", "2023-01-20"),
            ("2023-01-20", "P5", "C2", "3", "2023-01-20"),
        ),
    )
    assert sorted((r["path"], r["n_purchases"], r["n_clients"], int(r["revenue"])) for r in found.collect()) == [
        ([], 2, 1, -1),
        (["Yandex ", "vk", "vk"], 2, 1, 10),
    ]


def test_a_hot_client_is_spread_over_tasks(spark):
    start = dt.date(2023, 1, 1)
    days = [str(start + dt.timedelta(days=i)) for i in range(300)]
    found = conversion_paths(
        leads(spark, *[(d, f"L{i}", f"s{i}", "1", "C1", d) for i, d in enumerate(days)]),
        purchases(spark, *[(d, f"P{i}", "C1", "1", d) for i, d in enumerate(days)]),
    )
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joined) == 1 and "stretch" in joined[0]
    assert found.count() == 300 and max(len(r["path"]) for r in found.collect()) == 16


def test_payback_counts_refunds_and_clients_who_never_buy(spark):
    found = campaign_payback(
        ads(spark, *SPEND),
        leads(
            spark,
            ("2023-01-10", "L1", "yandex", "101", "C1", "2023-01-10"),
            ("2023-02-03", "L2", "yandex", "102", "C1", "2023-02-03"),
            ("2023-01-10", "L3", "yandex", "101", "C2", "2023-01-10"),
        ),
        purchases(
            spark,
            ("2023-01-09", "P0", "C1", "99", "2023-01-09"),
            ("2023-01-10", "P1", "C1", "10", "2023-01-10"),
            ("2023-04-01", "P2", "C1", "40", "2023-04-01"),
            ("2023-04-30", "P3", "C1", "-5", "2023-04-30"),
            ("2023-05-01", "P4", "C1", "0", "2023-05-01"),
            ("2024-01-01", "P5", "C1", None, "2024-01-01"),
        ),
    )
    rows = sorted((r[0], r["months_since"], *(int(v) for v in r[5:])) for r in found.collect())
    assert rows == [
        ("2023-01", 0, 100, 2, 1, 1, 10, 10),
        ("2023-01", 3, 100, 2, 1, 2, 35, 45),
        ("2023-01", 12, 100, 2, 1, 1, 0, 45),
        ("2023-02", 0, 50, 0, 0, 0, 0, 0),
    ]


def test_placeholders_are_measured_against_all_leads(spark):
    own = [("2023-01-01", f"L{i}", "vk", "1", "C1" if i < 5 else None, "2023-01-01") for i in range(100)]
    table = leads(spark, *own, *own[:3])
    assert [tuple(r) for r in placeholder_clients(table).collect()] == [("C1", 5, 0.05)]
    assert placeholder_clients(table, 0.051).count() == placeholder_clients(table.limit(0)).count() == 0


def test_empty_tables(spark):
    a, l, p = ads(spark, *SPEND).limit(0), leads(spark).limit(0), purchases(spark).limit(0)
    assert month_close_restatement(a, l, p).count() == campaign_payback(a, l, p).count() == conversion_paths(l, p).count() == 0


def test_the_latest_of_all_versions_is_the_latest_record(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, None), ("b", 3, "z"), ("b", 3, "z"), ("c", None, "u"), ("c", None, "v"), (None, 4, "w"), (None, 5, "w")]
    records = spark.createDataFrame(rows, "id string, loaded_at int, value string")
    latest = record_versions(records, "id").where("latest").select(records.columns)
    assert sorted(latest.collect(), key=str) == sorted(latest_record(records, "id").collect(), key=str)
