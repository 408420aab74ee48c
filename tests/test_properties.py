"""Random small tables (generated, not real data): attribution equals the brute-force definition.

The generated data is dense in exactly what makes attribution hard: one hot
client with many leads, same-day ties, leads after purchases, zero and null
amounts, repeated rows and ad keys that appear twice.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adfunnel.operators import attribution as attr
from adfunnel.operators import diagnostics
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.dedup import latest_record
from adfunnel.operators.matching import matched_leads
from adfunnel.operators.report import campaign_report
from adfunnel.plans.reference_sql import REFERENCE_SQL
from adfunnel.schemas import ADS_SCHEMA, LEADS_SCHEMA, PURCHASES_SCHEMA
from adfunnel.streaming import upsert
from adfunnel.streaming.batch_log import BatchLog
from compare import diff_multisets, rows_of_duckdb, rows_of_spark

DAY0 = dt.date(2023, 1, 25)
LOADED = dt.datetime(2024, 1, 1)
days = st.integers(min_value=0, max_value=40).map(lambda d: DAY0 + dt.timedelta(days=d))
clients = st.sampled_from(["C1", "C1", "C1", "C2", "C3", None])
campaigns = st.sampled_from(["101", "102"])
contents = st.sampled_from(["1", "2"])
amounts = st.sampled_from([Decimal("0.00"), None, Decimal("-5.00"), Decimal("10.00"), Decimal("20.50")])

ad_rows = st.lists(
    st.tuples(days, campaigns, contents, st.integers(0, 9), st.sampled_from([Decimal("0.00"), Decimal("3.10")])),
    min_size=1,
    max_size=25,
)
lead_rows = st.lists(
    st.tuples(days, st.integers(0, 15).map(lambda i: f"L{i:02d}"), campaigns, contents, clients),
    min_size=1,
    max_size=30,
)
purchase_rows = st.lists(
    st.tuples(days, st.integers(0, 12).map(lambda i: f"P{i:02d}"), clients, amounts), max_size=25
)


def _frames(spark, ads, leads, purchases):
    a = [(d, "yandex", "cpc", c, k, None, n, m, LOADED) for d, c, k, n, m in ads]
    lead_ids = {}
    l_ = []
    for d, lid, c, k, cl in leads:
        # One lead id belongs to one client and day, as in the real data; repeats are re-sends.
        d, c, k, cl = lead_ids.setdefault(lid, (d, c, k, cl))
        l_.append((d, lid, "yandex", "cpc", c, k, None, cl, LOADED))
    pids = {}
    p = []
    for d, pid, cl, amt in purchases:
        d, cl, amt = pids.setdefault(pid, (d, cl, amt))
        p.append((d, pid, cl, amt, LOADED))
    return (
        spark.createDataFrame(a, ADS_SCHEMA),
        spark.createDataFrame(l_, LEADS_SCHEMA),
        spark.createDataFrame(p, PURCHASES_SCHEMA),
    )


def _duck(ads, leads, purchases):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name, df in (("ads", ads), ("leads", leads), ("purchases", purchases)):
        pdf = df.toPandas()
        con.register(f"{name}_src", pdf)
        casts = ", ".join(
            f"CAST({f.name} AS {'DECIMAL(18,2)' if f.dataType.simpleString().startswith('decimal') else f.dataType.simpleString().replace('string', 'VARCHAR').replace('timestamp', 'TIMESTAMPTZ')}) AS {f.name}"
            for f in df.schema.fields
        )
        con.execute(f"CREATE VIEW {name} AS SELECT {casts} FROM {name}_src")
    return con


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ad_rows, lead_rows, purchase_rows)
def test_attribution_equals_definition(spark, ads, leads, purchases):
    a, l_, p = _frames(spark, ads, leads, purchases)
    con = _duck(a, l_, p)
    matched = matched_leads(a, clean_leads(l_))
    for name, mode in (("attribute_purchases", "min_gap"), ("attribute_purchases_nearest_prior", "nearest_prior")):
        got = rows_of_spark(attr.attribute_purchases(matched, p, 15, mode))
        _, want = rows_of_duckdb(con, REFERENCE_SQL[name])
        problem = diff_multisets(got, want)
        assert not problem, f"{mode}: {problem}"
        ids = [r[0] for r in got]
        assert len(ids) == len(set(ids)), "a purchase attributed twice"
        leads_used = [(r[1], r[2]) for r in got]
        assert len(leads_used) == len(set(leads_used)), "a lead attributed twice"
        assert all(0 <= r[-1] <= 15 for r in got)
    got = rows_of_spark(campaign_report(a, l_, p))
    _, want = rows_of_duckdb(con, REFERENCE_SQL["campaign_report"])
    assert not diff_multisets(got, want)


def test_result_ignores_partitioning(spark, sf0001):
    from adfunnel.session import read_tables

    ads, leads, purchases = read_tables(spark, sf0001, "ads", "leads", "purchases")
    base = rows_of_spark(campaign_report(ads, leads, purchases))
    shuffled = campaign_report(
        ads.repartition(7), leads.repartition(13, "lead_id"), purchases.repartition(3)
    )
    assert not diff_multisets(rows_of_spark(shuffled), base)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ad_rows, lead_rows, purchase_rows)
def test_diagnostics_equal_definition(spark, ads, leads, purchases):
    a, l_, p = _frames(spark, ads, leads, purchases)
    con = _duck(a, l_, p)
    matched = matched_leads(a, clean_leads(l_))
    jobs = {
        "unmatched_leads_by_reason": diagnostics.unmatched_leads_by_reason(a, clean_leads(l_)),
        "client_placeholder_report": diagnostics.client_placeholder_report(a, l_, p),
        "sales_by_purchase_month": diagnostics.sales_by_purchase_month(
            attr.attribute_purchases(matched, p)
        ),
    }
    for name, df in jobs.items():
        cols, want = rows_of_duckdb(con, REFERENCE_SQL[name])
        assert df.columns == cols
        problem = diff_multisets(rows_of_spark(df), want)
        assert not problem, f"{name}: {problem}"


upsert_batches = st.lists(
    st.lists(
        st.tuples(
            st.integers(0, 6).map(lambda i: f"L{i}"),
            st.one_of(st.none(), st.integers(0, 90).map(lambda d: DAY0 + dt.timedelta(days=d))),
            st.sampled_from(["A", "B", None]),
            st.integers(0, 3),
        ),
        max_size=6,
    ),
    min_size=1,
    max_size=3,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(upsert_batches)
def test_month_partitioned_upsert_equals_latest_record(spark, tmp_path_factory, batches):
    root = str(tmp_path_factory.mktemp("upsert"))
    log = BatchLog(spark, root)
    everything = []
    for bid, rows in enumerate(batches):
        # Generated lead versions: ids recur across batches with other days and clients.
        recs = [
            (day, lid, "yandex", None, None, None, None, client, LOADED + dt.timedelta(hours=bid * 10 + h))
            for lid, day, client, h in rows
        ]
        everything += recs
        batch = spark.createDataFrame(recs, LEADS_SCHEMA)
        upsert.merge_batch(log, batch, bid, "lead_id", LEADS_SCHEMA, "lead_created_at")
    got = rows_of_spark(upsert.current_table(spark, root, LEADS_SCHEMA))
    want = rows_of_spark(latest_record(spark.createDataFrame(everything, LEADS_SCHEMA), "lead_id"))
    assert not diff_multisets(got, want)
