"""Streaming jobs on the hand-made data set, delivered in load batches built by the test."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import golden
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import matched_leads
from adfunnel.operators.report import campaign_report, leads_by_campaign
from adfunnel.schemas import ADS_SCHEMA, LEADS_SCHEMA, PURCHASES_SCHEMA, REPORT_COLUMNS
from adfunnel.streaming import leads_stream, report_refresh, upsert
from adfunnel.streaming.batch_log import BatchLog


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(df, folder, batch):
    df.coalesce(1).write.parquet(os.path.join(folder, f"batch={batch:04d}"))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(folder, "*", "*.parquet")
    )


@pytest.fixture(scope="module")
def gold(spark):
    return golden.tables(spark)


def test_leads_stream_survives_restart(spark, gold, tmp_path):
    ads, leads, _ = gold
    root = str(tmp_path)
    # Leads arrive before their ads: the first run sees leads only.
    _land(leads, os.path.join(root, "leads"), 0)
    _land(ads.limit(0), os.path.join(root, "ads"), 0)
    for run in range(2):
        if run == 1:
            _land(ads, os.path.join(root, "ads"), 1)
        q = leads_stream.start(
            spark,
            _stream(spark, os.path.join(root, "ads"), ADS_SCHEMA),
            _stream(spark, os.path.join(root, "leads"), LEADS_SCHEMA),
            os.path.join(root, "state"),
            os.path.join(root, "checkpoint"),
            compact_every=1,
        )
        q.awaitTermination()
        if run == 0:
            assert leads_stream.leads_by_campaign(spark, os.path.join(root, "state")).count() == 0
    got = _rows(leads_stream.leads_by_campaign(spark, os.path.join(root, "state")))
    want = _rows(leads_by_campaign(matched_leads(ads, clean_leads(leads))))
    assert got == want
    # Compacted after every batch: each state read starts from one compacted output.
    log = BatchLog(spark, os.path.join(root, "state"))
    assert all("__compacted" in p for p in log._paths("pairs"))


def test_replayed_batch_is_skipped(spark, gold, tmp_path):
    ads, leads, _ = gold
    log = BatchLog(spark, str(tmp_path))
    batch = leads_stream.tag_streams(
        ads.select(*ADS_SCHEMA.fieldNames()[:5]), leads.select("lead_created_at", "d_lead_utm_source",
        "d_lead_utm_medium", "d_lead_utm_campaign", "d_lead_utm_content", "lead_id", "client_id")
    )
    leads_stream._step(log, batch, 0, ["yandex"])
    leads_stream._step(log, batch, 0, ["yandex"])
    assert log._log().count() == 3
    got = _rows(leads_stream.leads_by_campaign(spark, str(tmp_path)))
    assert got == _rows(leads_by_campaign(matched_leads(ads, clean_leads(leads))))


def test_upsert_keeps_latest(spark, tmp_path):
    # Made-up lead records: L1 is re-sent later with a client filled in.
    old = spark.createDataFrame(
        [(None, "L1", "yandex", None, None, None, None, None, dt.datetime(2024, 1, 1)),
         (None, "L2", "vk", None, None, None, None, None, dt.datetime(2024, 1, 1))],
        LEADS_SCHEMA,
    )
    new = spark.createDataFrame(
        [(None, "L1", "yandex", None, None, None, None, "C9", dt.datetime(2024, 1, 2))],
        LEADS_SCHEMA,
    )
    merged = {r.lead_id: r.client_id for r in upsert.merge_by_key(old, new, "lead_id").collect()}
    assert merged == {"L1": "C9", "L2": None}


def test_month_partitioned_upsert_rewrites_only_touched_months(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)

    def lead(lead_id, day, client, loaded):
        # Made-up lead records for the merge.
        return (day, lead_id, "yandex", None, None, None, None, client, loaded)

    first = [
        lead("L1", dt.date(2023, 1, 5), "a", t0),
        lead("L2", dt.date(2023, 2, 5), "b", t0),
        lead("L3", None, "c", t0),
    ]
    upsert.merge_batch(log, spark.createDataFrame(first, LEADS_SCHEMA), 0, "lead_id", LEADS_SCHEMA, "lead_created_at")
    # L1 comes again with another day (it moves to March), L4 is new in March,
    # and the undated L3 is updated.
    second = [
        lead("L1", dt.date(2023, 3, 1), "a2", t1),
        lead("L4", dt.date(2023, 3, 2), "d", t1),
        lead("L3", None, "c2", t1),
    ]
    batch = spark.createDataFrame(second, LEADS_SCHEMA)
    upsert.merge_batch(log, batch, 1, "lead_id", LEADS_SCHEMA, "lead_created_at")
    upsert.merge_batch(log, batch, 1, "lead_id", LEADS_SCHEMA, "lead_created_at")  # a replay
    upsert.merge_batch(
        log, spark.createDataFrame([lead("L2", dt.date(2023, 2, 5), "b", t0)], LEADS_SCHEMA),
        2, "lead_id", LEADS_SCHEMA, "lead_created_at",
    )  # an older copy of L2 changes nothing
    got = sorted(
        (r.lead_id, r.client_id, r.lead_created_at)
        for r in upsert.current_table(spark, str(tmp_path), LEADS_SCHEMA).collect()
    )
    assert got == [
        ("L1", "a2", dt.date(2023, 3, 1)),
        ("L2", "b", dt.date(2023, 2, 5)),
        ("L3", "c2", None),
        ("L4", "d", dt.date(2023, 3, 2)),
    ]
    months = {
        (r.batch_id, r.part_month)
        for r in log.appended(upsert.MANIFEST, upsert._MANIFEST_SCHEMA).collect()
    }
    # Batch 1 rewrote January (the old L1), March and the undated rows, not February.
    assert {m for b, m in months if b == 1} == {"2023-01", "2023-03", None}
    assert {m for b, m in months if b == 2} == {"2023-02"}


def test_report_refresh_lets_a_late_lead_void_a_sale(spark, gold, tmp_path):
    ads, leads, purchases = gold
    root = str(tmp_path)
    late = leads.filter(F.col("lead_id") == "L07")
    _land(ads, os.path.join(root, "ads"), 0)
    _land(leads.filter(F.col("lead_id") != "L07"), os.path.join(root, "leads"), 0)
    _land(purchases, os.path.join(root, "purchases"), 0)
    _land(late, os.path.join(root, "leads"), 1)
    q = report_refresh.start(
        spark,
        _stream(spark, os.path.join(root, "ads"), ADS_SCHEMA),
        _stream(spark, os.path.join(root, "leads"), LEADS_SCHEMA),
        _stream(spark, os.path.join(root, "purchases"), PURCHASES_SCHEMA),
        os.path.join(root, "state"),
        os.path.join(root, "checkpoint"),
    )
    q.awaitTermination()
    final = _rows(report_refresh.current_report(spark, os.path.join(root, "state")))
    assert final == _rows(campaign_report(ads, leads, purchases))
    changes = report_refresh.change_log(spark, os.path.join(root, "state"))
    # The late February lead of client C05 voids its January sale: January is updated.
    jan = changes.filter(
        (F.col("change") == "upsert") & (F.col("ad_year_month") == "2022-01") & (F.col("d_utm_campaign") == "101")
    )
    assert jan.count() == 2


@pytest.mark.parametrize(("mode", "compact_every"), [("min_gap", 0), ("nearest_prior", 1)])
def test_refresh_reattributes_clients_sharing_a_purchase_id(spark, tmp_path, mode, compact_every):
    # Made-up rows: receipt P1 is recorded under two clients, X and W. In the
    # second batch W gets a lead closer to it, so P1 moves from X to W.
    day = dt.date(2023, 5, 10)
    t0, t1 = dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 2)

    def ad(d, loaded):
        return (d, "yandex", "cpc", "500", "9", None, 3, Decimal("30.00"), loaded)

    def lead(lead_id, d, client, loaded):
        return (d, lead_id, "yandex", "cpc", "500", "9", None, client, loaded)

    ads0 = [ad(day - dt.timedelta(days=3), t0), ad(day, t0)]
    leads0 = [lead("LX", day, "X", t0), lead("LW", day - dt.timedelta(days=3), "W", t0)]
    purchases0 = [
        (day + dt.timedelta(days=2), "P1", "X", Decimal("100.00"), t0),
        (day + dt.timedelta(days=2), "P1", "W", Decimal("100.00"), t0),
    ]
    ads1 = [ad(day + dt.timedelta(days=1), t1)]
    leads1 = [lead("LW2", day + dt.timedelta(days=1), "W", t1)]

    def frames(a, l, p):
        return (
            spark.createDataFrame(a, ADS_SCHEMA),
            spark.createDataFrame(l, LEADS_SCHEMA),
            spark.createDataFrame(p, PURCHASES_SCHEMA),
        )

    log = BatchLog(spark, str(tmp_path))
    for bid, (a, l, p) in enumerate([(ads0, leads0, purchases0), (ads1, leads1, [])]):
        batch = report_refresh.tag_streams(*frames(a, l, p))
        report_refresh._step(log, batch, bid, ["yandex"], 15, mode, compact_every)

    got = sorted(
        tuple(r) for r in report_refresh.current_report(spark, str(tmp_path)).select(*REPORT_COLUMNS).collect()
    )
    want = sorted(
        tuple(r)
        for r in campaign_report(*frames(ads0 + ads1, leads0 + leads1, purchases0), mode=mode)
        .select(*REPORT_COLUMNS)
        .collect()
    )
    assert got == want
    revenue = REPORT_COLUMNS.index("revenue")
    assert [r[revenue] for r in got] == [Decimal("100.00")]


def test_one_scan_reads_all_batches_of_a_partitioned_table(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    schema = "n long, month string"
    for batch, rows in enumerate([[(1, "2023-01"), (2, None)], [], [(3, "2023-01")], [(4, "2023-02")]]):
        path = log.new_path("numbers", batch)
        spark.createDataFrame(rows, schema).write.partitionBy("month").parquet(path)
        if batch < 3:
            log.commit(batch, {"numbers": path})
    read = log.appended_partitioned("numbers", spark.createDataFrame([], schema).schema, path)
    assert _rows(read.na.fill("none")) == [(1, "2023-01"), (2, "none"), (3, "2023-01"), (4, "2023-02")]
    assert read._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
