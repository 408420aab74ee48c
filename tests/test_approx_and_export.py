"""Approximate aggregates against their exact versions, and the export payloads."""

from __future__ import annotations

import math
import uuid

import pytest
from pyspark.sql import functions as F

from adfunnel.plans import queries as Q
from adfunnel.schemas import LEADS_SCHEMA, REPORT_LABELS
from adfunnel.session import read_table
from adfunnel.sources.export import export_csv, publish_to_sheet
from compare import diff_multisets, rows_of_spark


def test_approx_distinct_leads(spark, odd_dir):
    approx = {tuple(r[:4]): r[4] for r in Q.approx_distinct_leads_by_campaign(spark, odd_dir).collect()}
    exact = {tuple(r[:4]): r[4] for r in Q.leads_by_campaign(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_approx_quartiles_rank_bound(spark, odd_dir):
    got = {r.purchase_month: r for r in Q.approx_amount_quartiles(spark, odd_dir).collect()}
    purchases = read_table(spark, odd_dir, "purchases").filter(F.col("m_purchase_amount").isNotNull())
    by_month = {}
    for r in purchases.select(F.date_format("purchase_created_at", "yyyy-MM").alias("m"), "m_purchase_amount").collect():
        by_month.setdefault(r.m, []).append(r.m_purchase_amount)
    assert got.keys() == by_month.keys()
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for p, q in ((0.25, got[month].q25), (0.5, got[month].q50), (0.75, got[month].q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (month, p)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (month, p)


def test_sheet_payload(spark, sf0001, tmp_path):
    rows = Q.spreadsheet_publish(spark, sf0001)
    header = rows.filter("is_header").first().cells
    assert header[4:] == [REPORT_LABELS[c] for c in ("clicks", "ad_cost", "n_leads", "n_sales", "revenue", "cpl", "roas")]
    body = rows.filter(~F.col("is_header"))
    report = Q._campaign_report(spark, sf0001)
    assert body.count() == report.count()
    assert all(all(isinstance(c, str) for c in r.cells) for r in body.collect())

    class Sheet:
        """A stand-in for a spreadsheet client, recording what would be sent."""

        def __init__(self):
            self.cells = {}

        def clear(self):
            self.cells = {}

        def update(self, values, start):
            first = int(start[1:])
            for i, v in enumerate(values):
                self.cells[first + i] = v

    class Client:
        def __init__(self):
            self.sheet1 = Sheet()

        def open(self, name):
            assert name == "Campaigns"
            return self

    client = Client()
    sent = publish_to_sheet(rows, client, "Campaigns", chunk_rows=7)
    assert sent == body.count() + 1
    assert client.sheet1.cells[1] == header
    keys = [tuple(client.sheet1.cells[i][:4]) for i in range(2, sent + 1)]
    assert keys == sorted(keys)
    assert all(isinstance(client.sheet1.cells[i][3], str) and isinstance(client.sheet1.cells[i][5], float) for i in range(2, sent + 1))

    with pytest.raises(Exception, match="no report today"):
        publish_to_sheet(rows.where(F.raise_error(F.lit("no report today")).isNull()), client, "Campaigns")
    assert len(client.sheet1.cells) == sent

    path = str(tmp_path / "export")
    export_csv(report, path, REPORT_LABELS)
    back = spark.read.option("header", "true").csv(path)
    assert back.columns[4] == "Количество кликов"
    assert back.count() == report.count()


def test_csv_reads_declared_types(spark, sf0001):
    leads = read_table(spark, sf0001, "leads")
    back = Q.csv_round_trip(spark, sf0001)
    assert back.schema == LEADS_SCHEMA
    assert not diff_multisets(rows_of_spark(back), rows_of_spark(leads))
