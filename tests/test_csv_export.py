"""CSV files as other programs export them; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adfunnel.plans import queries
from adfunnel.schemas import CSV_SCHEMAS
from adfunnel.sources.csv_io import read_csv, read_export, write_csv

LEADS = (
    "﻿lead_id,lead_created_at,d_lead_utm_source,d_lead_utm_medium,d_lead_utm_campaign,d_lead_utm_content,d_lead_utm_term,client_id,extra\r\n"
    'L1.0,2022-01-10,yandex,cpc,101.0,1.0,"spa, ""quiet""\nand é",7.0,x\r\n'
    'L2,2022-01-10,yandex,cpc,101,1,None,"NA",x\r\n'
    'L3,nan,"null", NA ,5.0.0,1.05,"",\xa0nan,x\r\n'
    "nan,2022-01-10,yandex,cpc,101.0,1.0,,8.0,x\r\n"
)
ADS = "created_at,d_utm_source,d_utm_medium,d_utm_campaign,d_utm_content,m_clicks,m_cost\n2022-01-10,yandex,cpc,101.0,1,10.0,100.5\n"
PURCHASES = (
    "purchase_created_at,purchase_id,client_id,m_purchase_amount\n"
    "2022-01-12,P1,7,250\n2022-01-13,null,7.0,9000\n2022-01-12,P2,8.0,NA\n"
)


@pytest.fixture()
def folder(tmp_path) -> str:
    for name, text in (("ads", ADS), ("leads", LEADS), ("purchases", PURCHASES)):
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_repairs_nulls_and_ids_and_keeps_other_text(spark, folder):
    day = dt.date(2022, 1, 10)
    rows = [tuple(r) for r in read_export(spark, f"{folder}/leads.csv", CSV_SCHEMAS["leads"]).collect()]
    assert rows == [
        (day, "L1.0", "yandex", "cpc", "101", "1", 'spa, "quiet"\nand é', "7"),
        (day, "L2", "yandex", "cpc", "101", "1", None, None),
        (None, "L3", None, " NA ", "5.0.0", "1.05", None, "\xa0nan"),
        (day, None, "yandex", "cpc", "101", "1", None, "8"),
    ]


def test_infers_types_behind_null_tokens(spark, tmp_path):
    (tmp_path / "some.csv").write_text("client_id,day,n,x,word\n1.0,2022-01-10,NA,1.5,a\nnan,null,3,None,\n", encoding="utf-8")
    found = read_export(spark, f"{tmp_path}/some.csv")
    assert dict(found.dtypes) == {"client_id": "string", "day": "date", "n": "int", "x": "double", "word": "string"}
    assert [tuple(r) for r in found.collect()] == [("1", dt.date(2022, 1, 10), None, 1.5, "a"), (None, None, 3, None, None)]


def test_long_fields_and_folders_of_files(spark, tmp_path):
    text = "word, " * 200_000
    rows = spark.createDataFrame([(str(i), text) for i in range(4)], "client_id string, word string").repartition(3)
    write_csv(rows, f"{tmp_path}/many.csv")
    found = read_export(spark, f"{tmp_path}/many.csv", rows.schema)
    assert found.where(F.col("word") == text).count() == 4


def test_missing_columns_and_wrong_values_are_errors(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="m_clicks"):
        read_export(spark, f"{folder}/purchases.csv", CSV_SCHEMAS["ads"])
    (tmp_path / "bad.csv").write_text(PURCHASES + "12th of May,P3,7,1\n", encoding="utf-8")
    with pytest.raises(Exception, match="12th of May"):
        read_export(spark, f"{tmp_path}/bad.csv", CSV_SCHEMAS["purchases"]).collect()


def test_report_from_three_files(spark, folder):
    (row,) = queries.csv_campaign_report(spark, folder).collect()
    assert tuple(row) == ("2022-01", "yandex", "cpc", "101", 10, Decimal("100.50"), 1, 1, Decimal("250.00"), 100.5, 2.49)


def test_one_task_writes_several_short_files(spark, tmp_path):
    rows = spark.range(10).select(F.concat(F.lit("line\nbreak "), "id").alias("text")).coalesce(1)
    write_csv(rows, f"{tmp_path}/short.csv", rows_per_file=4)
    assert len(list((tmp_path / "short.csv").glob("*.csv"))) == 3
    assert sorted(read_csv(spark, f"{tmp_path}/short.csv", rows.schema).collect()) == sorted(rows.collect())
