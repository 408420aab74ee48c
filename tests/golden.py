"""A small hand-made data set (all rows invented for the tests) covering every attribution rule.

Clients C01-C17 each exercise one case: look-back edges, a later lead voiding
a sale, two purchases on one lead, a zero first purchase, same-day leads,
sales counted in the ad's month, a purchase without an id, a zero-cost
campaign, a null amount, a refund, and leads removed by cleaning.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from adfunnel.schemas import ADS_SCHEMA, LEADS_SCHEMA, PURCHASES_SCHEMA

LOADED = dt.datetime(2024, 7, 1, 12, 0, 0)

ADS = """
2022-01-10,yandex,cpc,101,1,10,100.00
2022-01-12,yandex,cpc,101,1,20,200.00
2022-01-31,yandex,cpc,101,2,5,100.00
2022-02-05,yandex,cpc,101,1,8,80.00
2022-01-10,yandex,cpc,102,1,4,50.00
2022-01-10,yandex,cpc,103,1,3,30.00
2022-01-10,yandex,cpc,104,1,1,0.00
2023-01-10,yandex,cpc,101,1,2,800.00
2022-01-10,yandex,,105,1,7,70.00
"""

LEADS = """
2022-01-10,L01,yandex,cpc,101,1,spa,C01
2022-01-10,L02,yandex,cpc,101,1,,C02
2022-01-10,L03,yandex,cpc,101,1,,C03
2022-01-10,L04,yandex,cpc,101,1,,C04
2022-01-12,L05,yandex,cpc,101,1,,C04
2022-01-10,L06,yandex,cpc,101,1,,C05
2022-02-05,L07,yandex,cpc,101,1,,C05
2022-01-10,L08,yandex,cpc,101,1,,C06
2022-01-10,L09,yandex,cpc,101,1,,C07
2022-01-12,L10,yandex,cpc,101,1,,C08
2022-01-12,L11,yandex,cpc,101,1,,C08
2022-01-31,L12,yandex,cpc,101,2,,C09
2022-01-10,L13,yandex,cpc,102,1,,C10
2022-01-10,L14,yandex,cpc,104,1,,C11
2023-01-10,L15,yandex,cpc,101,1,,C12
2022-01-10,L16,yandex,cpc,101,1,,
2022-01-10,L17,,,,,,
2022-01-10,L18,vk,social,promo,banner,,C13
2022-01-10,L19,yandex,,,,,C14
2022-01-11,L20,yandex,cpc,101,1,,C15
2022-02-05,L21,yandex,cpc,101,1,,C16
2022-01-12,L22,yandex,cpc,101,1,,C17
"""

PURCHASES = """
2022-01-10,P01,C01,1000.00
2022-01-25,P02,C02,200.00
2022-01-26,P03,C03,300.00
2022-01-14,P04,C04,400.00
2022-01-11,P05,C05,500.00
2022-01-11,P06,C06,600.00
2022-01-13,P07,C06,700.00
2022-01-11,P08,C07,0.00
2022-01-12,P09,C07,900.00
2022-01-13,P10,C08,50.00
2022-01-14,P11,C08,60.00
2022-02-03,P12,C09,150.00
2022-01-09,P13,C10,300.00
2022-01-10,P14,C11,999.00
2023-01-11,P15,C12,100.00
2022-01-11,P16,C13,250000.00
2022-01-11,P17,,80.00
2022-02-06,P18,C16,
2022-01-13,P19,C17,-40.00
2022-01-12,,C10,77.00
"""

# Expected report rows (ad_year_month, source, medium, campaign, clicks, ad_cost,
# n_leads, n_sales, revenue, cpl, roas) under each attribution rule.
REPORT_MIN_GAP = [
    ("2022-01", "yandex", "cpc", "101", 35, Decimal("400.00"), 12, 7, Decimal("2360.00"), 33.33, 5.9),
    ("2022-01", "yandex", "cpc", "102", 4, Decimal("50.00"), 1, None, None, 50.0, None),
    ("2022-01", "yandex", "cpc", "103", 3, Decimal("30.00"), None, None, None, None, None),
    ("2022-02", "yandex", "cpc", "101", 8, Decimal("80.00"), 2, 1, Decimal("0.00"), 40.0, 0.0),
    ("2023-01", "yandex", "cpc", "101", 2, Decimal("800.00"), 1, 1, Decimal("100.00"), 800.0, 0.12),
]
REPORT_NEAREST_PRIOR = [
    ("2022-01", "yandex", "cpc", "101", 35, Decimal("400.00"), 12, 8, Decimal("2860.00"), 33.33, 7.15),
    *REPORT_MIN_GAP[1:],
]


def _cell(text: str):
    return None if text == "" else text


def _date(text: str):
    return None if text == "" else dt.date.fromisoformat(text)


def _money(text: str):
    return None if text == "" else Decimal(text)


def tables(spark: SparkSession):
    ads = [
        (_date(r[0]), _cell(r[1]), _cell(r[2]), _cell(r[3]), _cell(r[4]), None, int(r[5]), _money(r[6]), LOADED)
        for r in (line.split(",") for line in ADS.strip().splitlines())
    ]
    leads = [
        (_date(r[0]), r[1], *[_cell(x) for x in r[2:8]], LOADED)
        for r in (line.split(",") for line in LEADS.strip().splitlines())
    ]
    purchases = [
        (_date(r[0]), _cell(r[1]), _cell(r[2]), _money(r[3]), LOADED)
        for r in (line.split(",") for line in PURCHASES.strip().splitlines())
    ]
    return (
        spark.createDataFrame(ads, ADS_SCHEMA),
        spark.createDataFrame(leads, LEADS_SCHEMA),
        spark.createDataFrame(purchases, PURCHASES_SCHEMA),
    )
