"""Declared schemas, key lists and column orders shared by every job.

Tables are always read with these schemas, never inferred: inference turns
digit ids with gaps into floats (``101.0``) and silently breaks the joins.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADS_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.DateType()),
        T.StructField("d_utm_source", T.StringType()),
        T.StructField("d_utm_medium", T.StringType()),
        T.StructField("d_utm_campaign", T.StringType()),
        T.StructField("d_utm_content", T.StringType()),
        T.StructField("d_utm_term", T.StringType()),
        T.StructField("m_clicks", T.LongType()),
        T.StructField("m_cost", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LEADS_SCHEMA = T.StructType(
    [
        T.StructField("lead_created_at", T.DateType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("d_lead_utm_source", T.StringType()),
        T.StructField("d_lead_utm_medium", T.StringType()),
        T.StructField("d_lead_utm_campaign", T.StringType()),
        T.StructField("d_lead_utm_content", T.StringType()),
        T.StructField("d_lead_utm_term", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("purchase_created_at", T.DateType()),
        T.StructField("purchase_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("m_purchase_amount", T.DecimalType(18, 2)),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ARCHIVES_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# What the CSV files of an account hold: no load times, and no keywords of ads.
CSV_SCHEMAS = {
    "ads": T.StructType([f for f in ADS_SCHEMA if f.name not in ("d_utm_term", "loaded_at")]),
    "leads": T.StructType([f for f in LEADS_SCHEMA if f.name != "loaded_at"]),
    "purchases": T.StructType([f for f in PURCHASES_SCHEMA if f.name != "loaded_at"]),
}

TABLE_SCHEMAS = {
    "ads": ADS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "purchases": PURCHASES_SCHEMA,
    "archives": ARCHIVES_SCHEMA,
}

# The ad row's natural key: one day of one ad.
AD_KEY = ["created_at", "d_utm_source", "d_utm_medium", "d_utm_campaign", "d_utm_content"]

# The lead tags that must equal the ad key, in the same order as AD_KEY.
LEAD_MATCH_KEY = [
    "lead_created_at",
    "d_lead_utm_source",
    "d_lead_utm_medium",
    "d_lead_utm_campaign",
    "d_lead_utm_content",
]

# Report grain: month of the ad and its campaign.
REPORT_KEY = ["ad_year_month", "d_utm_source", "d_utm_medium", "d_utm_campaign"]
CONTENT_REPORT_KEY = REPORT_KEY + ["d_utm_content"]
DAILY_REPORT_KEY = ["created_at", "d_utm_source", "d_utm_medium", "d_utm_campaign"]

# Tag columns checked by the lead-cleaning filters.
LEAD_TAGS = ["d_lead_utm_source", "d_lead_utm_medium", "d_lead_utm_campaign", "d_lead_utm_content"]
LEAD_EMPTY_COLUMNS = LEAD_TAGS + ["d_lead_utm_term", "client_id"]

DEFAULT_SOURCES = ("yandex",)
DEFAULT_WINDOW_DAYS = 15

# Columns of a lead-purchase pair, in output order.
PAIR_COLUMNS = [
    "lead_id",
    "lead_created_at",
    "client_id",
    "ad_year_month",
    "d_utm_source",
    "d_utm_medium",
    "d_utm_campaign",
    "d_utm_content",
    "purchase_id",
    "purchase_created_at",
    "m_purchase_amount",
    "day_gap",
]

# Columns of an attributed sale, in output order.
ATTRIBUTION_COLUMNS = [
    "purchase_id",
    "client_id",
    "lead_id",
    "purchase_created_at",
    "lead_created_at",
    "m_purchase_amount",
    "ad_year_month",
    "d_utm_source",
    "d_utm_medium",
    "d_utm_campaign",
    "d_utm_content",
    "day_gap",
]

REPORT_COLUMNS = REPORT_KEY + [
    "clicks",
    "ad_cost",
    "n_leads",
    "n_sales",
    "revenue",
    "cpl",
    "roas",
]

# Spreadsheet labels of the report columns, as the analysts' sheet shows them
# (Russian headers of the original monthly report).
REPORT_LABELS = {
    "ad_year_month": "ad_year_month",
    "d_utm_source": "d_utm_source",
    "d_utm_medium": "d_utm_medium",
    "d_utm_campaign": "d_utm_campaign",
    "clicks": "Количество кликов",
    "ad_cost": "Расходы на рекламу",
    "n_leads": "Количество лидов",
    "n_sales": "Количество продаж",
    "revenue": "Выручка",
    "cpl": "CPL",
    "roas": "ROAS",
}
