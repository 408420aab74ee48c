"""Named jobs over a folder of tables (``ads``, ``leads``, ``purchases``, ``archives``).

Each function takes a session and the folder holding ``<name>.parquet`` files,
reads what it needs with the declared schemas and returns a lazy DataFrame.
Defaults follow the monthly report: sources ``['yandex']``, a 15-day
look-back window and the coded ``min_gap`` attribution rule.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.operators import attribution as attr
from adfunnel.operators import (
    accounts,
    cleaning,
    dedup,
    diagnostics,
    journeys,
    lead_outcomes,
    matching,
    profiling,
    report,
    restatement,
    stages,
    tag_repair,
)
from adfunnel.schemas import (
    AD_KEY,
    ATTRIBUTION_COLUMNS,
    CSV_SCHEMAS,
    DEFAULT_SOURCES,
    DEFAULT_WINDOW_DAYS,
    PAIR_COLUMNS,
    REPORT_COLUMNS,
    REPORT_KEY,
)
from adfunnel.session import checkpoint_root, read_table, read_tables
from adfunnel.sources import archives
from adfunnel.sources.csv_io import read_export
from adfunnel.sources.tables import publish_table


def _amp(spark: SparkSession, d: str):
    return read_tables(spark, d, "ads", "leads", "purchases")


def output_path(spark: SparkSession, name: str) -> str:
    """Where a job publishes its table: under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "adfunnel", "tables", name)


def _matched(ads: DataFrame, leads: DataFrame) -> DataFrame:
    return matching.matched_leads(ads, cleaning.clean_leads(leads, DEFAULT_SOURCES))


def _matched_rows(ads: DataFrame, leads: DataFrame) -> DataFrame:
    return matching.match_leads_to_ads(ads, cleaning.clean_leads(leads, DEFAULT_SOURCES))


# --- lead and purchase filters ---------------------------------------------


def empty_leads(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.empty_leads(read_table(spark, d, "leads"))


def drop_empty_leads(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.drop_empty_leads(read_table(spark, d, "leads"))


def incomplete_leads(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.incomplete_leads(read_table(spark, d, "leads"))


def leads_with_all_tags(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.leads_with_all_tags(read_table(spark, d, "leads"))


def leads_with_client(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.leads_with_client(read_table(spark, d, "leads"))


def incomplete_leads_from_source(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.incomplete_leads_from_source(read_table(spark, d, "leads"))


def leads_from_allowed_sources(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.leads_from_allowed_sources(read_table(spark, d, "leads"))


def clean_leads(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_leads(read_table(spark, d, "leads"))


def nonzero_purchases(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.nonzero_purchases(read_table(spark, d, "purchases"))


def macro_tag_leads(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.macro_tag_leads(read_table(spark, d, "leads"))


def source_variant_leads(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.source_variant_leads(read_table(spark, d, "leads"))


def ads_dedup(spark: SparkSession, d: str) -> DataFrame:
    return dedup.ads_dedup(read_table(spark, d, "ads"))


# --- matching and attribution ----------------------------------------------


def match_leads_to_ads(spark: SparkSession, d: str) -> DataFrame:
    ads, leads = read_tables(spark, d, "ads", "leads")
    return _matched_rows(ads, leads)


def unmatched_clean_leads(spark: SparkSession, d: str) -> DataFrame:
    ads, leads = read_tables(spark, d, "ads", "leads")
    return matching.unmatched_clean_leads(ads, cleaning.clean_leads(leads))


def lead_purchase_pairs(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return matching.lead_purchase_pairs(_matched_rows(ads, leads), purchases)


def lead_after_purchase_pairs(spark: SparkSession, d: str) -> DataFrame:
    return matching.lead_after_purchase_pairs(lead_purchase_pairs(spark, d))


def min_gap_by_purchase(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return attr.min_gap_by_purchase(_matched(ads, leads), purchases)


def pairs_with_min_gap(spark: SparkSession, d: str) -> DataFrame:
    """The gap joins the purchases before they are paired, so the pairs aren't shuffled again."""
    ads, leads, purchases = _amp(spark, d)
    known = purchases.join(attr.min_gap_by_purchase(_matched(ads, leads), purchases), "purchase_id")
    return matching.lead_purchase_pairs(_matched_rows(ads, leads), known).select(*PAIR_COLUMNS, "min_gap")


def lookback_join_min_gap(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return attr.lookback_join_min_gap(
        _matched_rows(ads, leads), _matched(ads, leads), purchases, DEFAULT_WINDOW_DAYS
    )


def lookback_join_nearest_prior(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return attr.lookback_join_nearest_prior(_matched(ads, leads), purchases, DEFAULT_WINDOW_DAYS)


def first_purchase_per_lead(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return attr.first_purchase_per_lead_min_gap(_matched(ads, leads), purchases, DEFAULT_WINDOW_DAYS)


def one_lead_per_purchase(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    rows = attr.one_lead_per_purchase_min_gap(_matched(ads, leads), purchases, DEFAULT_WINDOW_DAYS)
    return rows.select(*PAIR_COLUMNS)


def attribute_purchases(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return attr.attribute_purchases(_matched(ads, leads), purchases, DEFAULT_WINDOW_DAYS, attr.MIN_GAP)


def attribute_purchases_nearest_prior(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return attr.attribute_purchases(
        _matched(ads, leads), purchases, DEFAULT_WINDOW_DAYS, attr.NEAREST_PRIOR
    )


def repeated_lead_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Look-back pairs whose (client, lead) has more than one pair row."""
    pairs = lookback_join_min_gap(spark, d)
    counts = pairs.groupBy("client_id", "lead_id").agg(F.count("*").alias("__n"))
    many = counts.filter(F.col("__n") > 1).select("client_id", "lead_id")
    return pairs.join(many, ["client_id", "lead_id"], "left_semi").select(*PAIR_COLUMNS)


def repeated_purchase_pairs(spark: SparkSession, d: str) -> DataFrame:
    """First-purchase rows whose (client, purchase) still has more than one lead."""
    rows = first_purchase_per_lead(spark, d)
    counts = rows.groupBy("client_id", "purchase_id").agg(F.count("*").alias("__n"))
    many = counts.filter(F.col("__n") > 1).select("client_id", "purchase_id")
    return rows.join(many, ["client_id", "purchase_id"], "left_semi").select(*PAIR_COLUMNS)


def earliest_duplicates(spark: SparkSession, d: str, k: int = 5) -> DataFrame:
    """The ``k`` earliest repeated look-back pairs, ranked."""
    rows = repeated_lead_pairs(spark, d)
    order = [
        F.col("purchase_created_at").asc_nulls_first(),
        F.col("lead_id").asc_nulls_first(),
        F.col("purchase_id").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in PAIR_COLUMNS if c not in ("purchase_created_at", "lead_id", "purchase_id")],
    ]
    top = rows.orderBy(*order).limit(k)
    return profiling.rank_rows(top, order).select(*PAIR_COLUMNS, "rank")


# --- report ----------------------------------------------------------------


def spend_by_campaign(spark: SparkSession, d: str) -> DataFrame:
    return report.spend_by_campaign(read_table(spark, d, "ads"))


def leads_by_campaign(spark: SparkSession, d: str) -> DataFrame:
    ads, leads = read_tables(spark, d, "ads", "leads")
    return report.leads_by_campaign(_matched(ads, leads))


def approx_distinct_leads_by_campaign(spark: SparkSession, d: str) -> DataFrame:
    ads, leads = read_tables(spark, d, "ads", "leads")
    return report.approx_leads_by_campaign(_matched(ads, leads))


def sales_by_campaign(spark: SparkSession, d: str) -> DataFrame:
    return report.sales_by_campaign(attribute_purchases(spark, d))


def funnel_by_campaign(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    matched = _matched(ads, leads)
    attributed = attr.attribute_purchases(matched, purchases)
    return report.funnel_by_campaign(ads, matched, attributed)


def funnel_leads_only(spark: SparkSession, d: str) -> DataFrame:
    """Spend with distinct matched leads per key (no attribution needed)."""
    ads, leads = read_tables(spark, d, "ads", "leads")
    return report.spend_by_key(ads).join(
        report.leads_by_key(_matched(ads, leads)), REPORT_KEY, "left"
    )


def cost_per_lead(spark: SparkSession, d: str) -> DataFrame:
    return report.cost_per_lead_rows(funnel_leads_only(spark, d))


def return_on_ad_spend(spark: SparkSession, d: str) -> DataFrame:
    return report.return_on_ad_spend_rows(funnel_by_campaign(spark, d))


def spend_without_leads(spark: SparkSession, d: str) -> DataFrame:
    return report.spend_without_leads(funnel_leads_only(spark, d))


def _campaign_report(spark: SparkSession, d: str, mode: str = attr.MIN_GAP) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return report.campaign_report(ads, leads, purchases, mode=mode)


def campaign_report(spark: SparkSession, d: str) -> DataFrame:
    """The monthly campaign report, published as the new version of its table."""
    return publish_table(_campaign_report(spark, d), output_path(spark, "campaign_report"))


def csv_campaign_report(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign report from ``ads.csv``, ``leads.csv`` and ``purchases.csv``, published as a table.

    Leads and purchases without an id of their own take no part.
    """
    ads, leads, purchases = (
        read_export(spark, os.path.join(folder, f"{name}.csv"), CSV_SCHEMAS[name]) for name in ("ads", "leads", "purchases")
    )
    found = report.campaign_report(ads, leads.dropna(subset=["lead_id"]), purchases.dropna(subset=["purchase_id"]))
    return publish_table(found, output_path(spark, "csv_campaign_report"))


def campaign_report_nearest_prior(spark: SparkSession, d: str) -> DataFrame:
    """The report under nearest-prior attribution, published as its own table."""
    return publish_table(
        _campaign_report(spark, d, attr.NEAREST_PRIOR),
        output_path(spark, "campaign_report_nearest_prior"),
    )


def campaign_content_report(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return report.campaign_content_report(ads, leads, purchases)


def daily_funnel(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return report.daily_funnel(ads, leads, purchases)


def monthly_totals(spark: SparkSession, d: str) -> DataFrame:
    return report.monthly_totals(_campaign_report(spark, d))


def preview_rows(spark: SparkSession, d: str, n: int = 10) -> DataFrame:
    """The first ``n`` report rows in key order, ranked (a top-n, not a full sort)."""
    order = [F.col(c).asc_nulls_first() for c in REPORT_KEY]
    top = _campaign_report(spark, d).orderBy(*order).limit(n)
    return profiling.rank_rows(top, order).select("rank", *REPORT_COLUMNS)


def mode_difference_by_campaign(spark: SparkSession, d: str) -> DataFrame:
    return report.mode_difference(
        _campaign_report(spark, d), _campaign_report(spark, d, attr.NEAREST_PRIOR)
    )


def zero_cost_attributed_sales(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    attributed = attr.attribute_purchases(_matched(ads, leads), purchases)
    return report.zero_cost_attributed_sales(attributed, report.spend_by_campaign(ads)).select(
        *ATTRIBUTION_COLUMNS
    )


def time_to_purchase_histogram(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    matched = _matched(ads, leads)
    return report.time_to_purchase_histogram(
        {mode: attr.attribute_purchases(matched, purchases, DEFAULT_WINDOW_DAYS, mode) for mode in attr.MODES}
    )


def unattributed_revenue(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return report.unattributed_revenue(purchases, attr.attribute_purchases(_matched(ads, leads), purchases))


def window_days_sweep(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return report.window_days_sweep(ads, leads, purchases, range(0, 31))


# --- profiles --------------------------------------------------------------


def count_distinct_ids(spark: SparkSession, d: str) -> DataFrame:
    leads, purchases = read_tables(spark, d, "leads", "purchases")
    return profiling.count_distinct_ids(
        {"leads": (leads, "lead_id"), "purchases": (purchases, "purchase_id")}
    )


def key_uniqueness(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return profiling.key_uniqueness(
        {
            "ads": (ads, AD_KEY),
            "leads": (
                leads,
                [
                    "lead_created_at",
                    "lead_id",
                    "d_lead_utm_source",
                    "d_lead_utm_medium",
                    "d_lead_utm_campaign",
                    "d_lead_utm_content",
                ],
            ),
            "purchases": (purchases, ["purchase_id", "client_id"]),
        }
    )


def column_profile(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return profiling.column_profile({"ads": ads, "leads": leads, "purchases": purchases})


def _described_columns(spark: SparkSession, d: str):
    ads, leads, purchases = _amp(spark, d)
    return [
        ("ads", ads, "m_clicks"),
        ("ads", ads, "m_cost"),
        ("ads", ads, "created_at"),
        ("leads", leads, "lead_created_at"),
        ("purchases", purchases, "m_purchase_amount"),
        ("purchases", purchases, "purchase_created_at"),
    ]


def describe_table(spark: SparkSession, d: str) -> DataFrame:
    return profiling.describe_columns(_described_columns(spark, d))


def _box_columns(spark: SparkSession, d: str):
    ads, purchases = read_tables(spark, d, "ads", "purchases")
    return [
        ("purchases", purchases, "m_purchase_amount"),
        ("ads", ads, "m_cost"),
        ("ads", ads, "m_clicks"),
    ]


def box_stats(spark: SparkSession, d: str) -> DataFrame:
    return profiling.box_stats(_box_columns(spark, d))


def outlier_purchases(spark: SparkSession, d: str) -> DataFrame:
    purchases = read_table(spark, d, "purchases")
    whiskers = profiling.box_stats([("purchases", purchases, "m_purchase_amount")])
    return profiling.outlier_rows(purchases, "purchases", "m_purchase_amount", whiskers)


def null_pattern_counts(spark: SparkSession, d: str) -> DataFrame:
    return profiling.null_pattern_counts(
        read_table(spark, d, "leads"),
        {
            "source_null": "d_lead_utm_source",
            "medium_null": "d_lead_utm_medium",
            "campaign_null": "d_lead_utm_campaign",
            "content_null": "d_lead_utm_content",
            "term_null": "d_lead_utm_term",
            "client_null": "client_id",
        },
    )


def distinct_lead_sources(spark: SparkSession, d: str) -> DataFrame:
    return profiling.value_counts(read_table(spark, d, "leads"), "d_lead_utm_source", "n_leads")


def lead_source_mix_by_month(spark: SparkSession, d: str) -> DataFrame:
    return profiling.lead_source_mix_by_month(read_table(spark, d, "leads"))


def top_clients_by_leads(spark: SparkSession, d: str) -> DataFrame:
    return profiling.top_clients_by_leads(read_table(spark, d, "leads"), 10)


def late_arrivals(spark: SparkSession, d: str) -> DataFrame:
    ads, leads, purchases = _amp(spark, d)
    return profiling.late_arrivals(
        {
            "ads": (ads, "created_at"),
            "leads": (leads, "lead_created_at"),
            "purchases": (purchases, "purchase_created_at"),
        },
        late_days=7,
    )


def approx_amount_quartiles(spark: SparkSession, d: str) -> DataFrame:
    purchases = read_table(spark, d, "purchases")
    p = purchases.withColumn("purchase_month", F.date_format("purchase_created_at", "yyyy-MM"))
    return profiling.approx_quartiles(p, "m_purchase_amount", ["purchase_month"])


def stage_row_counts(spark: SparkSession, d: str) -> DataFrame:
    """Row counts after each step of the report job."""
    return stages.stage_row_counts(*_amp(spark, d))


# --- uploaded archives -------------------------------------------------------


def _parsed_archives(spark: SparkSession, d: str, *kinds: str) -> DataFrame:
    """A few archives per task: one file of the table can hold many."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    return archives.parse_archives(read_table(spark, d, "archives"), tasks, kinds)


def zip_ads_ingest(spark: SparkSession, d: str) -> DataFrame:
    return archives.ads_rows(_parsed_archives(spark, d, "ads"))


def zip_leads_ingest(spark: SparkSession, d: str) -> DataFrame:
    return archives.leads_rows(_parsed_archives(spark, d, "leads"))


def zip_purchases_ingest(spark: SparkSession, d: str) -> DataFrame:
    return archives.purchases_rows(_parsed_archives(spark, d, "purchases"))


def archive_rejects(spark: SparkSession, d: str) -> DataFrame:
    return archives.reject_rows(_parsed_archives(spark, d, "reject"))


def archive_members(spark: SparkSession, d: str) -> DataFrame:
    return archives.member_rows(_parsed_archives(spark, d, "member"))


def archive_campaign_report(spark: SparkSession, d: str) -> DataFrame:
    """Unzip, parse and validate every upload once, then report each account's campaigns.

    The parsed uploads are checkpointed to the shared folder, so the three
    CSV streams are parsed once and a lost executor does not re-run the
    Python parser for every downstream stage.
    """
    parsed = _parsed_archives(spark, d, "ads", "leads", "purchases").checkpoint(eager=True)
    out = accounts.per_account_report(
        archives.ads_rows(parsed), archives.leads_rows(parsed), archives.purchases_rows(parsed)
    )
    return publish_table(out, output_path(spark, "archive_campaign_report"))


# --- sources and sinks -------------------------------------------------------


def csv_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Leads written as a headed CSV folder in the shared folder and read back typed."""
    from adfunnel.session import scratch_path
    from adfunnel.sources.csv_io import round_trip

    return round_trip(read_table(spark, d, "leads"), scratch_path(spark, "leads_csv"))


def spreadsheet_publish(spark: SparkSession, d: str) -> DataFrame:
    """The header and rows that replace the report sheet (labels, blanks for nulls).

    ``sources.export.publish_to_sheet`` sends them with a caller-supplied
    spreadsheet client.
    """
    from adfunnel.schemas import REPORT_LABELS
    from adfunnel.sources.export import sheet_rows

    return sheet_rows(_campaign_report(spark, d), REPORT_KEY, REPORT_LABELS)


# --- diagnostics -------------------------------------------------------------


def unmatched_leads_by_reason(spark: SparkSession, d: str) -> DataFrame:
    """Clean leads without an ad per lead month and first tag with no ad counterpart."""
    ads, leads = read_tables(spark, d, "ads", "leads")
    return diagnostics.unmatched_leads_by_reason(ads, cleaning.clean_leads(leads, DEFAULT_SOURCES))


def client_placeholder_report(spark: SparkSession, d: str) -> DataFrame:
    """The campaign report with placeholder clients' leads and sales shown apart."""
    ads, leads, purchases = _amp(spark, d)
    return diagnostics.client_placeholder_report(ads, leads, purchases)


def sales_by_purchase_month(spark: SparkSession, d: str) -> DataFrame:
    """Attributed sales per campaign by ad month beside purchase month."""
    ads, leads, purchases = _amp(spark, d)
    attributed = attr.attribute_purchases(_matched(ads, leads), purchases)
    return diagnostics.sales_by_purchase_month(attributed)


def placeholder_clients(spark: SparkSession, d: str) -> DataFrame:
    """Client ids that hold an implausible share of all leads."""
    return diagnostics.placeholder_clients(read_table(spark, d, "leads"))


def month_close_restatement(spark: SparkSession, d: str) -> DataFrame:
    """Each campaign month's figures when its books closed and now."""
    return restatement.month_close_restatement(*_amp(spark, d))


def conversion_paths(spark: SparkSession, d: str) -> DataFrame:
    """Which sequences of traffic sources lead to purchases."""
    return journeys.conversion_paths(*read_tables(spark, d, "leads", "purchases"))


def campaign_payback(spark: SparkSession, d: str) -> DataFrame:
    """What the clients of each campaign month spend over time."""
    return journeys.campaign_payback(*_amp(spark, d))


def lead_tag_repair(spark: SparkSession, d: str) -> DataFrame:
    """Leads whose tags could be restored from the ads; the whole repaired table is published."""
    repaired = tag_repair.repair_lead_tags(*read_tables(spark, d, "ads", "leads"))
    return tag_repair.changed_leads(publish_table(repaired, output_path(spark, "repaired_leads")))


def search_phrase_sales(spark: SparkSession, d: str) -> DataFrame:
    """Which words and short phrases in search terms bring leads that buy."""
    return lead_outcomes.search_phrase_sales(*read_tables(spark, d, "leads", "purchases"))


def lead_purchase_scores(spark: SparkSession, d: str) -> DataFrame:
    """The chance to buy of every lead from April 2024 on."""
    return lead_outcomes.lead_purchase_scores(*read_tables(spark, d, "leads", "purchases"), score_from=dt.date(2024, 4, 1))
