"""Diagnostics that explain the campaign report's numbers to the people fixing tags and data.

``unmatched_leads_by_reason``
    Why a clean lead finds no ad row: the first tag, in the order day,
    medium, campaign, content, for which no ads row agrees with the lead on
    that tag and all before it. Also counts the leads whose full key matches
    an ads row of the day before (the CRM's day shift).
``client_placeholder_report``
    The campaign report with the leads and sales of placeholder client ids
    (ids that own an outsized share of all leads) shown apart, and CPL and
    ROAS recomputed without them.
``sales_by_purchase_month``
    Attributed sales counted in the ad's month (as the report does) beside
    the purchase's month, so that sales crossing a month end become visible.

Every step is an equi-join or a partial aggregate. The ads side of each join
is a distinct key projection, so no join multiplies lead rows, and the
placeholder set is bounded by construction before it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.expressions import cost_per_lead, is_nonzero, return_on_ad_spend, year_month
from adfunnel.operators import attribution as attr
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import ad_keys, matched_leads
from adfunnel.operators.report import _money_sum, spend_by_key
from adfunnel.schemas import (
    AD_KEY,
    DEFAULT_SOURCES,
    DEFAULT_WINDOW_DAYS,
    LEAD_MATCH_KEY,
    REPORT_KEY,
)

# Reasons in the order they are tested; each adds one tag to the key.
REASONS = ("day", "medium", "campaign", "content")

UNMATCHED_REASON_COLUMNS = ["lead_year_month", "reason", "n_rows", "n_leads", "n_day_before"]

PLACEHOLDER_REPORT_COLUMNS = REPORT_KEY + [
    "clicks",
    "ad_cost",
    "n_leads",
    "n_leads_placeholder",
    "n_sales",
    "n_sales_placeholder",
    "revenue",
    "revenue_placeholder",
    "cpl",
    "cpl_without_placeholder",
    "roas",
    "roas_without_placeholder",
]

PURCHASE_MONTH_COLUMNS = [
    "year_month",
    "d_utm_source",
    "d_utm_medium",
    "d_utm_campaign",
    "n_sales_ad_month",
    "revenue_ad_month",
    "n_sales_purchase_month",
    "revenue_purchase_month",
]


def _flag_prefix_match(leads: DataFrame, ads: DataFrame, n_tags: int, flag: str) -> DataFrame:
    """Add ``flag``: whether some ads row agrees with the lead on the first ``n_tags`` key parts.

    The ads side is the distinct projection of that key prefix, so the left
    join keeps exactly one row per lead row.
    """
    ad_cols = AD_KEY[:n_tags]
    lead_cols = LEAD_MATCH_KEY[:n_tags]
    prefix = ads.select(*ad_cols).dropna(how="any").distinct().withColumn(flag, F.lit(True))
    cond = [leads[lc] == prefix[ac] for ac, lc in zip(ad_cols, lead_cols, strict=True)]
    joined = leads.join(prefix, cond, "left")
    return joined.select(*leads.columns, F.coalesce(prefix[flag], F.lit(False)).alias(flag))


def unmatched_leads_by_reason(ads: DataFrame, leads_clean: DataFrame) -> DataFrame:
    """Clean leads without an ad, per lead month and first tag that has no counterpart.

    ``reason`` is ``day`` when no ads row of the lead's source exists on the
    lead's day (or the lead has no day), ``medium`` when such rows exist but
    none with the lead's medium, then ``campaign``, then ``content``.
    ``n_day_before`` counts the rows of the group whose whole key matches an
    ads row one day earlier. Only unmatched leads, a small part of all
    leads, take part in the diagnostic joins.
    """
    keys = ad_keys(ads)
    full = [leads_clean[lk] == keys[ak] for ak, lk in zip(AD_KEY, LEAD_MATCH_KEY, strict=True)]
    unmatched = leads_clean.select("lead_id", *LEAD_MATCH_KEY).join(keys, full, "left_anti")

    flagged = unmatched
    for n_tags, flag in zip((2, 3, 4), ("has_day", "has_medium", "has_campaign"), strict=True):
        flagged = _flag_prefix_match(flagged, ads, n_tags, flag)

    shifted = keys.select(
        F.date_add("created_at", 1).alias("next_day"),
        *[F.col(c).alias(f"k_{c}") for c in AD_KEY[1:]],
    ).withColumn("day_before", F.lit(True))
    cond = [flagged["lead_created_at"] == shifted["next_day"]] + [
        flagged[lc] == shifted[f"k_{ac}"] for ac, lc in zip(AD_KEY[1:], LEAD_MATCH_KEY[1:], strict=True)
    ]
    with_shift = flagged.join(shifted, cond, "left").select(
        *flagged.columns, F.coalesce(shifted["day_before"], F.lit(False)).alias("day_before")
    )

    reason = (
        F.when(~F.col("has_day"), F.lit(REASONS[0]))
        .when(~F.col("has_medium"), F.lit(REASONS[1]))
        .when(~F.col("has_campaign"), F.lit(REASONS[2]))
        .otherwise(F.lit(REASONS[3]))
    )
    groups = [year_month("lead_created_at").alias("lead_year_month"), reason.alias("reason")]
    out = with_shift.groupBy(*groups).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("lead_id").alias("n_leads"),
        F.count(F.when(F.col("day_before"), 1)).alias("n_day_before"),
    )
    return out.select(*UNMATCHED_REASON_COLUMNS)


def placeholder_clients(leads: DataFrame, min_share: float = 0.05) -> DataFrame:
    """``(client_id, n_leads, lead_share)`` of client ids that have at least ``min_share`` of all leads.

    Such an id is a CRM default rather than a person. Leads are counted by distinct id; those without
    a client count in the whole. A lead that was sent with different clients counts for each of them.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must lie in (0, 1]")
    per_client = (
        leads.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(F.count_distinct("lead_id").alias("n_leads"))
    )
    total = leads.select(F.count_distinct("lead_id").cast("double")).scalar()
    share = F.try_divide(F.col("n_leads").cast("double"), total)
    return per_client.withColumn("lead_share", share).filter(F.col("lead_share") >= F.lit(float(min_share)))


def _flag_placeholder(df: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Add ``is_placeholder``; the placeholder set has about 1 / min_share rows at most."""
    ph = F.broadcast(placeholders.select("client_id").withColumn("is_placeholder", F.lit(True)))
    return df.join(ph, "client_id", "left").withColumn(
        "is_placeholder", F.coalesce(F.col("is_placeholder"), F.lit(False))
    )


def client_placeholder_report(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    min_share: float = 0.05,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = attr.MIN_GAP,
) -> DataFrame:
    """The campaign report with placeholder clients' leads and sales beside the totals.

    Attribution is the report's own; the placeholder columns only split its
    results. ``cpl_without_placeholder`` divides the cost by the other
    clients' distinct leads and ``roas_without_placeholder`` the other
    clients' revenue by the cost, so the two show how far one default id
    moves the report.
    """
    placeholders = placeholder_clients(leads, min_share)
    matched = matched_leads(ads, clean_leads(leads, sources))
    attributed = attr.attribute_purchases(matched, purchases, window_days, mode)

    ph = F.col("is_placeholder")
    lead_parts = _flag_placeholder(matched, placeholders).groupBy(*REPORT_KEY).agg(
        F.count_distinct("lead_id").alias("n_leads"),
        F.count_distinct(F.when(ph, F.col("lead_id"))).alias("n_leads_placeholder"),
        F.count_distinct(F.when(~ph, F.col("lead_id"))).alias("n_leads_other"),
    )
    sale_parts = _flag_placeholder(attributed, placeholders).groupBy(*REPORT_KEY).agg(
        F.count_distinct("purchase_id").alias("n_sales"),
        F.count_distinct(F.when(ph, F.col("purchase_id"))).alias("n_sales_placeholder"),
        _money_sum("m_purchase_amount").alias("revenue"),
        _money_sum(F.when(ph, F.col("m_purchase_amount"))).alias("revenue_placeholder"),
    )
    f = (
        spend_by_key(ads, REPORT_KEY)
        .join(lead_parts, REPORT_KEY, "left")
        .join(sale_parts, REPORT_KEY, "left")
        .filter(is_nonzero("ad_cost"))
    )
    return f.select(
        *REPORT_KEY,
        "clicks",
        "ad_cost",
        "n_leads",
        "n_leads_placeholder",
        "n_sales",
        "n_sales_placeholder",
        "revenue",
        "revenue_placeholder",
        cost_per_lead("ad_cost", "n_leads").alias("cpl"),
        cost_per_lead("ad_cost", "n_leads_other").alias("cpl_without_placeholder"),
        return_on_ad_spend("revenue", "ad_cost").alias("roas"),
        return_on_ad_spend(F.col("revenue") - F.col("revenue_placeholder"), "ad_cost").alias(
            "roas_without_placeholder"
        ),
    )


def sales_by_purchase_month(attributed: DataFrame) -> DataFrame:
    """Attributed sales and revenue per campaign, by ad month and by purchase month.

    Each attributed row is counted twice, once under each month label, in a
    single aggregation; a month's two counts differ by the sales whose
    purchase fell in another month than the ad that brought the lead.
    """
    labels = F.explode(
        F.array(
            F.struct(F.col("ad_year_month").alias("year_month"), F.lit(True).alias("by_ad")),
            F.struct(year_month("purchase_created_at").alias("year_month"), F.lit(False).alias("by_ad")),
        )
    ).alias("m")
    rows = attributed.select(
        "d_utm_source", "d_utm_medium", "d_utm_campaign", "purchase_id", "m_purchase_amount", labels
    ).select(
        "m.year_month",
        "m.by_ad",
        "d_utm_source",
        "d_utm_medium",
        "d_utm_campaign",
        "purchase_id",
        "m_purchase_amount",
    )
    by_ad = F.col("by_ad")
    out = rows.filter(F.col("year_month").isNotNull()).groupBy(
        "year_month", "d_utm_source", "d_utm_medium", "d_utm_campaign"
    ).agg(
        F.count_distinct(F.when(by_ad, F.col("purchase_id"))).alias("n_sales_ad_month"),
        _money_sum(F.when(by_ad, F.col("m_purchase_amount"))).alias("revenue_ad_month"),
        F.count_distinct(F.when(~by_ad, F.col("purchase_id"))).alias("n_sales_purchase_month"),
        _money_sum(F.when(~by_ad, F.col("m_purchase_amount"))).alias("revenue_purchase_month"),
    )
    return out.select(*PURCHASE_MONTH_COLUMNS)

