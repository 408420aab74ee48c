"""Linking clean leads to the ads they came from, and leads to purchases.

``match_leads_to_ads`` is the plain five-column equi-join, one row per ads row
and lead row that agree. Attribution and the lead counts only need to know
*whether* a lead has an ad, so they use :func:`matched_leads`, a left-semi
join against the distinct ad keys: the ads side is pre-aggregated before the
shuffle and can never multiply lead rows.

``lead_purchase_pairs`` and the queries built on it list lead-purchase pairs
explicitly. Their output is quadratic per client by definition, so they exist
for auditing; the report path never builds them (see ``attribution``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.expressions import day_gap, year_month
from adfunnel.operators.cleaning import clean_leads
from adfunnel.schemas import AD_KEY, DEFAULT_SOURCES, LEAD_MATCH_KEY, PAIR_COLUMNS

MATCH_COLUMNS = [
    "created_at",
    "ad_year_month",
    "d_utm_source",
    "d_utm_medium",
    "d_utm_campaign",
    "d_utm_content",
    "m_clicks",
    "m_cost",
    "lead_id",
    "lead_created_at",
    "client_id",
]

# Lead-side columns of a matched lead, named as on the ad side.
MATCHED_LEAD_COLUMNS = [
    "client_id",
    "lead_id",
    "lead_created_at",
    "ad_year_month",
    "d_utm_source",
    "d_utm_medium",
    "d_utm_campaign",
    "d_utm_content",
]


def _key_condition(ads: DataFrame, leads: DataFrame):
    cond = None
    for a, l in zip(AD_KEY, LEAD_MATCH_KEY, strict=True):
        c = ads[a] == leads[l]
        cond = c if cond is None else cond & c
    return cond


def match_leads_to_ads(ads: DataFrame, leads_clean: DataFrame) -> DataFrame:
    """One row per ads row and clean lead with equal day, source, medium, campaign and content.

    Text compares exactly and null never matches. Repeated ads rows and
    re-sent leads multiply rows, as in any inner join.
    """
    a = ads.select(*AD_KEY, "m_clicks", "m_cost").alias("a")
    l = leads_clean.select("lead_id", "client_id", *LEAD_MATCH_KEY).alias("l")
    joined = a.join(l, _key_condition(a, l), "inner")
    return joined.select(
        F.col("a.created_at").alias("created_at"),
        year_month(F.col("a.created_at")).alias("ad_year_month"),
        F.col("a.d_utm_source").alias("d_utm_source"),
        F.col("a.d_utm_medium").alias("d_utm_medium"),
        F.col("a.d_utm_campaign").alias("d_utm_campaign"),
        F.col("a.d_utm_content").alias("d_utm_content"),
        F.col("a.m_clicks").alias("m_clicks"),
        F.col("a.m_cost").alias("m_cost"),
        F.col("l.lead_id").alias("lead_id"),
        F.col("l.lead_created_at").alias("lead_created_at"),
        F.col("l.client_id").alias("client_id"),
    )


def ad_keys(ads: DataFrame) -> DataFrame:
    """Distinct ad keys with no null part (only those can ever match)."""
    return ads.select(*AD_KEY).dropna(how="any").distinct()


def matched_leads(ads: DataFrame, leads_clean: DataFrame) -> DataFrame:
    """Clean lead rows that have at least one ads row of the same day and tags.

    Columns are named as on the ad side (``d_utm_*``) and carry the ad month.
    Each lead row appears once per occurrence, however many ads rows it
    matches; projected to :data:`MATCHED_LEAD_COLUMNS` it equals the distinct
    lead side of :func:`match_leads_to_ads`.
    """
    keys = ad_keys(ads)
    l = leads_clean.select("client_id", "lead_id", *LEAD_MATCH_KEY)
    cond = [l[lk] == keys[ak] for ak, lk in zip(AD_KEY, LEAD_MATCH_KEY, strict=True)]
    semi = l.join(keys, cond, "left_semi")
    return semi.select(
        "client_id",
        "lead_id",
        "lead_created_at",
        year_month("lead_created_at").alias("ad_year_month"),
        F.col("d_lead_utm_source").alias("d_utm_source"),
        F.col("d_lead_utm_medium").alias("d_utm_medium"),
        F.col("d_lead_utm_campaign").alias("d_utm_campaign"),
        F.col("d_lead_utm_content").alias("d_utm_content"),
    )


def unmatched_clean_leads(ads: DataFrame, leads_clean: DataFrame) -> DataFrame:
    """Clean lead rows with no ads row of the same day and tags (null dates never match)."""
    keys = ad_keys(ads)
    cond = [
        leads_clean[lk] == keys[ak] for ak, lk in zip(AD_KEY, LEAD_MATCH_KEY, strict=True)
    ]
    return leads_clean.join(keys, cond, "left_anti")


def matched_leads_from(
    ads: DataFrame, leads: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES
) -> DataFrame:
    """Clean the raw leads, then keep the rows that match an ad."""
    return matched_leads(ads, clean_leads(leads, sources))


#: A client's pairs are spread over cells of this many lead rows and purchase rows each.
ROWS_PER_CELL = 4096


def _in_cells(rows: DataFrame, cells: DataFrame, own: str, other: str) -> DataFrame:
    """``rows`` with the cell they belong to: a row has one place on its own side and all on the other."""
    placed = rows.join(cells, "client_id", "left")
    at = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own, F.lit(1)))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(other, F.lit(1)) - 1))
    return placed.select(*rows.columns, at.alias(own), every.alias(other))


def lead_purchase_pairs(
    matched_rows: DataFrame, purchases: DataFrame, rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Every matched row paired with every purchase row of the same (non-null) client.

    ``matched_rows`` is the output of :func:`match_leads_to_ads`. The day gap is
    the purchase day minus the lead day, negative when the purchase came first.
    Further columns of ``purchases`` named ``min_gap`` are kept behind it.

    A client with very many rows would give one task all of its pairs. Their
    rows are dealt into a grid of cells instead, as many as its row counts
    ask for, and every cell is joined on its own; most clients have one cell.
    """
    extra = [c for c in purchases.columns if c == "min_gap"]
    m = matched_rows.select(
        "lead_id",
        "lead_created_at",
        "client_id",
        "ad_year_month",
        "d_utm_source",
        "d_utm_medium",
        "d_utm_campaign",
        "d_utm_content",
    ).filter(F.col("client_id").isNotNull())
    p = purchases.select(
        "client_id", "purchase_id", "purchase_created_at", "m_purchase_amount", *extra
    ).filter(F.col("client_id").isNotNull())
    sizes = [
        rows.groupBy("client_id").agg(F.ceil(F.count("*") / rows_per_cell).alias(side))
        for side, rows in (("lead_cell", m), ("purchase_cell", p))
    ]
    cells = sizes[0].join(sizes[1], "client_id").filter("lead_cell > 1 OR purchase_cell > 1")
    pairs = _in_cells(m, cells, "lead_cell", "purchase_cell").join(
        _in_cells(p, cells, "purchase_cell", "lead_cell"), ["client_id", "lead_cell", "purchase_cell"]
    )
    return pairs.select(
        *PAIR_COLUMNS[:-1],
        day_gap("purchase_created_at", "lead_created_at").alias("day_gap"),
        *extra,
    )


def lead_after_purchase_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs whose lead is dated after the purchase (negative day gap)."""
    return pairs.filter(F.col("lead_created_at") > F.col("purchase_created_at"))


def time_order_violations(df: DataFrame, later: str, earlier: str) -> DataFrame:
    """Rows where ``later`` is after ``earlier``, for any two comparable columns."""
    return df.filter(F.col(later) > F.col(earlier))
