"""Spend, lead and sales aggregates and the campaign report built from them.

Every measure is aggregated to report grain *before* the funnel join: the
report joins three small aggregates on the report key, never raw rows, so ads
rows cannot be multiplied by leads or sales (and spend is summed once, from
all ads rows, whatever their source).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.expressions import (
    cost_per_lead,
    is_nonzero,
    return_on_ad_spend,
    year_month,
)
from adfunnel.operators import attribution as attr
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.matching import matched_leads
from adfunnel.schemas import (
    CONTENT_REPORT_KEY,
    DAILY_REPORT_KEY,
    DEFAULT_SOURCES,
    DEFAULT_WINDOW_DAYS,
    REPORT_COLUMNS,
    REPORT_KEY,
)

MONEY = "decimal(28,2)"


def _money_sum(col: str):
    """Sum of a money column; 0, not null, for a group of nulls."""
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def _with_ad_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the derived ad month if the key needs it."""
    if "ad_year_month" in key and "ad_year_month" not in df.columns:
        df = df.withColumn("ad_year_month", year_month("created_at"))
    return df


def spend_by_key(ads: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Clicks and cost per key, over every ads row whose key parts are all present."""
    tags = [c for c in key if c not in ("ad_year_month", "created_at")]
    # Null checks on the raw columns reach the Parquet scan as pushed filters.
    a = ads.select("created_at", *tags, "m_clicks", "m_cost").dropna(
        how="any", subset=["created_at", *tags]
    )
    a = _with_ad_keys(a, key)
    return a.groupBy(*key).agg(
        F.coalesce(F.sum("m_clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        _money_sum("m_cost").alias("ad_cost"),
    )


def spend_by_campaign(ads: DataFrame) -> DataFrame:
    """Clicks and ad cost per month and campaign, from all ads rows before any join."""
    return spend_by_key(ads, REPORT_KEY)


def leads_by_key(matched: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Distinct matched lead ids per key."""
    m = matched if "created_at" not in key else matched.withColumn("created_at", F.col("lead_created_at"))
    return m.groupBy(*key).agg(F.count_distinct("lead_id").alias("n_leads"))


def leads_by_campaign(matched: DataFrame) -> DataFrame:
    """Distinct matched leads per month and campaign."""
    return leads_by_key(matched, REPORT_KEY)


def approx_leads_by_campaign(matched: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct matched leads per month and campaign.

    The sketch keeps exact hash coupons while a group is small (a few
    thousand ids at ``lg_config_k=14``), so small counts come out exact; above
    that the relative standard error is about ``1.04 / sqrt(2**lg_config_k)``
    (0.8%). Each group carries one fixed-size sketch through the shuffle
    instead of every distinct (key, lead) pair, and sketches merge across
    partitions, so a month with billions of leads costs the same memory.
    """
    return matched.groupBy(*REPORT_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("lead_id", lg_config_k)).alias("n_leads_approx")
    )


def sales_by_key(attributed: DataFrame, key: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Distinct attributed purchases and their revenue (nulls as 0) per key."""
    a = attributed if "created_at" not in key else attributed.withColumn("created_at", F.col("lead_created_at"))
    return a.groupBy(*key).agg(
        F.count_distinct("purchase_id").alias("n_sales"),
        _money_sum("m_purchase_amount").alias("revenue"),
    )


def sales_by_campaign(attributed: DataFrame) -> DataFrame:
    """Distinct attributed purchases and their revenue per month and campaign."""
    return sales_by_key(attributed, REPORT_KEY)


def funnel(spend: DataFrame, leads: DataFrame, sales: DataFrame, key: Sequence[str]) -> DataFrame:
    """Spend rows with their leads and sales; missing measures stay null, never 0."""
    return spend.join(leads, list(key), "left").join(sales, list(key), "left")


def funnel_by_campaign(ads: DataFrame, matched: DataFrame, attributed: DataFrame) -> DataFrame:
    out = funnel(
        spend_by_key(ads, REPORT_KEY),
        leads_by_key(matched, REPORT_KEY),
        sales_by_key(attributed, REPORT_KEY),
        REPORT_KEY,
    )
    return out.select(*REPORT_KEY, "clicks", "ad_cost", "n_leads", "n_sales", "revenue")


def with_ratios(funnel_rows: DataFrame) -> DataFrame:
    """Add CPL and ROAS, rounded half to even at two decimals."""
    return funnel_rows.withColumn("cpl", cost_per_lead("ad_cost", "n_leads")).withColumn(
        "roas", return_on_ad_spend("revenue", "ad_cost")
    )


def report_from_parts(
    ads: DataFrame,
    matched: DataFrame,
    attributed: DataFrame,
    key: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Spend, leads and sales at ``key`` grain, zero-cost keys dropped, with ratios."""
    f = funnel(spend_by_key(ads, key), leads_by_key(matched, key), sales_by_key(attributed, key), key)
    f = f.filter(is_nonzero("ad_cost"))
    return with_ratios(f).select(
        *key, "clicks", "ad_cost", "n_leads", "n_sales", "revenue", "cpl", "roas"
    )


def campaign_report(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = attr.MIN_GAP,
) -> DataFrame:
    """Monthly clicks, cost, leads, sales, revenue, CPL and ROAS per campaign.

    One lazy plan: clean leads -> match them to ads -> attribute purchases ->
    aggregate the three funnel stages to report grain -> join them on the
    key -> drop zero-cost keys -> add the ratios. Nothing is collected.
    """
    matched = matched_leads(ads, clean_leads(leads, sources))
    attributed = attr.attribute_purchases(matched, purchases, window_days, mode)
    return report_from_parts(ads, matched, attributed, REPORT_KEY).select(*REPORT_COLUMNS)


def campaign_content_report(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = attr.MIN_GAP,
) -> DataFrame:
    """The campaign report at ad-content grain."""
    matched = matched_leads(ads, clean_leads(leads, sources))
    attributed = attr.attribute_purchases(matched, purchases, window_days, mode)
    return report_from_parts(ads, matched, attributed, CONTENT_REPORT_KEY)


def daily_funnel(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = attr.MIN_GAP,
) -> DataFrame:
    """Daily clicks, cost, leads, sales and revenue per campaign; no ratios, zero cost kept."""
    matched = matched_leads(ads, clean_leads(leads, sources))
    attributed = attr.attribute_purchases(matched, purchases, window_days, mode)
    key = DAILY_REPORT_KEY
    out = funnel(spend_by_key(ads, key), leads_by_key(matched, key), sales_by_key(attributed, key), key)
    return out.select(*key, "clicks", "ad_cost", "n_leads", "n_sales", "revenue")


def monthly_totals(report: DataFrame) -> DataFrame:
    """Totals per month across campaigns, with overall CPL and ROAS."""
    g = report.groupBy("ad_year_month").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        _money_sum("ad_cost").alias("ad_cost"),
        F.coalesce(F.sum("n_leads"), F.lit(0)).cast("bigint").alias("n_leads"),
        F.coalesce(F.sum("n_sales"), F.lit(0)).cast("bigint").alias("n_sales"),
        _money_sum("revenue").alias("revenue"),
    )
    return with_ratios(g)


def cost_per_lead_rows(funnel_rows: DataFrame) -> DataFrame:
    return funnel_rows.select(
        *REPORT_KEY, "ad_cost", "n_leads", cost_per_lead("ad_cost", "n_leads").alias("cpl")
    )


def return_on_ad_spend_rows(funnel_rows: DataFrame) -> DataFrame:
    return funnel_rows.select(
        *REPORT_KEY, "ad_cost", "revenue", return_on_ad_spend("revenue", "ad_cost").alias("roas")
    )


def spend_without_leads(funnel_rows: DataFrame) -> DataFrame:
    """Campaign months that cost money but brought no matched lead."""
    return funnel_rows.filter(is_nonzero("ad_cost") & F.col("n_leads").isNull()).select(
        *REPORT_KEY, "clicks", "ad_cost"
    )


def zero_cost_attributed_sales(attributed: DataFrame, spend: DataFrame) -> DataFrame:
    """Attributed sales whose campaign month cost nothing (the report drops them)."""
    zero = spend.filter(F.col("ad_cost") == 0).select(*REPORT_KEY)
    return attributed.join(zero, REPORT_KEY, "left_semi")


def mode_difference(report_min_gap: DataFrame, report_nearest: DataFrame) -> DataFrame:
    """Sales and revenue of both attribution rules side by side, where any differs from 0."""
    a = report_min_gap.select(
        *REPORT_KEY,
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales_min_gap"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue_min_gap"),
    )
    b = report_nearest.select(
        *REPORT_KEY,
        F.coalesce("n_sales", F.lit(0)).cast("bigint").alias("n_sales_nearest"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue_nearest"),
    )
    out = a.join(b, REPORT_KEY, "full_outer").na.fill(0)
    return out.filter(
        (F.col("n_sales_min_gap") != 0)
        | (F.col("revenue_min_gap") != 0)
        | (F.col("n_sales_nearest") != 0)
        | (F.col("revenue_nearest") != 0)
    )


def time_to_purchase_histogram(attributed_by_mode: dict[str, DataFrame]) -> DataFrame:
    """Attributed sales and revenue per day gap, one block per attribution rule."""
    parts = [
        a.groupBy("day_gap")
        .agg(F.count("*").alias("n_sales"), _money_sum("m_purchase_amount").alias("revenue"))
        .select(F.lit(mode).alias("mode"), "day_gap", "n_sales", "revenue")
        for mode, a in attributed_by_mode.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unattributed_revenue(purchases: DataFrame, attributed: DataFrame) -> DataFrame:
    """Per purchase month: all revenue and the part the attribution credits to campaigns."""
    # One record per purchase id: re-sent copies carry equal values; should
    # they differ, the latest loaded version counts.
    distinct_p = (
        purchases.filter(F.col("purchase_id").isNotNull())
        .groupBy("purchase_id")
        .agg(
            F.min(
                F.struct(
                    (-F.unix_micros("loaded_at")).alias("neg_loaded"),
                    "purchase_created_at",
                    "m_purchase_amount",
                )
            ).alias("p")
        )
        .select("purchase_id", "p.purchase_created_at", "p.m_purchase_amount")
    )
    credited = attributed.select("purchase_id").distinct().withColumn("credited", F.lit(True))
    joined = distinct_p.join(credited, "purchase_id", "left").withColumn(
        "purchase_month", year_month("purchase_created_at")
    )
    amount = F.coalesce(F.col("m_purchase_amount"), F.lit(0))
    is_cred = F.col("credited").isNotNull()
    return joined.filter(F.col("purchase_month").isNotNull()).groupBy("purchase_month").agg(
        F.count("*").alias("n_purchases"),
        F.sum(amount).cast(MONEY).alias("revenue"),
        F.count(F.when(is_cred, 1)).alias("n_attributed"),
        F.coalesce(F.sum(F.when(is_cred, amount)), F.lit(0)).cast(MONEY).alias("attributed_revenue"),
    )


def window_days_sweep(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    windows: Sequence[int] = tuple(range(0, 31)),
    sources: Sequence[str] = DEFAULT_SOURCES,
) -> DataFrame:
    """Total reported sales and revenue for every look-back window, both rules, in one job.

    Each sale adds to the totals at the shortest window that attributes it and leaves them where a longer one
    replaces it; a window's totals are the sum of these changes up to it. Only sales of keys that the report
    keeps (non-null key, non-zero cost) count, as in the report's totals.
    """
    matched = matched_leads(ads, clean_leads(leads, sources))
    kept_keys = spend_by_key(ads, REPORT_KEY).filter(is_nonzero("ad_cost")).select(*REPORT_KEY)
    # a purchase that two clients share is one sale of its key
    copies = Window.partitionBy(*REPORT_KEY, "purchase_id").orderBy("from_days")
    amount = F.coalesce("m_purchase_amount", F.lit(0)).cast(MONEY)
    changes = []
    for mode in attr.MODES:
        spans = attr.attribution_spans(matched, purchases, max(windows), mode).withColumn("mode", F.lit(mode))
        sales = spans.join(kept_keys, REPORT_KEY, "left_semi").withColumn("sale", (F.row_number().over(copies) == 1).cast("int"))
        starts = F.struct(F.col("from_days").alias("day"), F.col("sale").alias("n"), amount.alias("amount"))
        ends = F.struct(F.col("until_days").alias("day"), (-F.col("sale")).alias("n"), (-amount).alias("amount"))
        changed = sales.select("mode", F.inline(F.array(starts, ends)))
        changes.append(changed.groupBy("mode", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    every = F.explode(F.lit(sorted(set(windows)))).alias("window_days")
    all_rows = ads.sparkSession.createDataFrame([(m,) for m in attr.MODES], "mode string").select("mode", every)
    reached = (all_rows["mode"] == F.col("c.mode")) & (F.col("c.day") <= F.col("window_days"))
    return (
        all_rows.join(changes[0].unionByName(changes[1]).alias("c"), reached, "left")
        .groupBy(all_rows["mode"], "window_days")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_sales"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    )
