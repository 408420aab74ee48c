"""How a campaign month's figures changed after its books closed.

Figures keep moving once a month is over: rows load late, clients buy later, and a later lead can void a
sale. Every record counts from its load until a newer version of it loads, so its validity says which
closing dates saw it. A record is only repeated for the closings whose reports it can change, which are one
or two as a rule, and all closings are computed side by side in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.expressions import day_gap, is_nonzero, year_month
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.report import MONEY, campaign_report
from adfunnel.schemas import AD_KEY, DEFAULT_SOURCES, DEFAULT_WINDOW_DAYS, LEAD_MATCH_KEY, REPORT_KEY

_FIGURES = {"ad_cost": MONEY, "n_leads": "bigint", "n_sales": "bigint", "revenue": MONEY}


def _month(day: Column) -> Column:
    """Months since year 0, to count with."""
    return F.year(day) * 12 + F.month(day) - 1


def _first_closing(loaded_at: Column, close_days: int) -> Column:
    """The first month whose books close after that time."""
    return _month(F.date_sub(loaded_at.cast("date"), close_days))


def record_versions(records: DataFrame, key: str) -> DataFrame:
    """``records`` with ``replaced_at``, when a newer version of the same id loaded, and ``latest``, whether none did."""
    versions = Window.partitionBy(key).orderBy("loaded_at", *[F.col(c).desc_nulls_last() for c in records.columns if c != "loaded_at"])
    newer = {"replaced_at": F.lead("loaded_at").over(versions), "latest": F.lead(F.lit(True)).over(versions).isNull()}
    return records.withColumns(newer)


def _latest(records: DataFrame, key: str) -> DataFrame:
    """The latest version of every record, from the same shuffle as all its versions."""
    return record_versions(records, key).where("latest").drop("replaced_at", "latest")


def _at_closings(rows: DataFrame, seen_at: Column, first: Column | None, last: Column, close_days: int) -> DataFrame:
    """A row per closing month from ``first`` to ``last`` that saw the record; ``seen_at`` is when it began to count."""
    start = _first_closing(seen_at, close_days)
    start = start if first is None else F.greatest(start, first)
    end = F.least(last, _first_closing(F.col("replaced_at"), close_days) - 1)  # least skips nulls
    return rows.withColumn("closing", F.explode(F.when(start <= end, F.sequence(start, end))))


def closed_spend(ads: DataFrame, close_days: int) -> DataFrame:
    """Ad cost per report key from the rows that had loaded when the key's month closed."""
    in_time = _first_closing(F.col("loaded_at"), close_days) <= _month(F.col("created_at"))
    rows = ads.dropna(subset=AD_KEY[:-1]).where(in_time).withColumn("ad_year_month", year_month("created_at"))
    return rows.groupBy(*REPORT_KEY).agg(F.coalesce(F.sum("m_cost"), F.lit(0)).cast(MONEY).alias("ad_cost"))


def leads_at_closings(ads: DataFrame, leads: DataFrame, sources: Sequence[str], close_days: int) -> DataFrame:
    """Matched leads, named as on the ad side, once per ``closing`` that saw the lead and an ad of it.

    Closings of months after the lead's are left out: the lead can't change what they report on their month.
    """
    first_ads = ads.dropna(subset=AD_KEY).groupBy(*AD_KEY).agg(F.min("loaded_at").alias("ad_loaded_at"))
    versions = clean_leads(record_versions(leads, "lead_id"), sources)
    same = [versions[lead] == first_ads[ad] for ad, lead in zip(AD_KEY, LEAD_MATCH_KEY, strict=True)]
    matched = versions.join(first_ads, same).withColumn("ad_year_month", year_month("created_at"))
    seen_at = F.greatest("loaded_at", "ad_loaded_at")
    return _at_closings(matched, seen_at, None, _month(F.col("created_at")), close_days)


def closed_sales(leads: DataFrame, purchases: DataFrame, window_days: int, close_days: int) -> DataFrame:
    """Sales and revenue per report key as attributed when the key's month closed.

    A client's latest lead decides, as in the report: it takes their first purchase of the look-back window.
    """
    day, tags = F.col("lead_created_at"), [F.col(c) for c in REPORT_KEY]
    latest = leads.groupBy("client_id", "closing").agg(F.min(F.struct((-F.unix_date(day)).alias("back"), "lead_id", day, *tags)).alias("lead"))
    latest = latest.where(_month(F.col("lead.lead_created_at")) == F.col("closing"))
    versions = record_versions(purchases, "purchase_id").dropna(subset=["client_id", "purchase_id"])
    bought = F.col("purchase_created_at")
    seen = _at_closings(versions, F.col("loaded_at"), _month(F.date_sub(bought, window_days)), _month(bought), close_days)
    gap = day_gap("purchase_created_at", "lead.lead_created_at")
    first = (
        seen.join(latest, ["client_id", "closing"])
        .where(gap.between(0, window_days))
        .groupBy("client_id", "closing", "lead")
        .agg(F.min(F.struct("purchase_created_at", "purchase_id", "m_purchase_amount")).alias("sale"))
    )
    sales = first.where(is_nonzero("sale.m_purchase_amount")).select("lead.*", "sale.*")
    revenue = F.coalesce(F.sum("m_purchase_amount"), F.lit(0)).cast(MONEY)
    return sales.groupBy(*REPORT_KEY).agg(F.count_distinct("purchase_id").alias("n_sales"), revenue.alias("revenue"))


def month_close_restatement(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    close_days: int = 10,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Each campaign month's figures at its closing (``closed_``) and over all rows (``final_``).

    A month closes ``close_days`` days after the first day of the next one, at midnight UTC, and its report
    then saw the rows with an earlier ``loaded_at`` and the latest version of each lead and purchase among
    them. Keys that either report has appear once, unchanged ones too; what one of them lacks reads as 0.
    """
    seen = leads_at_closings(ads, leads, sources, close_days)
    own = seen.where(_month(F.col("created_at")) == F.col("closing"))
    n_leads = own.groupBy(*REPORT_KEY).agg(F.count_distinct("lead_id").alias("n_leads"))
    sales = closed_sales(seen, purchases, window_days, close_days)
    closed = closed_spend(ads, close_days).where(is_nonzero("ad_cost")).join(n_leads, REPORT_KEY, "left").join(sales, REPORT_KEY, "left")
    final = campaign_report(ads, _latest(leads, "lead_id"), _latest(purchases, "purchase_id"), sources, window_days)
    named = [
        side.select(*REPORT_KEY, *[F.col(c).alias(f"{name}_{c}") for c in _FIGURES])
        for name, side in (("closed", closed), ("final", final))
    ]
    figures = [
        F.coalesce(f"{name}_{c}", F.lit(0)).cast(kind).alias(f"{name}_{c}") for name in ("closed", "final") for c, kind in _FIGURES.items()
    ]
    return named[0].join(named[1], REPORT_KEY, "full_outer").select(*REPORT_KEY, *figures)
