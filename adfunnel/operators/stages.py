"""How many rows each step of the campaign report keeps, without running the steps one by one.

Leads and purchases are reduced to a row per client that says how many of its rows every later step
would keep; the counts are sums over these rows. Each table is read twice: once for its own count, and once
for the client rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.expressions import is_nonzero, year_month
from adfunnel.operators.attribution import purchase_gaps
from adfunnel.operators.cleaning import any_null, clean_leads, is_clean_lead
from adfunnel.schemas import AD_KEY, DEFAULT_SOURCES, DEFAULT_WINDOW_DAYS, LEAD_MATCH_KEY


def _matches_by_client(ads: DataFrame, leads: DataFrame, sources: Sequence[str]) -> DataFrame:
    """``(client_id, matched, latest_lead_at, on_latest, leads_on_latest)`` of clients with a matched lead.

    ``matched`` counts pairs of a lead and an ads row, ``on_latest`` those of the client's latest matched day.
    """
    per_key = ads.select(*AD_KEY).dropna().groupBy(*[F.col(a).alias(b) for a, b in zip(AD_KEY, LEAD_MATCH_KEY, strict=True)])
    matched = clean_leads(leads, sources).join(per_key.agg(F.count("*").alias("n_ads")), LEAD_MATCH_KEY)
    days = matched.groupBy("client_id", "lead_created_at").agg(F.sum("n_ads").alias("n"), F.count_distinct("lead_id").alias("n_leads"))
    latest = F.max(F.struct("lead_created_at", "n", "n_leads")).alias("latest")
    return days.groupBy("client_id").agg(F.sum("n").alias("matched"), latest).select(
        "client_id",
        "matched",
        F.col("latest.lead_created_at").alias("latest_lead_at"),
        F.col("latest.n").alias("on_latest"),
        F.col("latest.n_leads").alias("leads_on_latest"),
    )


def stage_row_counts(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """``(stage, n_rows)`` for the tables and every step from clean leads to the report, in any order."""
    clients = _matches_by_client(ads, leads, sources).checkpoint()  # needed twice
    admissible = (F.col("day_gap") == F.col("min_gap")) & F.col("day_gap").between(0, window_days)
    first = F.min(F.when(admissible, F.struct("purchase_created_at", "purchase_id", "m_purchase_amount")))
    bought = purchase_gaps(clients, purchases).groupBy("client_id").agg(
        F.count("*").alias("n_purchases"), F.count_if(admissible).alias("n_admissible"), first.alias("first")
    )
    buys = F.col("n_admissible") > 0
    by_client = clients.join(bought, "client_id", "left").agg(
        F.sum("matched").alias("matched"),
        F.sum(F.col("matched") * F.col("n_purchases")).alias("pairs"),
        F.sum(F.col("on_latest") * F.col("n_admissible")).alias("in_window"),
        F.sum(F.when(buys, F.col("leads_on_latest"))).alias("one_per_lead"),
        F.count_if(buys).alias("one_per_purchase"),
        F.count_if(buys & is_nonzero("first.m_purchase_amount")).alias("attributed"),
    )
    key = [year_month("created_at").alias("month"), "d_utm_source", "d_utm_medium", "d_utm_campaign"]
    complete = ~any_null(["month", "d_utm_source", "d_utm_medium", "d_utm_campaign"])
    spend = ads.groupBy(*key).agg(F.count("*").alias("n"), F.coalesce(F.sum("m_cost"), F.lit(0)).alias("cost"))
    by_campaign = spend.agg(
        F.sum("n").alias("ads"), F.count_if(complete).alias("spend_groups"), F.count_if(complete & is_nonzero("cost")).alias("report")
    )
    by_lead = leads.agg(F.count("*").alias("leads"), F.count_if(is_clean_lead(sources)).alias("clean"))
    by_purchase = purchases.agg(F.count("*").alias("purchases"))
    counts = [df.na.fill(0).unpivot([], df.columns, "stage", "n_rows") for df in (by_campaign, by_lead, by_purchase, by_client)]
    return reduce(DataFrame.unionByName, counts)
