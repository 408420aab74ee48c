"""What clients did before and after they came in through an ad.

Both jobs first reduce leads and purchases to a row per client and day, so a placeholder client that owns a
large share of all rows has no more of them than there are days, and joins spread its days over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.expressions import is_nonzero
from adfunnel.operators.cleaning import clean_leads
from adfunnel.operators.dedup import latest_record
from adfunnel.operators.matching import matched_leads
from adfunnel.operators.report import MONEY, spend_by_campaign
from adfunnel.schemas import DEFAULT_SOURCES, DEFAULT_WINDOW_DAYS, REPORT_KEY


def purchase_days(purchases: DataFrame) -> DataFrame:
    """``(client_id, bought_on, n_purchases, revenue)`` of the latest version of every purchase that isn't 0."""
    counted = latest_record(purchases, "purchase_id").where(is_nonzero("m_purchase_amount"))
    return counted.groupBy("client_id", F.col("purchase_created_at").alias("bought_on")).agg(
        F.count("*").alias("n_purchases"), F.coalesce(F.sum("m_purchase_amount"), F.lit(0)).cast(MONEY).alias("revenue")
    )


def conversion_paths(leads: DataFrame, purchases: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS) -> DataFrame:
    """``(path, n_purchases, n_clients, revenue)``: the traffic sources on clients' ways to a purchase.

    A path lists the source of every lead that the client had from ``window_days`` days before the purchase
    to its day, by date and lead id; sources repeat as they occur and compare exactly. Purchases without such
    leads or without a client share the empty path. Of re-sent records the latest counts.
    """
    width = window_days + 1
    named = latest_record(leads, "lead_id").dropna(subset=["client_id", "d_lead_utm_source", "lead_created_at"])
    in_order = F.sort_array(F.collect_list(F.struct("lead_id", F.col("d_lead_utm_source").alias("source"))))
    lead_days = named.groupBy("client_id", F.col("lead_created_at").alias("came_on")).agg(in_order.alias("leads"))
    # a window reaches into two stretches of its own length at most
    stretch = F.floor(F.unix_date("came_on") / width)
    lead_days = lead_days.select(F.col("client_id").alias("client"), F.col("came_on"), "leads", stretch.alias("stretch"))
    last = F.floor(F.unix_date("bought_on") / width)
    bought = purchase_days(purchases).withColumn("at", F.explode(F.array(last - 1, last)))
    within = (
        (F.col("client_id") == F.col("client"))
        & (F.col("at") == F.col("stretch"))
        & F.col("came_on").between(F.date_sub("bought_on", window_days), F.col("bought_on"))
    )
    visits = F.sort_array(F.collect_list(F.when(F.col("came_on").isNotNull(), F.struct("came_on", "leads"))))
    path = F.flatten(F.transform(visits, lambda day: day["leads"]["source"]))
    ways = (
        bought.join(lead_days, within, "left")
        .groupBy("client_id", "bought_on", "n_purchases", "revenue")
        .agg(path.alias("path"))
    )
    return ways.groupBy("path").agg(
        F.sum("n_purchases").alias("n_purchases"),
        F.count_distinct("client_id").alias("n_clients"),
        F.sum("revenue").cast(MONEY).alias("revenue"),
    )


def campaign_payback(ads: DataFrame, leads: DataFrame, purchases: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES) -> DataFrame:
    """What the clients that each campaign month brought in spend in that month and each later one.

    A client belongs to the campaign of their first matched lead alone, the lowest lead id on a tie. All their
    purchases from that day on count: null amounts as 0, refunds against the revenue, amounts of 0 not at all.
    Every campaign month of the report has a row for ``months_since`` 0, and one for each later month with
    purchases; ``cumulative_revenue`` adds up the months so far.
    """
    cost = spend_by_campaign(ads).where(is_nonzero("ad_cost")).select(*REPORT_KEY, "ad_cost")
    matched = matched_leads(ads, clean_leads(latest_record(leads, "lead_id"), sources))
    first = matched.groupBy("client_id").agg(F.min(F.struct("lead_created_at", "lead_id", *REPORT_KEY)).alias("lead"))
    clients = first.select("client_id", F.col("lead.lead_created_at").alias("came_on"), *[f"lead.{c}" for c in REPORT_KEY])
    since = F.months_between(F.trunc("bought_on", "month"), F.trunc("came_on", "month")).cast("int")
    later = purchase_days(purchases).join(clients, "client_id").where("bought_on >= came_on").withColumn("months_since", since)
    months = later.groupBy(*REPORT_KEY, "months_since").agg(
        F.count_distinct("client_id").alias("n_buyers"), F.sum("n_purchases").alias("n_purchases"), F.sum("revenue").alias("revenue")
    )
    starts = cost.select(*REPORT_KEY, F.lit(0).alias("months_since"))
    rows = starts.join(months, [*REPORT_KEY, "months_since"], "left").unionByName(months.where("months_since > 0"), allowMissingColumns=True)
    sizes = clients.groupBy(*REPORT_KEY).agg(F.count("*").alias("n_clients"))
    so_far = Window.partitionBy(*REPORT_KEY).orderBy("months_since")
    return (
        rows.join(cost, REPORT_KEY)
        .join(sizes, REPORT_KEY, "left")
        .na.fill(0, ["n_clients", "n_buyers", "n_purchases", "revenue"])
        .select(
            *REPORT_KEY,
            "months_since",
            "ad_cost",
            "n_clients",
            "n_buyers",
            "n_purchases",
            F.col("revenue").cast(MONEY).alias("revenue"),
            F.sum("revenue").over(so_far).cast(MONEY).alias("cumulative_revenue"),
        )
    )
