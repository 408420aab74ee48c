"""Which leads buy: by the phrases that people searched for, and as a chance for leads that are still fresh.

Both jobs look up purchases once per client and day with leads. Client ids that stand for no real person
take no part in it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.operators.dedup import latest_record
from adfunnel.operators.diagnostics import placeholder_clients
from adfunnel.operators.journeys import purchase_days
from adfunnel.operators.report import MONEY
from adfunnel.schemas import DEFAULT_WINDOW_DAYS

#: White space as Unicode has it, the no-break space included.
_SPACES = r"[\s\x0B\p{Z}\x{0085}\x{001C}-\x{001F}]+"
LONGEST_PHRASE = 3
#: How many leads of its own a group needs to count as much as the wider group around it.
PRIOR_LEADS = 200
SCORE_LEVELS = ("d_lead_utm_source", "d_lead_utm_medium", "d_lead_utm_campaign")


def leads_of_people(leads: DataFrame, min_share: float = 0.05) -> DataFrame:
    """The latest record of every lead with a date and a client who isn't a placeholder."""
    named = latest_record(leads, "lead_id").where("client_id is not null and lead_created_at is not null")
    # 1 / min_share clients at most, but for leads sent with several
    return named.join(placeholder_clients(leads, min_share), "client_id", "left_anti")


def sales_after_leads(people: DataFrame, purchases: DataFrame, window_days: int) -> DataFrame:
    """``(client_id, lead_created_at, sales)`` of the days whose leads buy within ``window_days``.

    ``sales`` has a struct ``(bought_on, n_purchases, revenue)`` for each day with purchases, so
    ``window_days + 1`` of them at most.
    """
    width = window_days + 1
    first = F.floor(F.unix_date("lead_created_at") / width)
    # a window reaches into two stretches of its own length at most
    days = people.select("client_id", "lead_created_at").distinct().withColumn("stretch", F.explode(F.array(first, first + 1)))
    bought = purchase_days(purchases).withColumn("stretch", F.floor(F.unix_date("bought_on") / width))
    within = F.col("bought_on").between(F.col("lead_created_at"), F.date_add("lead_created_at", window_days))
    sale = F.struct("bought_on", "n_purchases", "revenue")
    return days.join(bought, ["client_id", "stretch"]).where(within).groupBy("client_id", "lead_created_at").agg(F.collect_list(sale).alias("sales"))


def _phrases(words: str) -> Column:
    """Every different run of one to ``LONGEST_PHRASE`` neighbouring words."""

    def runs(length: int) -> Column:
        run = lambda _, at: F.when(at + length <= F.size(words), F.array_join(F.slice(words, at + 1, F.lit(length)), " "))
        return F.transform(words, run)

    return F.array_distinct(F.array_compact(F.concat(*[runs(n) for n in range(1, LONGEST_PHRASE + 1)])))


def search_phrase_sales(leads: DataFrame, purchases: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS, min_share: float = 0.05) -> DataFrame:
    """``(phrase, n_leads, n_buying_leads, n_purchases, revenue)`` of every phrase in a search term.

    A phrase is one to three neighbouring words in lower case. Leads count once per phrase, and so do
    purchases: one that follows several of a client's leads goes to the last of them. Null amounts count as 0,
    refunds against the revenue, amounts of 0 not at all.
    """
    sales = sales_after_leads(leads_of_people(leads, min_share), purchases, window_days)
    words = F.filter(F.split(F.lower("d_lead_utm_term"), _SPACES), lambda w: w != "")
    terms = latest_record(leads, "lead_id").select("client_id", "lead_created_at", words.alias("words")).where("size(words) > 0")
    buys = F.col("sales").isNotNull()
    rows = terms.join(sales, ["client_id", "lead_created_at"], "left").select(
        F.explode(_phrases("words")).alias("phrase"),
        F.when(buys, F.col("client_id")).alias("buyer"),
        F.when(buys, F.col("lead_created_at")).alias("came_on"),
        "sales",
    )
    days = rows.groupBy("phrase", "buyer", "came_on").agg(F.count("*").alias("n_leads"), F.first("sales").alias("sales"))
    next_day = F.lead("came_on").over(Window.partitionBy("phrase", "buyer").orderBy("came_on"))
    own = F.filter("sales", lambda s: F.col("next_day").isNull() | (s["bought_on"] < F.col("next_day")))
    n_purchases = F.aggregate("own", F.lit(0).cast("bigint"), lambda n, s: n + s["n_purchases"])
    revenue = F.aggregate("own", F.lit(0).cast(MONEY), lambda total, s: (total + s["revenue"]).cast(MONEY))
    return (
        days.withColumn("next_day", next_day)
        .withColumn("own", own)
        .groupBy("phrase")
        .agg(
            F.sum("n_leads").alias("n_leads"),
            F.coalesce(F.sum(F.when(F.col("buyer").isNotNull(), F.col("n_leads"))), F.lit(0)).alias("n_buying_leads"),
            F.coalesce(F.sum(n_purchases), F.lit(0)).alias("n_purchases"),
            F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def lead_purchase_scores(
    leads: DataFrame,
    purchases: DataFrame,
    score_from: dt.date,
    window_days: int = DEFAULT_WINDOW_DAYS,
    min_share: float = 0.05,
    levels: Sequence[str] = SCORE_LEVELS,
) -> DataFrame:
    """``(lead_id, client_id, lead_created_at, score)``: the chance that a lead from ``score_from`` on buys.

    Learnt from the leads whose window had ended by then. The share of buyers among all of them is refined
    tag by tag: by source, then by medium within it, then by campaign. Each group's share is drawn
    towards that of the group around it, the more so the fewer leads it has. Without earlier leads every
    score is 0.5.
    """
    people = leads_of_people(leads, min_share)
    start = F.lit(score_from)
    earlier = people.where(F.col("lead_created_at") < F.date_sub(start, window_days))
    buying = sales_after_leads(earlier, purchases, window_days).select("client_id", "lead_created_at", F.lit(1).alias("buys"))
    known = earlier.join(buying, ["client_id", "lead_created_at"], "left")
    sums = [F.count("*").alias("n"), F.count("buys").alias("n_buying")]
    groups = known.groupBy(*levels).agg(*sums)
    overall = groups.agg(((F.coalesce(F.sum("n_buying"), F.lit(0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).alias("score"))
    scored = people.where(F.col("lead_created_at") >= start).withColumn("score", overall.scalar())
    for depth in range(1, len(levels) + 1):
        tags = levels[:depth]
        level = groups.groupBy(*[F.col(t).alias(f"__{t}") for t in tags]).agg(F.sum("n").alias("n"), F.sum("n_buying").alias("n_buying"))
        same = F.lit(True)
        for tag in tags:
            same &= F.col(tag).eqNullSafe(F.col(f"__{tag}"))
        refined = (F.coalesce("n_buying", F.lit(0)) + PRIOR_LEADS * F.col("score")) / (F.coalesce("n", F.lit(0)) + PRIOR_LEADS)
        scored = scored.join(level, same, "left").withColumn("score", refined).select(*people.columns, "score")
    return scored.select("lead_id", "client_id", "lead_created_at", "score")
