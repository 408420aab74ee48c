"""Attribution of purchases to matched leads within a look-back window.

Two rules are offered.

``min_gap`` (the default, as the original analysis codes it)
    Pair each purchase with every matched lead of its client, take the
    purchase's smallest signed day gap over *all* those pairs, and keep the
    pairs whose gap equals it and lies in ``[0, window_days]``. A lead dated
    after a purchase therefore voids it. Then each lead keeps its earliest
    purchase (lowest purchase id on a tie), each purchase its lowest lead id,
    and zero amounts are dropped last.

``nearest_prior`` (what the analysis says it intends)
    Each purchase takes the nearest matched lead of its client on or before
    it within the window (lowest lead id on a tie); each lead keeps its
    earliest purchase; zero amounts are dropped last.

Neither rule is computed through the lead x purchase pairs. The smallest gap
of a purchase is its day minus the client's *latest* matched lead day, so the
``min_gap`` rule only needs one pre-aggregated summary row per client. The
``nearest_prior`` rule is an as-of join run over per (client, day) summaries,
of which a client has at most one per calendar day, so even a placeholder
client that owns a third of all leads sorts only a few thousand rows. Every
aggregate is a partial (map-side) aggregate and every join is an equi-join;
adaptive execution splits skewed join partitions and broadcasts small sides
once their measured size allows it.

A longer window only ever changes a lead's first purchase to an earlier one, so
``attribution_spans`` states for which windows each sale counts, and a sweep over
many windows needs no copy of a sale per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.expressions import day_gap, is_nonzero
from adfunnel.schemas import ATTRIBUTION_COLUMNS, DEFAULT_WINDOW_DAYS, PAIR_COLUMNS

MIN_GAP = "min_gap"
NEAREST_PRIOR = "nearest_prior"
MODES = (MIN_GAP, NEAREST_PRIOR)

_AD_TAGS = ["ad_year_month", "d_utm_source", "d_utm_medium", "d_utm_campaign", "d_utm_content"]


def _checked(window_days: int) -> int:
    if window_days < 0:
        raise ValueError("window_days must not be negative")
    return int(window_days)


def _attributable_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows that can pair with a lead: a client and an id."""
    return purchases.select(
        "client_id", "purchase_id", "purchase_created_at", "m_purchase_amount"
    ).filter(F.col("client_id").isNotNull() & F.col("purchase_id").isNotNull())


def _purchase_order() -> Column:
    """Struct ordering a client's purchases: day, id, then amount (nulls first)."""
    return F.struct(
        "purchase_created_at",
        "purchase_id",
        "m_purchase_amount",
    )


# ---------------------------------------------------------------------------
# min_gap rule
# ---------------------------------------------------------------------------


def latest_lead_per_client(matched: DataFrame) -> DataFrame:
    """Per client: the latest matched lead day and, on that day, the lowest lead id.

    ``matched`` has the columns of ``matching.MATCHED_LEAD_COLUMNS``. Ties on
    the lead id go to the smallest ad tags, so the choice is repeatable.
    """
    pick = F.min(
        F.struct(
            (-F.unix_date("lead_created_at")).alias("neg_day"),
            F.col("lead_id"),
            *[F.col(c) for c in _AD_TAGS],
        )
    ).alias("s")
    return (
        matched.filter(F.col("lead_created_at").isNotNull())
        .groupBy("client_id")
        .agg(pick)
        .select(
            "client_id",
            F.date_from_unix_date(-F.col("s.neg_day")).alias("latest_lead_at"),
            "s.lead_id",
            *[F.col(f"s.{c}").alias(c) for c in _AD_TAGS],
        )
    )


def purchase_gaps(latest: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each attributable purchase row with its gap to the client's latest lead day and
    the purchase id's minimum over all its rows (``min_gap``)."""
    p = _attributable_purchases(purchases)
    pg = p.join(latest.select("client_id", "latest_lead_at"), "client_id", "inner")
    pg = pg.withColumn("day_gap", day_gap("purchase_created_at", "latest_lead_at"))
    return pg.withColumn("min_gap", F.min("day_gap").over(Window.partitionBy("purchase_id")))


def min_gap_by_purchase(matched: DataFrame, purchases: DataFrame) -> DataFrame:
    """Smallest signed day gap from any matched lead of the client to each purchase."""
    latest = latest_lead_per_client(matched).select("client_id", "latest_lead_at")
    p = _attributable_purchases(purchases).join(latest, "client_id", "inner")
    return p.groupBy("purchase_id").agg(
        F.min(day_gap("purchase_created_at", "latest_lead_at")).alias("min_gap")
    )


def _min_gap_candidates(latest: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase rows whose gap equals their purchase's minimum and is not negative."""
    pg = purchase_gaps(latest, purchases)
    return pg.filter((F.col("day_gap") == F.col("min_gap")) & (F.col("day_gap") >= 0))


def _first_candidate_per_client(cand: DataFrame, window_days: int) -> DataFrame:
    """``(client_id, p)``: every client's earliest purchase within the window."""
    return cand.filter(F.col("day_gap") <= window_days).groupBy("client_id").agg(F.min(_purchase_order()).alias("p"))


def lookback_join_min_gap(
    matched_rows: DataFrame,
    matched: DataFrame,
    purchases: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Lead-purchase pairs kept by the coded rule, once per pair occurrence.

    ``matched_rows`` is the output of ``match_leads_to_ads`` (one row per ad
    and lead row) and ``matched`` its lead side. Only leads on the client's
    latest lead day can have the minimal gap, so the pairs are that day's lead
    rows joined with the client's admissible purchases.
    """
    latest = latest_lead_per_client(matched).select("client_id", "latest_lead_at")
    cand = _min_gap_candidates(latest, purchases).filter(F.col("day_gap") <= window_days)
    leads_on_latest = matched_rows.join(
        latest,
        (matched_rows["client_id"] == latest["client_id"])
        & (matched_rows["lead_created_at"] == latest["latest_lead_at"]),
        "left_semi",
    ).select("lead_id", "lead_created_at", "client_id", *_AD_TAGS)
    pairs = leads_on_latest.join(
        cand.select("client_id", "purchase_id", "purchase_created_at", "m_purchase_amount", "day_gap"),
        "client_id",
    )
    return pairs.select(*PAIR_COLUMNS)


def first_purchase_per_lead_min_gap(
    matched: DataFrame, purchases: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Of the coded rule's pairs, each (client, lead)'s earliest purchase.

    All of a client's kept leads share the same admissible purchases, so each
    takes the client's first one.
    """
    latest = latest_lead_per_client(matched).select("client_id", "latest_lead_at")
    best = _first_candidate_per_client(_min_gap_candidates(latest, purchases), window_days)
    on_latest = matched.join(
        latest,
        (matched["client_id"] == latest["client_id"])
        & (matched["lead_created_at"] == latest["latest_lead_at"]),
        "left_semi",
    )
    per_lead = on_latest.groupBy("client_id", "lead_id").agg(
        F.min(F.struct("lead_created_at", *_AD_TAGS)).alias("l")
    )
    out = per_lead.join(best, "client_id")
    return out.select(
        "lead_id",
        "l.lead_created_at",
        "client_id",
        *[f"l.{c}" for c in _AD_TAGS],
        "p.purchase_id",
        "p.purchase_created_at",
        "p.m_purchase_amount",
        day_gap("p.purchase_created_at", "l.lead_created_at").alias("day_gap"),
    )


def one_lead_per_purchase_min_gap(
    matched: DataFrame,
    purchases: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
) -> DataFrame:
    """Coded rule after both de-duplications, before the zero-amount filter.

    One row per client with an admissible purchase: the client's
    first admissible purchase and its lowest lead id on the latest lead day.
    """
    latest = latest_lead_per_client(matched)
    best = _first_candidate_per_client(
        _min_gap_candidates(latest.select("client_id", "latest_lead_at"), purchases), _checked(window_days)
    )
    out = latest.join(best, "client_id")
    return out.select(
        "p.purchase_id",
        "client_id",
        "lead_id",
        "p.purchase_created_at",
        F.col("latest_lead_at").alias("lead_created_at"),
        "p.m_purchase_amount",
        *_AD_TAGS,
        day_gap("p.purchase_created_at", "latest_lead_at").alias("day_gap"),
    )


# ---------------------------------------------------------------------------
# nearest_prior rule
# ---------------------------------------------------------------------------


def nearest_prior_lead_per_purchase_day(matched: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each (client, purchase day): the client's nearest matched lead day on or
    before it, with that day's lowest lead id (no window limit yet).

    Both sides are first reduced to at most one row per client and calendar
    day, then a running ``last`` over each client's days carries the latest
    lead forward. Leads sort before purchases on the same day (gap 0 counts).
    """
    lead_day = (
        matched.filter(F.col("lead_created_at").isNotNull())
        .groupBy("client_id", "lead_created_at")
        .agg(F.min(F.struct("lead_id", *_AD_TAGS)).alias("l"))
        .select(
            "client_id",
            F.col("lead_created_at").alias("day"),
            F.lit(0).alias("kind"),
            F.struct(
                F.col("lead_created_at"),
                F.col("l.lead_id").alias("lead_id"),
                *[F.col(f"l.{c}").alias(c) for c in _AD_TAGS],
            ).alias("lead"),
        )
    )
    purchase_day = (
        _attributable_purchases(purchases)
        .select("client_id", F.col("purchase_created_at").alias("day"))
        .distinct()
        .select("client_id", "day", F.lit(1).alias("kind"), F.lit(None).cast(lead_day.schema["lead"].dataType).alias("lead"))
    )
    w = (
        Window.partitionBy("client_id")
        .orderBy("day", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = lead_day.unionByName(purchase_day)
    return (
        events.withColumn("prior", F.last("lead", ignorenulls=True).over(w))
        .filter((F.col("kind") == 1) & F.col("prior").isNotNull())
        .select("client_id", F.col("day").alias("purchase_created_at"), "prior")
    )


def lookback_join_nearest_prior(
    matched: DataFrame, purchases: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """One row per purchase id with a matched lead 0..window days before it:
    the nearest such lead, lowest lead id on a tie."""
    nearest = nearest_prior_lead_per_purchase_day(matched, purchases)
    p = _attributable_purchases(purchases).join(
        nearest, ["client_id", "purchase_created_at"], "inner"
    )
    p = p.withColumn("day_gap", day_gap("purchase_created_at", "prior.lead_created_at")).filter(
        F.col("day_gap") <= _checked(window_days)
    )
    # A purchase id normally has one row (or identical re-sent copies); the
    # minimum over a struct keeps the rule exact even when copies differ.
    best = p.groupBy("purchase_id").agg(
        F.min(
            F.struct(
                "day_gap",
                F.col("prior.lead_id").alias("lead_id"),
                F.col("prior.lead_created_at").alias("lead_created_at"),
                "client_id",
                *[F.col(f"prior.{c}").alias(c) for c in _AD_TAGS],
                "purchase_created_at",
                "m_purchase_amount",
            )
        ).alias("b")
    )
    return best.select("purchase_id", "b.*").select(*PAIR_COLUMNS)


def _first_purchase_order() -> Column:
    return F.struct(
        "purchase_created_at",
        "purchase_id",
        "m_purchase_amount",
        "lead_created_at",
        *_AD_TAGS,
        "day_gap",
    )


def first_purchase_per_lead_nearest_prior(
    matched: DataFrame, purchases: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Nearest-prior pairs, keeping each (client, lead)'s earliest purchase."""
    pairs = lookback_join_nearest_prior(matched, purchases, window_days)
    best = pairs.groupBy("client_id", "lead_id").agg(F.min(_first_purchase_order()).alias("b"))
    return best.select("client_id", "lead_id", "b.*")


# ---------------------------------------------------------------------------
# Public entry point
# ---------------------------------------------------------------------------


def attribute_purchases(
    matched: DataFrame,
    purchases: DataFrame,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = MIN_GAP,
) -> DataFrame:
    """One-to-one lead-to-purchase attribution, zero amounts removed last.

    ``matched`` is ``matching.matched_leads`` output. A zero first purchase
    uses up its lead: zeros are only dropped after de-duplication.
    """
    if mode == MIN_GAP:
        rows = one_lead_per_purchase_min_gap(matched, purchases, window_days)
    elif mode == NEAREST_PRIOR:
        rows = first_purchase_per_lead_nearest_prior(matched, purchases, window_days)
    else:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return rows.filter(is_nonzero("m_purchase_amount")).select(*ATTRIBUTION_COLUMNS)


def attribution_spans(matched: DataFrame, purchases: DataFrame, longest: int, mode: str = MIN_GAP) -> DataFrame:
    """Every sale that some window of 0 to ``longest`` days attributes, with the windows that do.

    A row of :func:`attribute_purchases` counts for windows from ``from_days`` to just below ``until_days``,
    which is ``longest + 1`` if no longer window replaces it.
    """
    if mode == MIN_GAP:
        # gaps count from the client's latest lead, so the first purchase has the smallest
        rows = attribute_purchases(matched, purchases, longest, mode)
        return rows.withColumn("from_days", F.col("day_gap")).withColumn("until_days", F.lit(longest + 1))
    # a lead that was sent with two days can have an earlier purchase at a larger gap
    pairs = lookback_join_nearest_prior(matched, purchases, longest)
    by_gap = pairs.groupBy("client_id", "lead_id", F.col("day_gap").alias("from_days")).agg(F.min(_first_purchase_order()).alias("b"))
    per_lead = Window.partitionBy("client_id", "lead_id").orderBy("from_days")
    shorter = F.min("b").over(per_lead.rowsBetween(Window.unboundedPreceding, -1))
    changes = by_gap.withColumn("shorter", shorter).filter(F.col("shorter").isNull() | (F.col("b") < F.col("shorter")))
    until = F.coalesce(F.lead("from_days").over(per_lead), F.lit(longest + 1))
    spans = changes.select("client_id", "lead_id", "b.*", "from_days", until.alias("until_days"))
    return spans.filter(is_nonzero("m_purchase_amount")).select(*ATTRIBUTION_COLUMNS, "from_days", "until_days")
