"""The campaign report per uploaded account (one archive = one account's export).

Ids are only unique within one archive, so every key that links rows
(campaign on both sides of the ad match, client between leads and purchases,
and the purchase id) is prefixed with the archive id before the ordinary
report runs; the prefix is split off the report rows afterwards. Because all
rows of a client or campaign share the same prefix, every ordering and
tie-break inside an archive is unchanged, and the whole upload set is still
one distributed job rather than one job per archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.expressions import normalize_id
from adfunnel.operators import attribution as attr
from adfunnel.operators.report import campaign_report
from adfunnel.schemas import DEFAULT_SOURCES, DEFAULT_WINDOW_DAYS, REPORT_COLUMNS

# ASCII unit separator: cannot occur in the numeric archive id it follows.
_SEP = "\u001f"


def _scoped(account: str, c: Column) -> Column:
    return F.when(c.isNotNull(), F.concat(F.col(account).cast("string"), F.lit(_SEP), c))


def per_account_report(
    ads: DataFrame,
    leads: DataFrame,
    purchases: DataFrame,
    account: str = "archive_id",
    sources: Sequence[str] = DEFAULT_SOURCES,
    window_days: int = DEFAULT_WINDOW_DAYS,
    mode: str = attr.MIN_GAP,
) -> DataFrame:
    """``campaign_report`` computed separately for every account, in one plan.

    Id-like tags are compared in normalised text form (``101.0`` equals ``101``).
    """
    a = ads.withColumn("d_utm_campaign", _scoped(account, normalize_id("d_utm_campaign"))).withColumn(
        "d_utm_content", normalize_id("d_utm_content")
    )
    l = leads.withColumn(
        "d_lead_utm_campaign", _scoped(account, normalize_id("d_lead_utm_campaign"))
    ).withColumn("d_lead_utm_content", normalize_id("d_lead_utm_content")).withColumn(
        "client_id", _scoped(account, normalize_id("client_id"))
    )
    p = purchases.withColumn("client_id", _scoped(account, normalize_id("client_id"))).withColumn(
        "purchase_id", _scoped(account, normalize_id("purchase_id"))
    )
    r = campaign_report(a, l, p, sources, window_days, mode)
    return r.select(
        F.substring_index("d_utm_campaign", _SEP, 1).cast("bigint").alias(account),
        *[
            F.substring_index("d_utm_campaign", _SEP, -1).alias(c) if c == "d_utm_campaign" else F.col(c)
            for c in REPORT_COLUMNS
        ],
    )
