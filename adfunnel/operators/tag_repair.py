"""Leads whose damaged tags can be restored from the only ad that they fit.

Leads are first reduced to their different combinations of day and tags, so a combination that very many
leads share is compared with the day's ads once.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.operators.cleaning import MACRO_PATTERN, fold_source
from adfunnel.operators.dedup import latest_record
from adfunnel.schemas import AD_KEY, LEAD_TAGS

_AD_TAGS = AD_KEY[1:]
_COMBINATION = ["lead_created_at", *LEAD_TAGS]


def known_tag(tag: str) -> Column:
    """A tag without its case and outer white space; null if it is missing, blank or an unfilled macro."""
    folded = fold_source(tag)
    return F.when((folded != "") & ~F.col(tag).rlike(MACRO_PATTERN), folded)


def restored_tags(ads: DataFrame, leads: DataFrame) -> DataFrame:
    """The tags that each combination of day and tags should have: the combination and the array ``restored``.

    An ad fits if it ran that day and has every known tag, of which campaign or content must be one.
    Combinations that fit no ad, or ads with different tags, are left out.
    """
    known = {tag: f"known_{tag}" for tag in LEAD_TAGS}
    campaign, content = known["d_lead_utm_campaign"], known["d_lead_utm_content"]
    combinations = (
        leads.select(*_COMBINATION)
        .where("lead_created_at is not null")
        .distinct()
        .select("*", *[known_tag(tag).alias(name) for tag, name in known.items()])
        .withColumn("by_campaign", F.col(campaign).isNotNull())
        .withColumn("value", F.coalesce(campaign, content))
        .where("value is not null")
    )
    folded = [fold_source(tag).alias(f"folded_{tag}") for tag in _AD_TAGS]
    ways = F.array(
        F.struct(F.lit(True).alias("by_campaign"), F.col("folded_d_utm_campaign").alias("value")),
        F.struct(F.lit(False).alias("by_campaign"), F.col("folded_d_utm_content").alias("value")),
    )
    ran = ads.select(*AD_KEY).dropna().distinct().select("*", *folded).select("*", F.inline(ways))
    fits = (combinations["lead_created_at"] == ran["created_at"]) & (combinations["by_campaign"] == ran["by_campaign"]) & (combinations["value"] == ran["value"])
    for name, tag in zip(known.values(), _AD_TAGS, strict=True):
        fits &= F.col(name).isNull() | (F.col(name) == F.col(f"folded_{tag}"))
    tags = F.array(*_AD_TAGS)
    found = combinations.join(ran, fits).groupBy(*_COMBINATION).agg(F.min(tags).alias("restored"), F.max(tags).alias("last"))
    return found.where("restored = last").drop("last")


def repair_lead_tags(ads: DataFrame, leads: DataFrame) -> DataFrame:
    """The latest record of every lead with restored tags in place, and ``n_changed``, how many of them differ.

    Leads that fit no single combination of ad tags keep their own.
    """
    now = latest_record(leads, "lead_id")
    restored = restored_tags(ads, now).select(*[F.col(c).alias(f"__{c}") for c in _COMBINATION], "restored")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in _COMBINATION])
    new = {tag: F.coalesce(F.get("restored", F.lit(i)), tag) for i, tag in enumerate(LEAD_TAGS)}
    changed = reduce(add, [(~new[tag].eqNullSafe(F.col(tag))).cast("int") for tag in LEAD_TAGS])
    columns = [new[c].alias(c) if c in new else F.col(c) for c in leads.columns]
    return now.join(restored, same, "left").select(*columns, changed.alias("n_changed"))


def changed_leads(repaired: DataFrame) -> DataFrame:
    """The leads of :func:`repair_lead_tags` whose tags changed, with the tags named as in the ads."""
    tags = [F.col(own).alias(tag) for own, tag in zip(LEAD_TAGS, _AD_TAGS, strict=True)]
    return repaired.where("n_changed > 0").select("lead_id", "lead_created_at", "client_id", *tags, "n_changed")
