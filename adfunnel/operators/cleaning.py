"""Row filters that profile and clean the lead and purchase tables.

Each filter keeps every qualifying input row once per occurrence and never
adds or changes a row, so the filters compose in any order and Catalyst fuses
consecutive ones into a single predicate pushed to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.functions.expressions import is_nonzero
from adfunnel.schemas import DEFAULT_SOURCES, LEAD_EMPTY_COLUMNS, LEAD_TAGS


def _all(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def _any(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def all_null(columns: Sequence[str]) -> Column:
    return _all(F.col(c).isNull() for c in columns)


def any_null(columns: Sequence[str]) -> Column:
    return _any(F.col(c).isNull() for c in columns)


def empty_leads(leads: DataFrame, columns: Sequence[str] = LEAD_EMPTY_COLUMNS) -> DataFrame:
    """Leads whose five tags and client are all null (empty text is a value)."""
    return leads.filter(all_null(columns))


def drop_empty_leads(leads: DataFrame, columns: Sequence[str] = LEAD_EMPTY_COLUMNS) -> DataFrame:
    """The complement of :func:`empty_leads`: at least one tag or the client present."""
    return leads.filter(_any(F.col(c).isNotNull() for c in columns))


def incomplete_leads(
    leads: DataFrame,
    columns: Sequence[str] = ("d_lead_utm_source", "d_lead_utm_medium", "d_lead_utm_campaign"),
) -> DataFrame:
    """Leads missing at least one of source, medium and campaign."""
    return leads.filter(any_null(columns))


def leads_with_all_tags(leads: DataFrame, tags: Sequence[str] = LEAD_TAGS) -> DataFrame:
    """Leads that carry all four join tags."""
    return leads.filter(_all(F.col(c).isNotNull() for c in tags))


def leads_with_client(leads: DataFrame, client_col: str = "client_id") -> DataFrame:
    """Leads that name a client; the placeholder client is kept like any other."""
    return leads.filter(F.col(client_col).isNotNull())


def leads_from_allowed_sources(
    leads: DataFrame,
    sources: Sequence[str] = DEFAULT_SOURCES,
    source_col: str = "d_lead_utm_source",
) -> DataFrame:
    """Leads whose source equals an allow-list entry exactly (case and spaces count)."""
    return leads.filter(F.col(source_col).isin(list(sources)))


def incomplete_leads_from_source(
    leads: DataFrame,
    source: str = DEFAULT_SOURCES[0],
    columns: Sequence[str] = ("d_lead_utm_medium", "d_lead_utm_campaign"),
) -> DataFrame:
    """Leads of one exact source that lack medium or campaign."""
    return leads.filter((F.col("d_lead_utm_source") == F.lit(source)) & any_null(columns))


def is_clean_lead(sources: Sequence[str] = DEFAULT_SOURCES, required: Sequence[str] = (*LEAD_TAGS, "client_id")) -> Column:
    """Whether a lead has an allowed source and every required column."""
    return F.col("d_lead_utm_source").isin(list(sources)) & _all(F.col(c).isNotNull() for c in required)


def clean_leads(
    leads: DataFrame,
    sources: Sequence[str] = DEFAULT_SOURCES,
    required: Sequence[str] = (*LEAD_TAGS, "client_id"),
) -> DataFrame:
    """Leads usable for attribution: allowed source, all join tags and a client.

    One filter; equal to :func:`leads_from_allowed_sources`, then
    :func:`leads_with_all_tags`, then :func:`leads_with_client`.
    """
    return leads.filter(is_clean_lead(sources, required))


def nonzero_purchases(purchases: DataFrame, amount_col: str = "m_purchase_amount") -> DataFrame:
    """Drop zero amounts; null amounts and refunds stay."""
    return purchases.filter(is_nonzero(amount_col))


# A template placeholder left unreplaced in a tag, such as ``{campaign_id}``.
MACRO_PATTERN = r"\{[A-Za-z0-9_]+\}"


def macro_tag_leads(
    leads: DataFrame,
    columns: Sequence[str] = (*LEAD_TAGS, "d_lead_utm_term"),
) -> DataFrame:
    """Leads whose UTM tags still hold an unreplaced template macro."""
    return leads.filter(_any(F.col(c).rlike(MACRO_PATTERN) for c in columns))


# Leading and trailing white space: ASCII, Unicode separators (the no-break
# space among them) and the control separators Python's str.strip also removes.
_EDGE_SPACE = r"^[\s\p{Z}\x{0085}\x{001C}-\x{001F}]+|[\s\p{Z}\x{0085}\x{001C}-\x{001F}]+$"


def fold_source(c: Column | str) -> Column:
    """Trim Unicode white space and lower-case a source tag."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))


def source_variant_leads(leads: DataFrame, sources: Sequence[str] = DEFAULT_SOURCES) -> DataFrame:
    """Source tags that exact matching loses: case or white-space variants of an allowed source.

    One row per raw tag with the allowed source it folds to and its distinct leads.
    """
    folded = {s.strip().lower(): s for s in sources}
    mapping = F.create_map(*[F.lit(x) for kv in folded.items() for x in kv])
    src = F.col("d_lead_utm_source")
    return (
        leads.select(src, "lead_id")
        .filter(src.isNotNull() & ~src.isin(list(sources)))
        .withColumn("allowed_source", mapping[fold_source(src)])
        .filter(F.col("allowed_source").isNotNull())
        .groupBy("d_lead_utm_source", "allowed_source")
        .agg(F.count_distinct("lead_id").alias("n_leads"))
    )
