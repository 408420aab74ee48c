"""Keeping the latest version of re-delivered rows.

Loads re-deliver rows: an ads day arrives again with a later ``loaded_at``,
leads and purchases are re-sent. These operators keep one row per key, the
latest by load time, with a total order on the remaining columns so reruns
pick the same row. A window with ``row_number() == 1`` is planned by Spark as
a per-partition group limit, so only the winning row per key survives the
sort; keys here are row-level ids or ad days, never hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.schemas import AD_KEY


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key (nulls equal), the first in ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def ads_dedup(ads: DataFrame) -> DataFrame:
    """One row per ad day and key: the latest delivery, then most clicks, most cost,
    a null term before any term, then the lowest term."""
    order = [
        F.col("loaded_at").desc_nulls_last(),
        F.col("m_clicks").desc_nulls_last(),
        F.col("m_cost").desc_nulls_last(),
        F.col("d_utm_term").asc_nulls_first(),
    ]
    return latest_per_key(ads, AD_KEY, order)


def _all_columns_order(df: DataFrame, first: Sequence[Column]) -> list[Column]:
    rest = [F.col(c).asc_nulls_first() for c in df.columns]
    return [*first, *rest]


def latest_record(df: DataFrame, key: str) -> DataFrame:
    """The latest loaded record per id; equal-time copies are identical."""
    return latest_per_key(df, [key], _all_columns_order(df, [F.col("loaded_at").desc_nulls_last()]))
