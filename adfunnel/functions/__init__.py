"""Column expressions used by the operators (all JVM-side, no Python UDFs)."""

from adfunnel.functions.expressions import (
    blank_nulls,
    cost_per_lead,
    day_gap,
    day_gap_timestamps,
    is_nonzero,
    normalize_id,
    return_on_ad_spend,
    round_half_even,
    safe_ratio,
    year_month,
)

__all__ = [
    "blank_nulls",
    "cost_per_lead",
    "day_gap",
    "day_gap_timestamps",
    "is_nonzero",
    "normalize_id",
    "return_on_ad_spend",
    "round_half_even",
    "safe_ratio",
    "year_month",
]
