"""Scalar column expressions.

Everything here builds a ``Column`` from built-in Spark functions so that it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: Column | str) -> Column:
    """``yyyy-MM`` label of a date (the report's month key)."""
    return F.date_format(_col(c), "yyyy-MM")


def normalize_id(c: Column | str) -> Column:
    """Id as text with all of its digits.

    Text ids stay as they are, except that a ``digits.0`` spelling (what a
    float round trip leaves behind) loses its ``.0``. Whole numeric ids go through
    ``bigint`` so that ``56531453.0`` becomes ``'56531453'`` rather than the
    scientific ``'5.6531453E7'`` a plain cast gives; others keep their fraction.
    """
    col = _col(c)
    fractional = F.typeof(col).rlike("^(float|double|decimal)")
    text = F.regexp_replace(col.cast("string"), r"^(\d+)\.0\z", "$1")
    whole = col.try_cast("bigint")
    return F.when(fractional & (whole == col.try_cast("double")), whole.cast("string")).otherwise(text)


def normalize_numeric_id(c: Column | str) -> Column:
    """Text of a numeric (float or integer) id column, without a fraction."""
    return _col(c).cast("bigint").cast("string")


def day_gap(purchase_date: Column | str, lead_date: Column | str) -> Column:
    """Signed whole days from the lead's day to the purchase's day."""
    return F.datediff(_col(purchase_date), _col(lead_date))


def day_gap_timestamps(later: Column | str, earlier: Column | str) -> Column:
    """Whole days between two timestamps, floored (``-1`` for one hour back)."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient as a double, null when either side is null or the divisor is 0.

    Money is divided as whole cents, which doubles hold exactly; a decimal quotient would already be
    rounded, and rounding it again can tip over a tie.
    """
    cents = [(_col(c) * 100).cast("double") for c in (numerator, denominator)]
    return F.try_divide(*cents)


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Round a double at ``places`` decimals, half to even, on the scaled value.

    Scaling first and rounding the scaled double half to even is what the
    analysts' spreadsheet expects: 0.125 -> 0.12, 0.545 -> 0.55,
    1.015 -> 1.01, 2.675 -> 2.68. Neither ``round`` (half up) nor ``bround``
    (exact half even on the decimal) gives all four.
    """
    scale = float(10**places)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def cost_per_lead(cost: Column | str, n_leads: Column | str) -> Column:
    """Ad cost over distinct leads, two decimals; null without leads."""
    return round_half_even(safe_ratio(cost, n_leads))


def return_on_ad_spend(revenue: Column | str, cost: Column | str) -> Column:
    """Revenue over ad cost as a ratio, two decimals; null without revenue or cost."""
    return round_half_even(safe_ratio(revenue, cost))


def is_nonzero(c: Column | str) -> Column:
    """True unless the value equals 0; nulls count as non-zero."""
    return ~_col(c).eqNullSafe(F.lit(0))


def blank_nulls(c: Column | str) -> Column:
    """Text of a value with an empty string for null, for spreadsheet export."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))
