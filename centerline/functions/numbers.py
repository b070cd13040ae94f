"""Number parsing and formatting expressions.

Uploaded and logged numbers are text. A value counts as a number only when
its trimmed text is a plain decimal or exponent literal; anything else
(currency signs, thousands separators, times, NaN, inf, suffixes) reads as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from centerline.functions.text import _col, strip_ws

# A plain decimal number with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def to_number(c) -> Column:
    """Parse text as a double; junk, blanks and nulls give 0.0."""
    text = strip_ws(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(F.lit(0.0))


def to_count(c) -> Column:
    """Parse text as a number truncated toward zero; junk gives 0."""
    return F.coalesce(to_number(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def sum_money(c) -> Column:
    """Sum of parsed amounts, 0.0 over no rows.

    Amounts below 1e15 are summed as decimals, exactly under any
    partitioning; larger ones, which are typing errors, as doubles.
    """
    amount = to_number(c)
    usual = F.abs(amount) < F.lit(1e15)
    return (F.coalesce(F.sum(F.when(usual, amount).cast("decimal(38,6)")).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(~usual, amount)), F.lit(0.0)))


def ratio(part, total) -> Column:
    """``part / total`` as a double; 0 when the total is 0."""
    return F.coalesce(F.try_divide(_col(part).cast("double"), _col(total).cast("double")),
                      F.lit(0.0))


def percent_label(part, total) -> Column:
    """``part / total * 100`` with one decimal and a % sign; ``0.0%`` for no total.

    Rounds half to even on the exact binary value, so 1 of 16 reads 6.2%.
    """
    pct = ratio(part, total) * F.lit(100.0)
    return F.concat(F.regexp_replace(F.format_number(pct, 1), ",", ""), F.lit("%"))


def compact_number(c) -> Column:
    """General format with six significant digits and no trailing zeros.

    700 -> 700, 630.5 -> 630.5, 0 -> 0, 1234567 -> 1.23457e+06.
    """
    value = _col(c)
    text = F.format_string("%g", value)
    text = F.regexp_replace(text, r"(\.\d*?)0+(e|$)", "$1$2")
    # Most values are small whole numbers, which need none of this.
    whole = (value >= 1) & (value < 1_000_000) & (value == F.floor(value))
    return F.when(whole, value.cast("bigint").cast("string")).otherwise(F.regexp_replace(text, r"\.(e|$)", "$1"))
