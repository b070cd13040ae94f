"""Timestamp parsing and labels for the stored logs.

Each value is parsed on its own against a list of layouts. Layouts use the
letters yyyy, MM, dd, HH, mm and ss; other characters must appear literally.
Parsing builds the wall-clock value from its fields, so it never depends on
the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

from centerline.functions.text import _col, strip_ws

# Layouts every log reader accepts, tried in this order.
BASE_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd")
DEFAULT_EXTRA_LAYOUTS = ("MM/dd/yyyy HH:mm",)

_FIELDS = {"yyyy": ("year", r"(\d{4})"), "MM": ("month", r"(\d{2})"),
           "dd": ("day", r"(\d{2})"), "HH": ("hour", r"(\d{2})"),
           "mm": ("minute", r"(\d{2})"), "ss": ("second", r"([0-5]\d)")}


def _layout_regex(layout: str) -> tuple[str, list[str]]:
    pattern, fields, i = "^", [], 0
    while i < len(layout):
        if layout[i] == "'":
            end = layout.index("'", i + 1)
            pattern += re.escape(layout[i + 1:end])
            i = end + 1
            continue
        for token, (field, rx) in _FIELDS.items():
            if layout.startswith(token, i):
                pattern += rx
                fields.append(field)
                i += len(token)
                break
        else:
            pattern += re.escape(layout[i])
            i += 1
    return pattern + "$", fields


def _parse_layout(text: Column, layout: str) -> Column:
    pattern, fields = _layout_regex(layout)
    parts = {f: F.regexp_extract(text, pattern, n + 1).cast("int") for n, f in enumerate(fields)}
    ts = F.try_make_timestamp_ntz(
        parts.get("year"), parts.get("month", F.lit(1)), parts.get("day", F.lit(1)),
        parts.get("hour", F.lit(0)), parts.get("minute", F.lit(0)),
        parts.get("second", F.lit(0)))
    return F.when(text.rlike(pattern), ts)


def to_time(c, extra_layouts=DEFAULT_EXTRA_LAYOUTS) -> Column:
    """Parse trimmed text as a timestamp_ntz; anything unreadable is null."""
    text = strip_ws(c)
    layouts = list(BASE_LAYOUTS) + list(extra_layouts or ())
    return F.coalesce(*[_parse_layout(text, layout) for layout in layouts]).cast("timestamp_ntz")


def minute_label(c, missing: str = "N/A") -> Column:
    """``yyyy-MM-dd HH:mm``, or ``missing`` for null."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd HH:mm"), F.lit(missing))


def second_label(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def day_label(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def whole_days_between(earlier, later) -> Column:
    """Whole elapsed 24-hour periods from ``earlier`` to ``later``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return F.floor(micros / F.lit(86_400_000_000))
