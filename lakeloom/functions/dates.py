"""Date and timestamp parsing of mixed-format text, as native expressions.

Each accepted form is first matched as a whole by one regular expression that
also checks the clock (hours 0-23, minutes and seconds 0-59), so text with extra
characters, outer spaces, two-digit years or fractions never parses by accident.
The date part is then parsed with a fixed pattern, which rejects impossible days
such as 31/02/2024; year 0 is rejected as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"

# Day-first loader dates: Y-M-D or D/M/Y, optionally whitespace and a valid time (dropped).
YMD_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}(\s+" + CLOCK + r")?\z"
DMY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}(\s+" + CLOCK + r")?\z"

# Month-first timestamp forms, tried in this order.
TS_YMD_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}([ T]" + CLOCK + r")?\z"
TS_MDY_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}( " + CLOCK + r")?\z"


def date_part(text: Column, fmt: str, guard: str) -> Column:
    """The day at the start of text that wholly matches ``guard``, read as ``fmt``; else null."""
    parsed = F.try_to_date(F.regexp_extract(text, r"^(\S+)", 1), fmt)
    return F.when(text.rlike(guard) & (F.year(parsed) >= 1), parsed)


def parse_date_multi(text: Column) -> Column:
    """Date of day-first text (``2024-3-5``, ``05/03/2024``, either with a time), else null."""
    return F.coalesce(date_part(text, "yyyy-M-d", YMD_PATTERN), date_part(text, "d/M/yyyy", DMY_PATTERN))


def date_or_text(text: Column) -> Column:
    """The parsed date as ``yyyy-mm-dd`` text, or the original text when it does not parse."""
    parsed = parse_date_multi(text)
    return F.when(parsed.isNotNull(), F.date_format(parsed, "yyyy-MM-dd")).otherwise(text)


def _timestamp_from(text: Column, guard: str, date_fmt: str) -> Column:
    with_time = F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit(date_fmt + " H:m:s"))
    date_only = F.try_to_timestamp(text, F.lit(date_fmt))
    parsed = F.when(text.rlike("[ T]"), with_time).otherwise(date_only)
    return F.when(text.rlike(guard) & (F.year(parsed) >= 1), parsed)


def coerce_timestamp(text: Column) -> Column:
    """Timestamp of ISO-like or month-first text (``2024-3-5 1:2:3``, ``05/03/2024``), else null."""
    return F.coalesce(_timestamp_from(text, TS_YMD_PATTERN, "yyyy-M-d"),
                      _timestamp_from(text, TS_MDY_PATTERN, "M/d/yyyy"))
