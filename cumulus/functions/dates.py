"""Reading time and day values written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by a space or T and HH:mm[:ss[.fff]], and
# an optional Z or +HH:MM / -HH:MM offset.
DAY_TEXT_PATTERN = (r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?"
                    r"(Z|[+-]\d{2}:\d{2})?)?$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` read as a UTC ``timestamp_ntz``; null if unreadable."""
    parsed = F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm"))
    return parsed.cast("timestamp_ntz")


def day_key(text: Column | str) -> Column:
    """The UTC calendar day of a date or date-time text, as ``yyyy-MM-dd``.

    Reads ``yyyy-MM-dd`` and ``yyyy-MM-dd[ T]HH:mm[:ss[.fff]][Z|±HH:MM]``;
    surrounding white space is ignored and an offset is converted to UTC.
    Anything else, including impossible dates, gives null without raising.
    Fractions of a second never move the day, so they are dropped.
    """
    t = F.trim(_col(text), F.lit(" \t\n\r\f\u000b"))
    ok = t.rlike(DAY_TEXT_PATTERN)
    day = F.regexp_extract(t, DAY_TEXT_PATTERN, 1)
    hm = F.regexp_extract(t, DAY_TEXT_PATTERN, 2)
    sec = F.regexp_extract(t, DAY_TEXT_PATTERN, 3)
    off = F.regexp_extract(t, DAY_TEXT_PATTERN, 4)
    clock = F.when(hm == "", F.lit("00:00")).otherwise(hm)
    seconds = F.when(sec == "", F.lit(":00")).otherwise(sec)
    zone = F.when((off == "") | (off == "Z"), F.lit("+00:00")).otherwise(off)
    iso = F.concat(day, F.lit("T"), clock, seconds, zone)
    ts = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(ok, F.date_format(ts, "yyyy-MM-dd"))
