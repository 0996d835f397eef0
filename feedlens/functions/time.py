"""Time column functions: epoch milliseconds to text and back, in UTC.

Patterns use the calendar year ``yyyy`` (never the week year ``YYYY``). The
session time zone is UTC (see ``feedlens.session``); formatting goes through
``timestamp_millis`` so the instant, not a local wall clock, is formatted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts of event times, from day to second resolution.
DAY = "yyyyMMdd"
HOUR = "yyyyMMddHH"
MINUTE = "yyyyMMddHHmm"
SECOND = "yyyyMMddHHmmss"

# Epoch milliseconds of 1000-01-01T00:00:00Z and 10000-01-01T00:00:00Z: the
# range in which four-digit years can be written.
MIN_FOUR_DIGIT_MS = -30610224000000
END_FOUR_DIGIT_MS = 253402300800000


DAY_MS = 86_400_000


def _two(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def format_epoch_ms(ct: Column, pattern: str) -> Column:
    """Format epoch milliseconds as day, hour, minute or second text in UTC;
    null outside the years 1000-9999.

    The calendar day comes from ``date_from_unix_date`` and the clock from
    arithmetic on the milliseconds of the day, so the result does not depend
    on the session time zone.
    """
    if pattern not in (DAY, HOUR, MINUTE, SECOND):
        raise ValueError(f"unsupported time layout {pattern!r}")
    in_range = (ct >= F.lit(MIN_FOUR_DIGIT_MS)) & (ct < F.lit(END_FOUR_DIGIT_MS))
    day_no = F.floor(ct / F.lit(DAY_MS)).cast("int")
    of_day = F.pmod(ct, F.lit(DAY_MS))
    text = F.date_format(F.date_from_unix_date(day_no), DAY)
    if pattern in (HOUR, MINUTE, SECOND):
        text = F.concat(text, _two(F.floor(of_day / 3_600_000)))
    if pattern in (MINUTE, SECOND):
        text = F.concat(text, _two(F.floor(F.pmod(of_day, F.lit(3_600_000)) / 60_000)))
    if pattern == SECOND:
        text = F.concat(text, _two(F.floor(F.pmod(of_day, F.lit(60_000)) / 1000)))
    return F.when(in_range, text)


def parse_compact_utc(text: Column) -> Column:
    """Epoch milliseconds of a ``yyyyMMddHHmmss`` UTC text; null unless it is
    exactly 14 ASCII digits forming a real date and time (seconds 00-59).

    Independent of the session time zone.
    """
    digits = text.rlike(r"\A[0-9]{14}\z")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    seconds = part(13, 2)
    ts = F.try_make_timestamp(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                              seconds.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(digits & (seconds <= 59), F.unix_millis(ts))
