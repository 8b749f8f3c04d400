"""Date, time-of-day and duration expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in the sources, tried in this order; the first that parses wins.
# English month names; an impossible date such as 1999-02-30 parses under none of them.
DATE_FORMATS: tuple[str, ...] = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "yyyy-M-d H:m:s",
)

# Characters a plain number may be written with (surrounding white space included). Text
# made only of these is handed to the numeric cast, which rejects malformed numbers; this
# keeps words the cast would otherwise accept, such as NaN, Infinity or 1d, out.
NUMBER_CHARACTERS = "0123456789+-.eE \t\n\r\f\x0b"

MICROS_PER_SECOND = 1_000_000


def parse_date(c: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Text -> date by the first format that parses it; NULL when none does."""
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def parse_time_of_day(c: Column) -> Column:
    """``H:m:s`` text with hour 0-23 -> ``HH:mm:ss`` text; anything else NULL."""
    return F.date_format(F.try_to_timestamp(c, F.lit("H:m:s")), "HH:mm:ss")


def seconds_of_day(hhmmss: Column) -> Column:
    """``HH:mm:ss`` text -> seconds since midnight (int)."""
    parts = F.split(hhmmss, ":")
    return (
        parts.getItem(0).cast("int") * 3600
        + parts.getItem(1).cast("int") * 60
        + parts.getItem(2).cast("int")
    )


def hour_of(hhmmss: Column) -> Column:
    """Hour 0-23 of ``HH:mm:ss`` text."""
    return F.substring(hhmmss, 1, 2).cast("int")


def parse_date_part(c: Column) -> Column:
    """A year, month or day written as a number (``07``, ``7.0``) -> plain integer text.

    The number is rounded half to even; text that is not a number, and 0, give NULL.
    There is no range check.
    """
    numeric_text = F.translate(c, NUMBER_CHARACTERS, "") == ""
    whole = F.bround(F.when(numeric_text, c).try_cast("double"), 0).try_cast("bigint")
    return F.when(whole != 0, whole.cast("string"))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """Date of integer-text parts, NULL unless they form a valid calendar date (years 1-9999)."""
    y, m, d = (part.try_cast("int") for part in (year, month, day))
    month_start = F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))
    return F.when(d.between(1, F.dayofmonth(F.last_day(month_start))), F.make_date(y, m, d))


def sale_moment(year: Column, month: Column, day: Column, hhmmss: Column) -> Column:
    """Date parts and time of day as one timestamp without time zone; NULL if any is unusable."""
    seconds = F.make_dt_interval(secs=seconds_of_day(hhmmss).cast("decimal(18,6)"))
    return calendar_date(year, month, day).cast("timestamp_ntz") + seconds


def int_div(a: Column, b) -> Column:
    """Exact floor division of a non-negative integer by a positive one, as bigint."""
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - a % b) / b).cast("bigint")


def split_duration(micros: Column) -> tuple[Column, Column, Column, Column]:
    """Whole hours, minutes, seconds and milliseconds of a non-negative duration in microseconds."""
    hours = int_div(micros, 3600 * MICROS_PER_SECOND)
    minutes = int_div(micros, 60 * MICROS_PER_SECOND) % 60
    seconds = int_div(micros, MICROS_PER_SECOND) % 60
    millis = int_div(micros, 1000) % 1000
    return hours, minutes, seconds, millis


def duration_label(micros: Column) -> Column:
    """`` "hours": H "minutes": M "seconds": S "milliseconds": MS`` or NULL for NULL."""
    h, m, s, ms = split_duration(micros)
    return F.concat(
        F.lit(' "hours": '), h.cast("string"),
        F.lit(' "minutes": '), m.cast("string"),
        F.lit(' "seconds": '), s.cast("string"),
        F.lit(' "milliseconds": '), ms.cast("string"),
    )


def rounded_mean_micros(total_seconds: Column, count: Column) -> Column:
    """Mean of ``count`` gaps summing to ``total_seconds``, in whole microseconds, halves up.

    Integer arithmetic only, so the result does not depend on floating point.
    """
    total_micros = total_seconds.cast("bigint") * MICROS_PER_SECOND
    count = count.cast("bigint")
    return F.when(count > 0, int_div(total_micros * 2 + count, count * 2))
