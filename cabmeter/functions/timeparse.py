"""Strict parsing of typed pickup times.

A scoring request carries its planned pickup as free text.  Only ISO-like
forms are accepted: ``YYYY-MM-DD``, optionally followed by one space or ``T``
and ``HH:MM``, ``HH:MM:SS`` or ``HH:MM:SS.ffffff`` (1 to 6 fraction digits),
with surrounding spaces or tabs ignored.  Anything else, impossible calendar
dates included, gives NULL instead of failing the job.  The result is a
zone-less timestamp equal to the wall-clock time as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.functions.trip_columns import col_of

# Accepted layout; [0-9] keeps full-width and other non-ASCII digits out.
PICKUP_TEXT_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?\z"
)


def _group(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, PICKUP_TEXT_PATTERN, idx)


def parse_pickup_text(text: Column | str) -> Column:
    """Parse typed pickup text into TIMESTAMP_NTZ, or NULL when it is not accepted."""
    trimmed = F.regexp_replace(col_of(text), r"^[ \t]+|[ \t]+\z", "")
    matches = trimmed.rlike(PICKUP_TEXT_PATTERN)

    def part(idx: int) -> Column:
        g = _group(trimmed, idx)
        return F.when(g == "", F.lit(0)).otherwise(g.cast("int"))

    year, month, day = part(1), part(2), part(3)
    hour, minute, whole_sec = part(4), part(5), part(6)
    frac = _group(trimmed, 7)
    frac_value = F.when(frac == "", F.lit(0)).otherwise(
        F.rpad(frac, 6, "0").cast("int")
    )
    seconds = (whole_sec.cast("decimal(16,6)") + frac_value.cast("decimal(16,6)") / F.lit(1000000)).cast(
        "decimal(16,6)"
    )
    in_range = (hour <= 23) & (minute <= 59) & (whole_sec <= 59)
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    return F.when(matches & in_range, ts)
