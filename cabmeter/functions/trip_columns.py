"""Column expressions shared by cleaning, training and scoring.

Every function here returns a ``Column`` built from Spark's built-in
functions, so the expressions stay inside whole-stage code generation and
can be reused by batch jobs, streaming jobs and the scoring path alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Zones of the three airports (Newark, JFK, LaGuardia) in the taxi zone map.
AIRPORT_ZONE_IDS = (1, 132, 138)

# A trip of this many minutes or more is a long trip.
LONG_TRIP_MINUTES = 30.0

# Weekday numbers (Monday is 0) of Saturday and Sunday.
WEEKEND_DAYS = (5, 6)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that a missing amount fails every comparison."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def ntz_literal(text: str) -> Column:
    """A zone-less timestamp literal, folded to a constant by the optimizer."""
    return F.lit(text).cast("timestamp_ntz")


def duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Dropoff minus pickup in fractional minutes, exact to the microsecond.

    The difference is taken on wall-clock values, so it is never shifted by a
    time zone and 1,799.2 seconds stays below 30 minutes.
    """
    micros = F.timestamp_diff("MICROSECOND", col_of(pickup), col_of(dropoff))
    return (micros / F.lit(1e6)) / F.lit(60.0)


def pickup_hour(ts: Column | str) -> Column:
    return F.hour(col_of(ts)).cast("int")


def pickup_dayofweek(ts: Column | str) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(col_of(ts)).cast("int")


def is_weekend(dayofweek: Column | str) -> Column:
    return col_of(dayofweek).isin(*WEEKEND_DAYS).cast("int")


def airport_trip(pickup_zone: Column | str, dropoff_zone: Column | str) -> Column:
    """1 when either end is an airport zone; a NULL zone is not an airport."""
    hit = col_of(pickup_zone).isin(*AIRPORT_ZONE_IDS) | col_of(dropoff_zone).isin(*AIRPORT_ZONE_IDS)
    return F.coalesce(hit, F.lit(False)).cast("int")


def long_trip(duration_min: Column | str, threshold: float = LONG_TRIP_MINUTES) -> Column:
    return (col_of(duration_min) >= F.lit(threshold)).cast("int")


def integer_text(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Decimal text of an integer id: 1 gives "1", never "1.0"; NULL stays NULL.

    Fractional ids (possible when a file stores ids as doubles) raise an error
    instead of being truncated silently.
    """
    c = col_of(c)
    if dtype is None or isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long").cast("string")
    checked = F.when(
        c.isNotNull() & (F.isnan(c.cast("double")) | (c != F.floor(c))),
        F.raise_error(F.concat(F.lit("id is not an integer: "), c.cast("string"))),
    ).otherwise(c)
    return checked.cast("long").cast("string")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round a non-negative double to ``digits`` decimals, halves going up.

    Written as floor(x * 10^d + 0.5) / 10^d so that the same arithmetic can be
    stated in plain SQL by any engine and give bit-equal results.
    """
    scale = float(10 ** digits)
    return F.floor(col_of(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, or 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
