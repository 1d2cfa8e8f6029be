"""Small column-expression helpers.  All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal for a UTC wall-clock time.

    Casting text keeps the value independent of the session time zone, and
    the literal is constant-folded so filters on raw columns reach the scan.
    """
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def minus_hours(as_of, hours: float) -> Column:
    """``as_of`` minus a number of hours, as a literal."""
    return ts_lit(_parse(as_of) - dt.timedelta(hours=hours))


def minus_days(as_of, days: float) -> Column:
    return ts_lit(_parse(as_of) - dt.timedelta(days=days))


def _parse(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def parse_time(value) -> dt.datetime:
    """Accept a datetime or ISO text for an ``as_of`` argument."""
    return _parse(value)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and line breaks included
    (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def micros_between(later: Column, earlier: Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later``."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return micros_between(later, earlier).cast("double") / F.lit(1_000_000.0)


def pct_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * n / d rounded half-up to ``places`` decimals, exactly.  Doubles
    would round 1.005 the wrong way, so the rounding is done on integers."""
    return ratio_half_up(numerator, denominator, 100, places)


def ratio_half_up(numerator: Column, denominator: Column, multiplier: int, places: int) -> Column:
    """``multiplier * n / d`` rounded half-up to ``places`` decimals exactly.

    Works for non-negative integral ``n`` and positive integral ``d``.
    """
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    # whole-number division: the quotient of decimals is cut to a few places before it could be rounded
    scaled = F.call_function("div", F.lit(2 * multiplier * scale) * num + den, F.lit(2) * den)
    return (scaled.cast("double") / F.lit(float(scale))).cast("double")


def age_hours_half_up(as_of: Column, ts: Column, places: int = 1) -> Column:
    """Hours from ``ts`` to ``as_of`` rounded half-up to ``places`` decimals."""
    return ratio_half_up(micros_between(as_of, ts), F.lit(3_600_000_000), 1, places)
