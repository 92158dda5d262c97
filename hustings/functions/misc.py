"""Small column helpers shared by several operators: time, colour, formats."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def epoch_ms(text: str) -> int:
    """Epoch milliseconds of a UTC time given as ``2019-7-21`` or ``2015-10-21 00:00:00``."""
    text = text.strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            dt = datetime.strptime(text, fmt)
        except ValueError:
            continue
        return calendar.timegm(dt.timetuple()) * 1000
    raise ValueError(f"not a date or timestamp: {text!r}")


def ts_from_ms(ms: Column) -> Column:
    """Timestamp (an instant) from epoch milliseconds."""
    return F.timestamp_millis(ms)


def utc_day(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_month(ms: Column) -> Column:
    """First day of the UTC calendar month of epoch milliseconds."""
    return F.trunc(utc_day(ms), "month")


def utc_hour(ms: Column) -> Column:
    """Epoch milliseconds truncated to the UTC hour, as a timestamp."""
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def arrived_late(created_ms: Column, collected_at: Column, limit_ms: int = MS_PER_DAY) -> Column:
    """True when ``collected_at`` is more than ``limit_ms`` after ``created_ms``.

    Compared in microseconds, so a sub-millisecond excess still counts.
    """
    return (F.unix_micros(collected_at) - created_ms * F.lit(1000)) > F.lit(limit_ms * 1000)


def fixed6_ratio(num: Column, den: Column) -> Column:
    """``num / den`` written with exactly six decimals, rounded half up.

    Integer arithmetic on the exact fraction, so no binary rounding can move
    a tie: ``1/128`` gives ``0.007813``.  Both arguments are non-negative
    integers with ``den > 0``.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    micro = F.floor((num * F.lit(2_000_000) + den) / (den * F.lit(2))).cast("bigint")
    whole = F.floor(micro / F.lit(1_000_000)).cast("bigint")
    frac = F.pmod(micro, F.lit(1_000_000))
    return F.concat(whole.cast("string"), F.lit("."), F.lpad(frac.cast("string"), 6, "0"))


def fixed6(x: Column) -> Column:
    """A double written with six decimals, rounded half up.

    The value is first fixed to ten decimals, which absorbs last-bit
    differences (a mean summed in another order), so ``43.4714525`` always
    gives ``43.471453``.
    """
    return F.round(x.cast("decimal(38,10)"), 6).cast("decimal(38,6)").cast("string")


# Map colour scale: code 0 is red, code 2 is blue; a region without a winner
# is black.
SCALE_LOW = (0xFF, 0x00, 0x00)
SCALE_HIGH = (0x34, 0x98, 0xDB)
SCALE_MAX_CODE = 2
NO_DATA_COLOR = "#000000"


def scale_color(code: Column) -> Column:
    """``#RRGGBB`` interpolated linearly between the scale ends, rounded half up."""
    chans = []
    k = SCALE_MAX_CODE
    for lo, hi in zip(SCALE_LOW, SCALE_HIGH):
        # round_half_up((lo * k + (hi - lo) * code) / k) with integers only
        twice = F.lit(2 * lo * k) + F.lit(2 * (hi - lo)) * code.cast("bigint")
        chans.append(F.floor((twice + F.lit(k)) / F.lit(2 * k)).cast("int"))
    return F.when(code.isNull(), F.lit(NO_DATA_COLOR)).otherwise(
        F.format_string("#%02X%02X%02X", *chans))
