"""Exact decimal arithmetic for ratios and ages, rounded half away from zero."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact for decimals."""
    return F.call_function("div", a, b)


def ratio_2dp(num: Column, den: Column) -> Column:
    """num / den for non-negative integers, rounded half up to 2 places, as double."""
    n, d = num.cast("long"), den.cast("long")
    return idiv(F.lit(200) * n + d, F.lit(2) * d).cast("double") / F.lit(100.0)


def mean_of_ratios_2dp(nums: list[Column], dens: list[Column]) -> Column:
    """Mean of the fractions nums[i]/dens[i] that are present, rounded to 2 places.

    A term whose numerator is NULL is left out of the mean, which makes the
    first rows of a trailing frame shorter. The mean is formed exactly over a
    common denominator in DECIMAL(38,0); only the final value is a double.
    """
    present = [n.isNotNull() for n in nums]
    ones = [F.when(p, _dec(d)).otherwise(F.lit(1).cast("decimal(38,0)")) for p, d in zip(present, dens)]
    k = sum((F.when(p, F.lit(1)).otherwise(F.lit(0)) for p in present), F.lit(0))
    common = ones[0]
    for o in ones[1:]:
        common = common * o
    total = F.lit(0).cast("decimal(38,0)")
    for i, (p, n) in enumerate(zip(present, nums)):
        others = F.lit(1).cast("decimal(38,0)")
        for j, o in enumerate(ones):
            if j != i:
                others = others * o
        total = total + F.when(p, _dec(n) * others).otherwise(F.lit(0).cast("decimal(38,0)"))
    # mean = total / (k * common); round(100 * mean) = floor((200*total + k*common) / (2*k*common))
    numerator = F.lit(200).cast("decimal(38,0)") * total + _dec(k) * common
    denominator = F.lit(2).cast("decimal(38,0)") * _dec(k) * common
    return idiv(numerator, denominator).cast("double") / F.lit(100.0)


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from start to end (negative when start is later)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def days_1dp(micros: Column) -> Column:
    """Microseconds as days rounded half away from zero to 1 place, as double."""
    m = micros.cast("long")
    tenth = F.lit(MICROS_PER_DAY // 10)
    half = F.lit(MICROS_PER_DAY // 20)
    magnitude = idiv(F.abs(m) + half, tenth)
    return (F.signum(m).cast("long") * magnitude).cast("double") / F.lit(10.0)


def days(micros: Column) -> Column:
    """Microseconds as fractional days, as double."""
    return micros.cast("double") / F.lit(float(MICROS_PER_DAY))


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a zone-free datetime, independent of the
    Python process's and the session's time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
