"""17-digit wall-clock time codes, ``yyyyMMddHHmmssSSS`` in UTC, as used in request IDs and notify times.

Everything is column arithmetic on the digits, so the result does not depend on the session time zone and no
date parser runs per row (Spark's ``yyyyMMddHHmmssSSS`` pattern does not parse adjacent digits like these
anyway, and a parser that fails throws and catches an exception per bad value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000


def _digits(code: Column, start: int, length: int) -> Column:
    return F.substring(code, start, length).try_cast("int")


def _epoch_day(year: Column, month: Column, day: Column) -> Column:
    """Days since 1970-01-01 of a proleptic Gregorian date, by the days-from-civil formula.

    Months are counted from March so that the leap day ends the year: 153 days per 5 months, 365 days per
    year plus the leap rule, and 146,097 days per 400-year era. Pure arithmetic: no parser and no exception.
    """
    y = year - F.when(month <= 2, F.lit(1)).otherwise(F.lit(0))
    era = F.floor(y / F.lit(400))
    year_of_era = y - era * F.lit(400)
    month_from_march = (month + F.lit(9)) % F.lit(12)
    day_of_year = F.floor((F.lit(153) * month_from_march + F.lit(2)) / F.lit(5)) + day - F.lit(1)
    day_of_era = (year_of_era * F.lit(365) + F.floor(year_of_era / F.lit(4))
                  - F.floor(year_of_era / F.lit(100)) + day_of_year)
    return era * F.lit(146_097) + day_of_era - F.lit(719_468)


def _is_calendar_date(year: Column, month: Column, day: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    return (year >= 1) & month.between(1, 12) & (day >= 1) & (day <= month_days)


def is_time_code(code: Column) -> Column:
    """True when ``code`` is exactly 17 digits forming a real calendar date and time of day."""
    year, month, day = _digits(code, 1, 4), _digits(code, 5, 2), _digits(code, 7, 2)
    return (
        F.coalesce(code.rlike(r"\A[0-9]{17}\z"), F.lit(False))
        & _is_calendar_date(year, month, day)
        & (_digits(code, 9, 2) < 24)
        & (_digits(code, 11, 2) < 60)
        & (_digits(code, 13, 2) < 60)
    )


def time_code_millis(code: Column) -> Column:
    """Milliseconds since the epoch of a valid time code read as UTC; null for an invalid one."""
    year, month, day = _digits(code, 1, 4), _digits(code, 5, 2), _digits(code, 7, 2)
    millis = (
        _epoch_day(year, month, day).cast("bigint") * F.lit(_MS_PER_DAY)
        + _digits(code, 9, 2).cast("bigint") * F.lit(3_600_000)
        + _digits(code, 11, 2).cast("bigint") * F.lit(60_000)
        + _digits(code, 13, 2).cast("bigint") * F.lit(1_000)
        + _digits(code, 15, 3).cast("bigint")
    )
    return F.when(is_time_code(code), millis)


def utc_day_text(ts: Column) -> Column:
    """The UTC calendar day of a timestamp as ``yyyyMMdd``, whatever the session time zone."""
    epoch_day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(epoch_day), "yyyyMMdd")


def utc_instant(value) -> Column:
    """A literal point in time given as a UTC ``datetime`` or text such as ``'2026-03-15 00:00:00'``."""
    if hasattr(value, "strftime"):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value) + "+00:00").cast("timestamp")


def day_number(day: Column) -> Column:
    """Days from 1970-01-01 to a ``yyyyMMdd`` text; null when it is no calendar date."""
    return (time_code_millis(F.concat(day, F.lit("0" * 9))) / 86_400_000).cast("int")
