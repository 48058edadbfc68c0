"""Calendar expressions: month keys, quarters and opening-date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])$"
DAY_PATTERN = r"^[0-9]{8}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_month_key(c: Column | str) -> Column:
    """True for a valid ``yyyyMM`` text."""
    return _col(c).rlike(MONTH_PATTERN)


def parse_month(c: Column | str) -> Column:
    """``202301`` -> 2023-01-01; anything that is not a valid yyyyMM -> null."""
    x = _col(c)
    return F.when(x.rlike(MONTH_PATTERN), F.try_to_date(x, "yyyyMM"))


def parse_day(c: Column | str) -> Column:
    """``yyyyMMdd`` text -> date; null when empty, not eight digits or not a real date."""
    x = _col(c)
    return F.when(x.rlike(DAY_PATTERN), F.try_to_date(x, "yyyyMMdd"))


def days_since(month: Column | str, opened_on: Column | str) -> Column:
    """Days from the opening date to the first day of ``month`` (may be negative)."""
    return F.datediff(_col(month), parse_day(opened_on))


def month_of_year(month: Column | str) -> Column:
    return F.month(_col(month))


def quarter(month: Column | str) -> Column:
    return F.quarter(_col(month))


def year(month: Column | str) -> Column:
    return F.year(_col(month))


def year_quarter(month: Column | str) -> Column:
    """``2023-Q1`` style label."""
    m = _col(month)
    return F.concat(F.year(m).cast("string"), F.lit("-Q"), F.quarter(m).cast("string"))


def month_key(month: Column | str) -> Column:
    """Date -> ``yyyyMM`` text, the form of the raw feeds."""
    return F.date_format(_col(month), "yyyyMM")
