"""Rates, percentages, bands and day counts.

Rounding is half-to-even on the double value (``rint``), which is how the
feature and score files have always been rounded: 1/8 gives 0.12 and 3/8 gives
0.38.  Spark's ``round`` rounds half up and ``bround`` rounds the decimal form,
and both disagree with that on some fractions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_FROM = 70.0
MEDIUM_FROM = 40.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def failure_rate(failed, total) -> Column:
    """failed / total rounded half-even to two places; null when total is 0 or null."""
    share = F.try_divide(_col(failed).cast("double"), _col(total).cast("double"))
    return F.rint(share * 100) / 100


def risk_percent(probability) -> Column:
    """Probability as a percentage with one decimal, half-even on the double value."""
    return F.rint(_col(probability) * 100 * 10) / 10


def risk_band(pct, high: float = HIGH_FROM, medium: float = MEDIUM_FROM) -> Column:
    """HIGH from ``high``, MEDIUM from ``medium``, else LOW; NaN and null are LOW."""
    p = _col(pct)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit("LOW"))
        .when(p >= high, F.lit("HIGH"))
        .when(p >= medium, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` as a bigint (negative when start is later)."""
    return F.datediff(_col(end), _col(start)).cast("long")


def age_days(created_at, as_of: dt.date) -> Column:
    """Days from ``created_at`` to the day ``as_of``; it keeps counting after a cancellation."""
    return days_between(created_at, F.lit(as_of))


def month_start(day) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``, as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def normalized_status(status) -> Column:
    """Status with outer white space removed and lower-cased."""
    return F.lower(F.regexp_replace(_col(status), r"^\s+|\s+$", ""))
