"""Strict parsing of ISO date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(text) -> Column:
    """Parse yyyy-MM-dd text to a date; null stays null, anything else fails the job.

    Text with another layout (``2026/07/01``), an impossible day (``2026-02-30``) or
    nothing at all raises an error instead of quietly becoming null.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    valid = col.rlike(_ISO_DAY) & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == col)
    return F.when(col.isNull(), F.lit(None).cast("date")).when(valid, parsed).otherwise(
        F.raise_error(F.concat(F.lit("not an ISO date: '"), col, F.lit("'"))).cast("date")
    )
