"""Date expressions: SAS day numbers, ISO dates, decades and day differences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the SAS calendar used by the arrival exports.
SAS_EPOCH = _dt.date(1960, 1, 1)

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sas_date(days: Column | str) -> Column:
    """Date from days since 1960-01-01.  NULL and 0 (the 'missing' marker) give
    NULL; negative days are valid dates before the epoch."""
    d = _col(days).try_cast("int")
    return F.date_add(F.lit(SAS_EPOCH), F.nullif(d, F.lit(0)))


def iso_date(text: Column | str) -> Column:
    """A ``yyyy-mm-dd`` text as a date; anything else, or an impossible day, is NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def decade_label(year: Column | str) -> Column:
    """The year rounded down to ten, followed by 's' (1999 -> '1990s'); NULL stays NULL."""
    y = _col(year).cast("int")
    return F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_col(end), _col(start))
