"""Numbers read leniently from text or from exported doubles.

Bad input becomes NULL instead of failing the job, whatever the session's ANSI
setting: every conversion goes through ``try_cast`` behind a pattern check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  No thousands separators, exponents, NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_filled(col: Column | str) -> Column:
    """True when a text cell is not NULL and not blank after trimming spaces."""
    c = _col(col)
    return c.isNotNull() & (F.trim(c) != F.lit(""))


def decimal_text(col: Column | str) -> Column:
    """The trimmed text when it is a plain decimal number, else NULL."""
    t = F.trim(_col(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t)


def whole_part(col: Column | str) -> Column:
    """The digits before the decimal point, with their sign, as text of any length ('-33.8' -> '-033')."""
    return F.regexp_replace(decimal_text(col), r"^([+-]?)([0-9]*).*$", "$10$2")


def text_to_int(col: Column | str) -> Column:
    """Integer from text, truncating toward zero ('33.8' -> 33, '-33.8' -> -33).

    Anything that is not a decimal number, or does not fit in 32 bits, is NULL.
    """
    return decimal_text(col).try_cast("double").try_cast("int")


def text_to_float(col: Column | str) -> Column:
    """32-bit float from text; NULL unless the text is a decimal number."""
    return decimal_text(col).try_cast("float")


def to_int(col: Column | str) -> Column:
    """Integer from an exported double, truncating toward zero; NaN and overflow give NULL."""
    return _col(col).try_cast("int")


def code_text(col: Column | str, numeric: bool) -> Column:
    """Lookup key for a coded column.

    Numeric codes (exported as doubles) become integer text, so ``101.0`` reads
    ``'101'``; text codes are used exactly as stored, case and spaces included.
    """
    c = _col(col)
    if numeric:
        return c.try_cast("bigint").cast("string")
    return c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
