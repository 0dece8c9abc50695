"""Column expressions used by every job.  All are built-in Spark expressions, so
they stay inside whole-stage code generation and never call into Python."""

from portolan.functions.dates import (
    days_between,
    decade_label,
    iso_date,
    sas_date,
)
from portolan.functions.numbers import (
    DECIMAL_PATTERN,
    code_text,
    decimal_text,
    is_filled,
    ratio,
    text_to_float,
    text_to_int,
    to_int,
)
from portolan.functions.text import clean_name, map_lookup, normalize_text, strip_quotes

__all__ = [
    "DECIMAL_PATTERN",
    "clean_name",
    "code_text",
    "days_between",
    "decade_label",
    "decimal_text",
    "is_filled",
    "iso_date",
    "map_lookup",
    "normalize_text",
    "ratio",
    "sas_date",
    "strip_quotes",
    "text_to_float",
    "text_to_int",
    "to_int",
]
