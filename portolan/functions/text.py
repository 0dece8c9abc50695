"""Text cleaning for names and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capital I with dot above (U+0130) folds to a plain I; no other accent changes.
DOTTED_CAPITAL_I = "İ"


def normalize_text(col: Column | str) -> Column:
    """Upper-case, fold U+0130 to ``I`` and trim leading and trailing spaces.

    Only the space character is trimmed; tabs and inner spaces stay.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.translate(F.upper(c), DOTTED_CAPITAL_I, "I"))


def strip_quotes(col: Column | str) -> Column:
    """Remove every double quote character, wherever it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, '"', "")


def clean_name(col: Column | str) -> Column:
    """Country-name cleaning: normalise first, then drop quotes.

    Trimming happens before the quotes go, so padding inside quotes survives.
    """
    return strip_quotes(normalize_text(col))


def map_lookup(col: Column | str, mapping: dict[str, str]) -> Column:
    """Look a column up in a small literal dictionary; a miss (or NULL) gives NULL.

    For tiny, fixed dictionaries only; code books and alias lists that can grow
    are joined as tables instead (see ``operators.cleaning``).
    """
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return F.lit(None).cast("string")
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.try_element_at(F.create_map(*pairs), c)
