"""Text cell helpers: missing-value tokens and store-name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.functions.numbers import WHITE_SPACE, _col

# Cells that spreadsheet exports use to say "no value"; matched exactly.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")


def is_missing_cell(c: Column | str) -> Column:
    """True for null, empty or an exact missing-value token; never null itself."""
    col = _col(c)
    return col.isNull() | (col == "") | col.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The cell, or null when it is a missing-value token."""
    return F.when(~is_missing_cell(c), _col(c))


def store_key(c: Column | str) -> Column:
    """Case- and space-insensitive key: trim, collapse inner runs to one space, lower-case."""
    col = _col(c)
    trimmed = F.regexp_replace(col, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, f"{WHITE_SPACE}+", " "))
