"""Column expressions shared by the operators (parsing, rounding, text keys)."""

from salespulse.functions.numbers import (
    WHITE_SPACE,
    is_number_text,
    parse_number,
    parse_percent,
    pct_rate,
    round_half_even,
    round_exact_binary,
    trim_space,
)
from salespulse.functions.text import MISSING_TOKENS, is_missing_cell, store_key
from salespulse.functions.months import MONTHS, month_number, month_rank

__all__ = [
    "WHITE_SPACE",
    "is_number_text",
    "parse_number",
    "parse_percent",
    "pct_rate",
    "round_half_even",
    "round_exact_binary",
    "trim_space",
    "MISSING_TOKENS",
    "is_missing_cell",
    "store_key",
    "MONTHS",
    "month_number",
    "month_rank",
]
