"""Text builders for the reference SQL kept beside each query.

Each query that can state its result in plain SQL carries that SQL as a
module constant (``*_SQL``), written for DuckDB over views named after the
tables. The tests run it and compare it with the Spark result. These helpers
spell the shared cell rules once: white-space trimming, the number rule,
missing-value tokens and month order.
"""

from __future__ import annotations

from salespulse.functions.months import MONTHS
from salespulse.functions.numbers import NUMBER_PATTERN, WHITE_SPACE
from salespulse.functions.text import MISSING_TOKENS


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def num(x: str) -> str:
    """The cell as a double, null when unreadable."""
    t = trim(x)
    return f"(CASE WHEN regexp_matches({t}, '{NUMBER_PATTERN}') THEN CAST({t} AS DOUBLE) END)"


def num0(x: str) -> str:
    return f"coalesce({num(x)}, 0.0)"


def pct0(x: str) -> str:
    return num0(f"replace({x}, '%', '')")


def is_number(x: str) -> str:
    return f"coalesce(regexp_matches({trim(x)}, '{NUMBER_PATTERN}'), false)"


def year(x: str) -> str:
    n = num(x)
    return f"(CASE WHEN {n} >= -2147483648 AND {n} < 2147483648 THEN CAST(trunc({n}) AS INTEGER) END)"


def missing(x: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    return f"({x} IS NULL OR {x} = '' OR {x} IN ({tokens}))"


def month_rank(x: str) -> str:
    cases = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTHS, start=1))
    return f"(CASE {x} {cases} ELSE {len(MONTHS) + 1} END)"


def month_number(x: str) -> str:
    cases = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTHS, start=1))
    return f"(CASE {x} {cases} END)"


def rate(num_col: str, den_col: str) -> str:
    """Percentage rounded to one decimal half to even; 0 when the base is 0."""
    return (
        f"(CASE WHEN {den_col} > 0 THEN round_even(CAST({num_col} AS DOUBLE) / {den_col} * 100 * 10, 0) / 10 "
        f"ELSE 0.0 END)"
    )


def threshold(name: str, default: float) -> str:
    """A threshold read from the ``alert_thresholds`` table, or its default."""
    return f"coalesce((SELECT max(value) FROM alert_thresholds WHERE name = '{name}'), {float(default)!r})"
