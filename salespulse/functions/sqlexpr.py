"""Spark SQL text for column expressions.

Building an expression from many ``pyspark.sql.functions`` calls costs one
driver-to-JVM round trip per call; the same expression written as SQL text
and handed to ``F.expr`` / ``selectExpr`` costs one. The operators build
their wide projections and aggregates this way. The strings are only
column expressions, parsed by Spark itself; they never hold data.
"""

from __future__ import annotations

from salespulse.functions.patterns import NUMBER_PATTERN, WHITE_SPACE


def ident(name: str) -> str:
    """A column name as a quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """A Spark SQL string literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_space(x: str) -> str:
    return f"regexp_replace({x}, {string(f'^{WHITE_SPACE}+|{WHITE_SPACE}+$')}, '')"


def number(x: str, default: float | None = None) -> str:
    """The cell as a double by the strict number rule; ``default`` (or null) when unreadable."""
    t = trim_space(x)
    parsed = f"(CASE WHEN {t} RLIKE {string(NUMBER_PATTERN)} THEN CAST({t} AS DOUBLE) END)"
    return parsed if default is None else f"coalesce({parsed}, CAST({float(default)!r} AS DOUBLE))"


def is_number(x: str) -> str:
    return f"coalesce({trim_space(x)} RLIKE {string(NUMBER_PATTERN)}, false)"


def percent(x: str, default: float | None = None) -> str:
    return number(f"replace({x}, '%', '')", default)


def year(x: str) -> str:
    """Year truncated toward zero as an int; null when unreadable or out of int range."""
    n = number(x)
    return f"(CASE WHEN {n} >= -2147483648.0 AND {n} < 2147483648.0 THEN CAST({n} AS INT) END)"


def in_list(x: str, values: tuple[str, ...] | list[str]) -> str:
    return f"{x} IN ({', '.join(string(v) for v in values)})"
