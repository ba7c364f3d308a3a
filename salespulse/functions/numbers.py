"""Number parsing and rounding as JVM-side column expressions.

Exports hold measures as text exactly as typed (``12``, `` 85% ``, ``12,5``,
``aprox 10``). A cell is a number only if, once white space is trimmed, it is
an optional sign, digits with at most one ``.`` and an optional exponent.
Everything else is unreadable; callers decide whether that means 0 or null.
The regular expression guards the cast, so Spark's looser cast rules (``1d``
is 1.0) never leak in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.functions import sqlexpr as _sql
from salespulse.functions.patterns import NUMBER_PATTERN, WHITE_SPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip white space of any kind (tabs, NBSP, ideographic space) at both ends."""
    if isinstance(c, str):
        return F.expr(_sql.trim_space(_sql.ident(c)))
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed cell reads as a number; false for null."""
    if isinstance(c, str):
        return F.expr(_sql.is_number(_sql.ident(c)))
    return F.coalesce(trim_space(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(c: Column | str, default: float | None = None) -> Column:
    """The cell as a double, or ``default`` (null unless given) when unreadable."""
    if isinstance(c, str):
        return F.expr(_sql.number(_sql.ident(c), default))
    trimmed = trim_space(c)
    parsed = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def parse_percent(c: Column | str, default: float | None = None) -> Column:
    """Like :func:`parse_number` after removing every ``%``; ``85%`` is 85, not 0.85."""
    if isinstance(c, str):
        return F.expr(_sql.percent(_sql.ident(c), default))
    return parse_number(F.regexp_replace(c, "%", ""), default)


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Scale, round half to even, unscale: 6.25 -> 6.2 at one digit.

    This is the rounding a vectorised float pipeline does; Spark's ``round``
    would round half up (6.3).
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_exact_binary(c: Column | str, digits: int = 1) -> Column:
    """Round on the double's exact binary value, ties to even, as text formatting does.

    ``2.675`` is stored as 2.67499999...; this gives 2.67 where
    :func:`round_half_even` would give 2.68.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", _col(c), F.lit(pattern)).try_cast("double")


def pct_rate(numerator: Column | str, denominator: Column | str, digits: int = 1) -> Column:
    """``numerator / denominator * 100`` rounded half to even, or 0.0 when the denominator is 0."""
    num, den = _col(numerator), _col(denominator)
    raw = num.cast("double") / den.cast("double") * F.lit(100.0)
    return F.when(den > 0, round_half_even(raw, digits)).otherwise(F.lit(0.0))
