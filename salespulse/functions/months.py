"""Spanish month names as exported, and their order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salespulse.functions.numbers import _col

# Month names as the results export spells them, January to December
# (September is "Setiembre").
MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Setiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def month_number(c: Column | str, months: Sequence[str] = MONTHS) -> Column:
    """1..12 for an exact month name, null for anything else."""
    pos = F.array_position(F.array(*[F.lit(m) for m in months]), _col(c))
    return F.when(pos > 0, pos.cast("int"))


def month_rank(c: Column | str, months: Sequence[str] = MONTHS) -> Column:
    """1..12 for an exact month name; 13 (after December) for any other text or null."""
    return F.coalesce(month_number(c, months), F.lit(len(months) + 1))
