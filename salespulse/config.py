"""Alert thresholds: named numbers that managers tune without touching code.

They live in the ``alert_thresholds`` table (name, value, description). The
table is a fixed parameter list, so it is read once into a frozen dataclass
and enters plans as literals, where Catalyst folds them into the predicates.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Thresholds:
    """Alert parameters; defaults are the values the weekly report ships with."""

    kpi_red: float = 0.40
    kpi_amber: float = 0.70
    no_sales_months_critical: float = 2
    no_sales_months_warning: float = 1
    conversion_red: float = 5.0
    conversion_amber: float = 13.0
    kpi_drop_critical: float = 40
    kpi_drop_warning: float = 20
    min_leads: float = 5
    potential_high: float = 12
    potential_medium: float = 6
    demos_high: float = 10
    demo_to_sale_low: float = 10

    @classmethod
    def names(cls) -> list[str]:
        return [f.name for f in dataclasses.fields(cls)]

    def as_dict(self) -> dict[str, float]:
        return dataclasses.asdict(self)

    def replace(self, **changes: float) -> "Thresholds":
        return dataclasses.replace(self, **changes)


def load_thresholds(table: DataFrame) -> Thresholds:
    """Read thresholds from a ``(name, value)`` table; unknown names are ignored,
    absent names keep their defaults. Of a name that is repeated the greatest value counts."""
    known = table.where(table["name"].isin(Thresholds.names()) & table["value"].isNotNull())
    values = {r["name"]: float(r["value"]) for r in known.groupBy("name").agg({"value": "max"}).toDF("name", "value").collect()}
    return Thresholds(**values)
