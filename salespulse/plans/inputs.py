"""The report's inputs, read once and checked before any work starts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salespulse.config import Thresholds, load_thresholds
from salespulse.sources.tables import (
    ALERT_THRESHOLDS,
    CLOSED_DEALS,
    CRM_LEADS,
    FIELD_VISITS,
    REP_KPIS,
    STORE_RESULTS,
    read_table,
)

# Columns the report cannot run without, per input table.
REQUIRED_INPUT_COLUMNS: dict[str, tuple[str, ...]] = {
    STORE_RESULTS: ("row_no", "store", "year", "month", "sales", "leads"),
    REP_KPIS: ("row_no", "store", "rep", "period", "kpi"),
    CRM_LEADS: ("store", "approval", "stage"),
    FIELD_VISITS: ("store", "potential"),
    CLOSED_DEALS: (),
    ALERT_THRESHOLDS: ("name", "value"),
}


class MissingColumnsError(ValueError):
    """Raised with every missing required column of every input at once."""


@dataclass(frozen=True)
class ReportInputs:
    """One read of every input. Each DataFrame fixes its file list when created,
    so all sections computed from it see the same snapshot."""

    crm: DataFrame
    visits: DataFrame
    deals: DataFrame
    results: DataFrame
    kpis: DataFrame
    thresholds_table: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            CRM_LEADS: self.crm,
            FIELD_VISITS: self.visits,
            CLOSED_DEALS: self.deals,
            STORE_RESULTS: self.results,
            REP_KPIS: self.kpis,
            ALERT_THRESHOLDS: self.thresholds_table,
        }

    def thresholds(self) -> Thresholds:
        return load_thresholds(self.thresholds_table)


def check_inputs(tables: dict[str, DataFrame]) -> None:
    """Fail naming every missing required column of every table at once."""
    missing = [
        f"{table}.{col}"
        for table, cols in REQUIRED_INPUT_COLUMNS.items()
        if table in tables
        for col in cols
        if col not in tables[table].columns
    ]
    if missing:
        raise MissingColumnsError("missing required columns: " + ", ".join(missing))


def read_inputs(spark: SparkSession, base: str) -> ReportInputs:
    inputs = ReportInputs(
        crm=read_table(spark, base, CRM_LEADS),
        visits=read_table(spark, base, FIELD_VISITS),
        deals=read_table(spark, base, CLOSED_DEALS),
        results=read_table(spark, base, STORE_RESULTS),
        kpis=read_table(spark, base, REP_KPIS),
        thresholds_table=read_table(spark, base, ALERT_THRESHOLDS),
    )
    check_inputs(inputs.tables())
    return inputs
