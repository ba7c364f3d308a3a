"""The lead -> demo -> sale funnel per store, and its conversion rates.

Stages are exclusive, not cumulative: ``leads`` counts approved CRM records
still in stage ``CRM``, ``demos`` those in ``Demostracion`` and ``sales``
those in ``Ventas``. Rates can therefore exceed 100.

Each count is a grouped aggregate with map-side partial aggregation, so a
store holding a large share of the CRM rows costs no more than any other:
only one partial row per store and task crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions import sql_text as _q
from salespulse.functions import sqlexpr as _x
from salespulse.functions.time import utc_date


@dataclass(frozen=True)
class FunnelStages:
    """Labels of the approval flag and of the three counted stages, matched exactly."""

    approved: str = "AUTORIZADO"
    lead: str = "CRM"
    demo: str = "Demostracion"
    sale: str = "Ventas"


DEFAULT_STAGES = FunnelStages()


def approved_records(crm: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """Approved CRM rows (approval exactly as configured) with a store and a stage."""
    return crm.where(f"approval = {_x.string(stages.approved)} AND store IS NOT NULL AND stage IS NOT NULL")


def _stage_aggs(stages: FunnelStages):
    return [
        F.expr(f"count_if(stage = {_x.string(stages.lead)}) AS leads"),
        F.expr(f"count_if(stage = {_x.string(stages.demo)}) AS demos"),
        F.expr(f"count_if(stage = {_x.string(stages.sale)}) AS sales"),
    ]


def stage_counts(crm: DataFrame, stages: FunnelStages = DEFAULT_STAGES, by: Sequence[str] = ()) -> DataFrame:
    """Approved records per store in each funnel stage; other stages count in none.

    A store whose approved records are all in other stages still gets a row
    of zeros. ``by`` names columns that keep several exports in ``crm`` apart.
    """
    return approved_records(crm, stages).groupBy(*by, "store").agg(*_stage_aggs(stages))


def field_potential(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of potential drone sales seen in field visits per store; unreadable cells count 0."""
    return (
        visits.where("store IS NOT NULL")
        .groupBy(*by, "store")
        .agg(F.expr(f"sum({_x.number('potential', 0.0)}) AS potential"))
    )


def store_funnel(crm: DataFrame, visits: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """Stage counts joined to field potential; stores seen only in visits have no row.

    Both sides are aggregated before the join, so the join moves one row per
    store; AQE broadcasts the potential side when its measured size allows.
    """
    return join_potential(stage_counts(crm, stages), field_potential(visits))


def join_potential(counts: DataFrame, potential: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The funnel of each store from its stage counts and its field potential, 0 without visits."""
    return counts.join(potential, on=[*by, "store"], how="left").selectExpr(
        *by, "store", "leads", "demos", "sales", "coalesce(potential, 0.0D) AS potential"
    )


def with_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Add ``lead_to_sale_pct`` and ``demo_to_sale_pct``, one decimal, half to even, 0 on a 0 base."""
    return funnel.selectExpr("*", f"{_rate_sql('sales', 'leads')} AS lead_to_sale_pct",
                             f"{_rate_sql('sales', 'demos')} AS demo_to_sale_pct")


def _rate_sql(num: str, den: str) -> str:
    return (
        f"CASE WHEN {den} > 0 THEN rint(CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100.0D * 10.0D) / 10.0D "
        "ELSE 0.0D END"
    )


def conversion_rates(crm: DataFrame, visits: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """The store funnel with its lead-to-sale and demo-to-sale percentages."""
    return with_conversion_rates(store_funnel(crm, visits, stages))


def store_funnel_by_month(crm: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """Stage counts per store and UTC calendar month of lead entry (``yyyy-MM``)."""
    month = F.date_format(utc_date("created_at"), "yyyy-MM")
    return (
        approved_records(crm, stages)
        .withColumn("month", month)
        .groupBy("store", "month")
        .agg(*_stage_aggs(stages))
    )


def funnel_subtotals(crm: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """The funnel and its rates for every combination of store, month and rep, with all subtotals.

    ``level`` names the columns that a row is grouped by, such as ``store+rep``, or is ``total``. A null in one of them means
    rows without that value; columns not named are null. The leads are counted once, and the levels add up those counts.
    """
    month = F.date_format(utc_date("created_at"), "yyyy-MM")
    counts = approved_records(crm, stages).withColumn("month", month).groupBy("store", "month", "rep").agg(*_stage_aggs(stages))
    names = ("store", "month", "rep")
    chosen = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in names)
    levels = counts.cube(*names).agg(
        F.expr(f"coalesce(nullif(concat_ws('+', {chosen}), ''), 'total') AS level"), *(F.sum(c).alias(c) for c in ("leads", "demos", "sales"))
    )
    return with_conversion_rates(levels.select("level", *names, "leads", "demos", "sales"))


# Reference SQL (DuckDB, over views named after the tables).

_APPROVED_SQL = (
    "SELECT * FROM crm_leads WHERE approval = 'AUTORIZADO' AND store IS NOT NULL AND stage IS NOT NULL"
)
_STAGE_COUNTS_SELECT = (
    "count(*) FILTER (WHERE stage = 'CRM') AS leads, "
    "count(*) FILTER (WHERE stage = 'Demostracion') AS demos, "
    "count(*) FILTER (WHERE stage = 'Ventas') AS sales"
)

STAGE_COUNTS_SQL = f"""
SELECT store, {_STAGE_COUNTS_SELECT}
FROM ({_APPROVED_SQL}) a GROUP BY store
"""

FIELD_POTENTIAL_SQL = f"""
SELECT store, sum({_q.num0('potential')}) AS potential
FROM field_visits WHERE store IS NOT NULL GROUP BY store
"""

STORE_FUNNEL_SQL = f"""
SELECT s.store, s.leads, s.demos, s.sales, coalesce(p.potential, 0.0) AS potential
FROM ({STAGE_COUNTS_SQL}) s LEFT JOIN ({FIELD_POTENTIAL_SQL}) p ON s.store = p.store
"""

CONVERSION_RATES_SQL = f"""
SELECT *, {_q.rate('sales', 'leads')} AS lead_to_sale_pct, {_q.rate('sales', 'demos')} AS demo_to_sale_pct
FROM ({STORE_FUNNEL_SQL}) f
"""

STORE_FUNNEL_BY_MONTH_SQL = f"""
SELECT store, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, {_STAGE_COUNTS_SELECT}
FROM ({_APPROVED_SQL}) a GROUP BY ALL
"""

FUNNEL_SUBTOTALS_SQL = """
WITH counts AS (
  SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(store) = 0 THEN 'store' END, CASE WHEN grouping(month) = 0 THEN 'month' END,
                                   CASE WHEN grouping(rep) = 0 THEN 'rep' END), ''), 'total') AS level, store, month, rep,
         count(*) FILTER (WHERE stage = 'CRM') AS leads, count(*) FILTER (WHERE stage = 'Demostracion') AS demos,
         count(*) FILTER (WHERE stage = 'Ventas') AS sales
  FROM (SELECT *, strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month FROM crm_leads
        WHERE approval = 'AUTORIZADO' AND store IS NOT NULL AND stage IS NOT NULL) c
  GROUP BY CUBE (store, month, rep)
)
SELECT *, CASE WHEN leads > 0 THEN round_even(sales / leads * 1000, 0) / 10 ELSE 0 END,
       CASE WHEN demos > 0 THEN round_even(sales / demos * 1000, 0) / 10 ELSE 0 END
FROM counts
"""
