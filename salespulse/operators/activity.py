"""Sales-rep activity against targets, and KPI health per store and period.

Both read the cleaned KPI export. Activity sums each measure and its target
per (rep, store, period), so repeated export rows count once each, and
reports actual / target (null when the target is 0). The store summary
gives, per store and period, the mean KPI and the share of rep rows under
the red and amber KPI levels (the amber level has no alert of its own; this
is where it is used).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.config import Thresholds
from salespulse.functions import sql_text as _q
from salespulse.operators import cleaning as _cleaning

# Measure and target column pairs of the KPI export.
ACTIVITY_PAIRS = (
    ("demos", "demos_target"),
    ("meetings", "meetings_target"),
    ("new_customers", "new_customers_target"),
    ("sales", "sales_target"),
)


def _ratio(actual: str, target: str) -> str:
    return f"CASE WHEN {target} <> 0 THEN {actual} / {target} END"


def rep_activity_vs_targets(kpis: DataFrame) -> DataFrame:
    """Per (rep, store, period): each activity, its target and actual / target."""
    sums = [F.expr(f"sum({c}) AS {c}") for pair in ACTIVITY_PAIRS for c in pair]
    grouped = kpis.groupBy("rep", "store", "period").agg(F.expr("count(1) AS n_rows"), *sums)
    ratios = [f"{_ratio(a, t)} AS {a}_ratio" for a, t in ACTIVITY_PAIRS]
    return grouped.selectExpr(
        "rep", "store", "period", "CAST(n_rows AS BIGINT) AS n_rows", *[c for pair in ACTIVITY_PAIRS for c in pair], *ratios
    )


def store_kpi_summary(kpis: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """Per (store, period): rep rows, distinct reps, mean KPI, shares under the red and amber levels."""
    red, amber = f"CAST({float(t.kpi_red)!r} AS DOUBLE)", f"CAST({float(t.kpi_amber)!r} AS DOUBLE)"
    return kpis.groupBy("store", "period").agg(
        F.expr("CAST(count(1) AS BIGINT) AS n_rows"),
        F.expr("CAST(count(DISTINCT rep) AS BIGINT) AS n_reps"),
        F.expr("avg(kpi) AS mean_kpi"),
        F.expr(f"count_if(kpi < {red}) / count(1) AS share_below_red"),
        F.expr(f"count_if(kpi < {amber}) / count(1) AS share_below_amber"),
    )


# Reference SQL (DuckDB, over views named after the tables).

_PAIR_COLS = ", ".join(f"sum({c}) AS {c}" for pair in ACTIVITY_PAIRS for c in pair)

REP_ACTIVITY_VS_TARGETS_SQL = f"""
SELECT rep, store, period, n_rows, {", ".join(c for pair in ACTIVITY_PAIRS for c in pair)},
       {", ".join(f"{_ratio(a, t)} AS {a}_ratio" for a, t in ACTIVITY_PAIRS)}
FROM (
  SELECT rep, store, period, count(*) AS n_rows, {_PAIR_COLS}
  FROM ({_cleaning.CLEAN_REP_KPIS_SQL}) k GROUP BY rep, store, period
) g
"""

STORE_KPI_SUMMARY_SQL = f"""
SELECT store, period, count(*) AS n_rows, count(DISTINCT rep) AS n_reps, avg(kpi) AS mean_kpi,
       count(*) FILTER (WHERE kpi < {_q.threshold('kpi_red', Thresholds.kpi_red)}) / count(*) AS share_below_red,
       count(*) FILTER (WHERE kpi < {_q.threshold('kpi_amber', Thresholds.kpi_amber)}) / count(*) AS share_below_amber
FROM ({_cleaning.CLEAN_REP_KPIS_SQL}) k GROUP BY store, period
"""
