"""Ordered series: latest-year store months and per-rep KPI histories.

Rows carry an export position (``row_no``) that breaks ties between rows of
the same month or period. Store months are ordered by month name (unknown
names rank after December); KPI rows by the period text as given, in binary
string order, so a day-first date such as ``15/12/2025`` sorts before
``2024-01``.

Each window is partitioned by store or by (rep, store). Those groups hold at
most a few years of monthly rows each, so no task ever sees more than one
short series per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.config import Thresholds
from salespulse.functions import sql_text as _q
from salespulse.functions import sqlexpr as _x
from salespulse.functions.months import MONTHS
from salespulse.operators import cleaning as _cleaning
from salespulse.operators import funnel as _funnel


def latest_year_rows(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows of the greatest year over the whole table (not per store).

    The maximum is a one-row aggregate, broadcast into a semi-join: its size
    is fixed at one row whatever the input size. With ``by``, which keeps several exports in ``clean`` apart, it is
    one row per export, and Spark picks the join.
    """
    latest = clean.groupBy(*by).agg(F.expr("max(year) AS year"))
    latest = latest if by else F.broadcast(latest)
    return clean.join(latest, on=[*by, "year"], how="left_semi").select(*clean.columns)


def _month_rank_sql(months: Sequence[str]) -> str:
    cases = " ".join(f"WHEN {_x.string(m)} THEN {i}" for i, m in enumerate(months, start=1))
    return f"CASE month {cases} ELSE {len(months) + 1} END"


def _ranked_months(latest: DataFrame, months: Sequence[str]) -> DataFrame:
    return latest.selectExpr("*", f"{_month_rank_sql(months)} AS month_rank")


def sales_streaks(latest: DataFrame, months: Sequence[str] = MONTHS, by: Sequence[str] = ()) -> DataFrame:
    """Per store: rows, trailing zero-sales rows back from the last row, and the last row's leads.

    The streak counts rows, not calendar months, stops at the first non-zero
    row and never reaches into an earlier year (``latest`` holds one year).
    A null store is a group of its own. ``by`` names columns that keep several exports apart.
    """
    keys = ", ".join([*by, "store"])
    from_last = latest.selectExpr(
        *by,
        "store",
        "sales",
        "leads",
        f"row_number() OVER (PARTITION BY {keys} ORDER BY {_month_rank_sql(months)} DESC, row_no DESC) AS rn",
    )
    return from_last.groupBy(*by, "store").agg(
        F.expr("count(1) AS n_rows"),
        F.expr("CAST(coalesce(min(CASE WHEN sales <> 0 THEN rn END) - 1, count(1)) AS BIGINT) AS zero_streak"),
        F.expr("max(CASE WHEN rn = 1 THEN leads END) AS latest_leads"),
    )


def store_sales_series(latest: DataFrame, months: Sequence[str] = MONTHS) -> DataFrame:
    """Per store, its month names, sales and leads as arrays in month order (then row order)."""
    return (
        _ranked_months(latest, months)
        .groupBy("store")
        .agg(F.expr("array_sort(collect_list(struct(month_rank, row_no, month, sales, leads))) AS e"))
        .selectExpr(
            "store",
            "transform(e, x -> x.month) AS months",
            "transform(e, x -> x.sales) AS sales",
            "transform(e, x -> x.leads) AS leads",
        )
    )


def rep_kpi_series(kpis: DataFrame) -> DataFrame:
    """Per (rep, store), period texts and KPI values in period order, then row order."""
    return (
        kpis.groupBy("rep", "store")
        .agg(F.expr("array_sort(collect_list(struct(period, row_no, kpi))) AS e"))
        .selectExpr("rep", "store", "transform(e, x -> x.period) AS periods", "transform(e, x -> x.kpi) AS kpis")
    )


def eligible_reps(kpis: DataFrame) -> DataFrame:
    """KPI rows of named reps; a null or empty rep name is never alerted on."""
    return kpis.where("rep IS NOT NULL AND rep <> ''")


def rep_kpi_trend(kpis: DataFrame, thresholds: Thresholds = Thresholds(), by: Sequence[str] = ()) -> DataFrame:
    """Per (rep, store) with two or more KPI rows: the last two values and their change.

    ``kpi_drop = previous * 100 - last * 100`` in double arithmetic and in
    that order, unrounded, so 0.57 -> 0.17 is 39.99999999999999, short of a
    40-point threshold. ``by`` names columns that keep several exports apart.
    """
    keys = ", ".join([*by, "rep", "store"])
    w = f"PARTITION BY {keys} ORDER BY period DESC, row_no DESC"
    last_two = eligible_reps(kpis).selectExpr(
        *by,
        "rep",
        "store",
        "kpi AS last_kpi",
        f"lead(kpi, 1) OVER ({w}) AS previous_kpi",
        f"row_number() OVER ({w}) AS rn",
        f"count(1) OVER (PARTITION BY {keys}) AS n_rows",
    ).where("rn = 1 AND n_rows >= 2")
    red = f"CAST({float(thresholds.kpi_red)!r} AS DOUBLE)"
    return last_two.selectExpr(
        *by,
        "rep",
        "store",
        "CAST(n_rows AS BIGINT) AS n_rows",
        "previous_kpi",
        "last_kpi",
        "previous_kpi * 100.0D - last_kpi * 100.0D AS kpi_drop",
        "(previous_kpi + last_kpi) / 2.0D * 100.0D AS recent_mean_pct",
        f"(previous_kpi < {red} AND last_kpi < {red}) AS both_low",
    )


def store_signals(streaks: DataFrame, conversion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest-year store streaks joined to funnel conversion; no funnel row gives nulls."""
    return streaks.join(conversion, on=[*by, "store"], how="left").selectExpr(
        *by,
        "store",
        "zero_streak",
        "latest_leads",
        "leads",
        "demos",
        "sales",
        "potential",
        "lead_to_sale_pct",
        "demo_to_sale_pct",
    )


# Reference SQL (DuckDB, over views named after the tables).

_KPI_RED = _q.threshold("kpi_red", Thresholds.kpi_red)

LATEST_YEAR_RESULTS_SQL = f"""
SELECT * FROM ({_cleaning.CLEAN_RESULTS_SQL}) c
WHERE year = (SELECT max({_q.year('year')}) FROM store_results WHERE coalesce({_q.year('year')} > 0, false))
"""

_RANKED_SQL = f"""
SELECT *, {_q.month_rank('month')} AS month_rank FROM ({LATEST_YEAR_RESULTS_SQL}) l
"""

SALES_STREAKS_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY month_rank DESC, row_no DESC) AS rn
  FROM ({_RANKED_SQL}) x
)
SELECT store, count(*) AS n_rows,
       CAST(coalesce(min(rn) FILTER (WHERE sales <> 0) - 1, count(*)) AS BIGINT) AS zero_streak,
       max(leads) FILTER (WHERE rn = 1) AS latest_leads
FROM r GROUP BY store
"""

STORE_SALES_SERIES_SQL = f"""
SELECT store,
       list(month ORDER BY month_rank, row_no) AS months,
       list(sales ORDER BY month_rank, row_no) AS sales,
       list(leads ORDER BY month_rank, row_no) AS leads
FROM ({_RANKED_SQL}) x GROUP BY store
"""

REP_KPI_SERIES_SQL = f"""
SELECT rep, store,
       list(period ORDER BY period, row_no) AS periods,
       list(kpi ORDER BY period, row_no) AS kpis
FROM ({_cleaning.CLEAN_REP_KPIS_SQL}) k GROUP BY rep, store
"""

REP_KPI_TREND_SQL = f"""
WITH r AS (
  SELECT rep, store, kpi,
         row_number() OVER (PARTITION BY rep, store ORDER BY period DESC, row_no DESC) AS rn,
         count(*) OVER (PARTITION BY rep, store) AS n_rows
  FROM ({_cleaning.CLEAN_REP_KPIS_SQL}) k
  WHERE rep IS NOT NULL AND rep <> ''
), t AS (
  SELECT rep, store, CAST(max(n_rows) AS BIGINT) AS n_rows,
         max(kpi) FILTER (WHERE rn = 2) AS previous_kpi, max(kpi) FILTER (WHERE rn = 1) AS last_kpi
  FROM r GROUP BY rep, store HAVING max(n_rows) >= 2
)
SELECT rep, store, n_rows, previous_kpi, last_kpi,
       previous_kpi * 100.0 - last_kpi * 100.0 AS kpi_drop,
       (previous_kpi + last_kpi) / 2.0 * 100.0 AS recent_mean_pct,
       (previous_kpi < {_KPI_RED} AND last_kpi < {_KPI_RED}) AS both_low
FROM t
"""

STORE_SIGNALS_SQL = f"""
SELECT s.store, s.zero_streak, s.latest_leads, c.leads, c.demos, c.sales, c.potential,
       c.lead_to_sale_pct, c.demo_to_sale_pct
FROM ({SALES_STREAKS_SQL}) s LEFT JOIN ({_funnel.CONVERSION_RATES_SQL}) c ON s.store = c.store
"""
