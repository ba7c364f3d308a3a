"""Cleaning of the monthly results and rep KPI exports, and export data quality.

Exports hold every measure as text. Cleaning parses each measure with one
strict number rule (see :mod:`salespulse.functions.numbers`), fills
unreadable measures with 0, and drops rows that cannot be placed in time: a
results row needs a year above 0, a KPI row a period text of 7 or more
characters. Dropped rows are not lost: :func:`rejected_rows` lists them with
the reason, as a quarantine beside the cleaned tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespulse.functions import sql_text as _q
from salespulse.functions import sqlexpr as _x
from salespulse.functions.patterns import WHITE_SPACE

RESULT_MEASURES = ("sales", "sales_target", "leads", "meetings", "avg_time_to_sale")
KPI_MEASURES = (
    "academy",
    "demos",
    "demos_target",
    "meetings",
    "meetings_target",
    "new_customers",
    "new_customers_target",
    "sales",
    "sales_target",
    "kpi",
)
MIN_PERIOD_LENGTH = 7


def conform_columns(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Rename export headers to our names and keep only mapped columns that exist, in map order.

    Renaming comes first, so headers with dots or spaces (``Prom. Tiempo
    Venta``) never have to be resolved as column paths.
    """
    present = {src: dst for src, dst in column_map.items() if src in df.columns}
    renamed = df.withColumnsRenamed(present)
    return renamed.select(*[_x.ident(dst) for dst in present.values()])


def with_optional_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add the columns that an export may lack, as null text."""
    return df.selectExpr("*", *[f"CAST(NULL AS STRING) AS {_x.ident(c)}" for c in names if c not in df.columns])


def parsed_year(c: str) -> Column:
    """Year as an int, truncated toward zero; null when unreadable or out of int range."""
    return F.expr(_x.year(_x.ident(c)))


def _valid_year_sql(c: str) -> str:
    return f"coalesce({_x.year(_x.ident(c))} > 0, false)"


def _valid_period_sql(c: str) -> str:
    return f"coalesce(length({_x.ident(c)}) >= {MIN_PERIOD_LENGTH}, false)"


def valid_year(c: str) -> Column:
    return F.expr(_valid_year_sql(c))


def valid_period(c: str) -> Column:
    return F.expr(_valid_period_sql(c))


def clean_results(results: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per results row with a valid year; every measure parsed, unreadable as 0.

    ``effectiveness`` loses every ``%`` before parsing and stays on the
    percent scale (``85%`` is 85). ``store`` and ``month`` are kept as given, and so are the columns of ``keep``.
    A measure that the export lacks is 0.
    """
    results = with_optional_columns(results, (*RESULT_MEASURES, "effectiveness"))
    return results.where(_valid_year_sql("year")).selectExpr(
        *keep,
        "CAST(row_no AS BIGINT) AS row_no",
        "store",
        f"{_x.year(_x.ident('year'))} AS year",
        "month",
        *[f"{_x.number(_x.ident(m), 0.0)} AS {m}" for m in RESULT_MEASURES],
        f"{_x.percent(_x.ident('effectiveness'), 0.0)} AS effectiveness",
    )


def clean_rep_kpis(kpis: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per KPI row with a usable period text; every measure parsed, unreadable as 0.

    The period is not parsed; ``kpi`` gets no percent handling, so ``57%``
    and ``0,57`` both read as 0. A measure that the export lacks is 0. The columns of ``keep`` are kept as given.
    """
    kpis = with_optional_columns(kpis, (*KPI_MEASURES, "kpi2"))
    return kpis.where(_valid_period_sql("period")).selectExpr(
        *keep,
        "CAST(row_no AS BIGINT) AS row_no",
        "store",
        "rep",
        "period",
        *[f"{_x.number(_x.ident(m), 0.0)} AS {m}" for m in KPI_MEASURES],
        "kpi2",
    )


def rejected_rows(results: DataFrame, kpis: DataFrame) -> DataFrame:
    """Rows that cleaning drops, with the reason: ``(table_name, row_no, reason)``."""
    bad_results = results.where(f"NOT {_valid_year_sql('year')}").selectExpr(
        "'store_results' AS table_name", "CAST(row_no AS BIGINT) AS row_no", "'invalid_year' AS reason"
    )
    bad_kpis = kpis.where(f"NOT {_valid_period_sql('period')}").selectExpr(
        "'rep_kpis' AS table_name", "CAST(row_no AS BIGINT) AS row_no", "'invalid_period' AS reason"
    )
    return bad_results.unionByName(bad_kpis)


def _cell_profile(df: DataFrame, table_name: str, columns: dict[str, str | None]) -> DataFrame:
    """Blank / number / other counts for several columns of one table in one scan.

    ``columns`` maps a column name to the SQL expression tested as a number
    (``None``: the raw cell); blankness is always judged on the raw cell.
    """
    aggs = ["count(1) AS n_rows"]
    rows = []
    for i, (name, number_cell) in enumerate(columns.items()):
        cell = _x.ident(name)
        blank = f"({cell} IS NULL OR regexp_replace({cell}, {_x.string(WHITE_SPACE + '+')}, '') = '')"
        tested = number_cell or cell
        aggs.append(f"count_if({blank}) AS b{i}")
        aggs.append(f"count_if(NOT {blank} AND {_x.is_number(tested)}) AS n{i}")
        rows.append(
            f"named_struct('table_name', '{table_name}', 'column_name', '{name}', 'n_rows', n_rows, "
            f"'n_blank', b{i}, 'n_number', n{i}, 'n_other', n_rows - b{i} - n{i})"
        )
    counted = df.groupBy().agg(*[F.expr(a) for a in aggs])
    return counted.selectExpr(f"inline(array({', '.join(rows)}))")


def export_quality_report(
    results: DataFrame, kpis: DataFrame, visits: DataFrame, leads: DataFrame
) -> DataFrame:
    """Blank, numeric and unreadable cell counts for every measure column of the exports.

    ``n_blank + n_number + n_other = n_rows`` for every column. For
    ``effectiveness`` the ``%`` signs are removed before the number test, as
    cleaning does.
    """
    result_cols: dict[str, str | None] = {c: None for c in ("year", *RESULT_MEASURES)}
    result_cols["effectiveness"] = "replace(effectiveness, '%', '')"
    parts = [
        _cell_profile(results, "store_results", result_cols),
        _cell_profile(kpis, "rep_kpis", {c: None for c in KPI_MEASURES}),
        _cell_profile(visits, "field_visits", {"potential": None}),
        _cell_profile(leads, "crm_leads", {"hectares": None}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def results_duplicate_keys(clean: DataFrame) -> DataFrame:
    """Store-year-month keys held more than once, and how many distinct sales values they carry.

    ``n_sales_values`` of 1 means plain repeated rows; more means the export
    holds corrections that disagree.
    """
    return (
        clean.groupBy("store", "year", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("sales").alias("n_sales_values"))
        .where(F.col("n_rows") > 1)
    )


# Reference SQL (DuckDB, over views named after the tables).

CLEAN_RESULTS_SQL = f"""
SELECT CAST(row_no AS BIGINT) AS row_no, store, {_q.year('year')} AS year, month,
       {_q.num0('sales')} AS sales, {_q.num0('sales_target')} AS sales_target,
       {_q.num0('leads')} AS leads, {_q.num0('meetings')} AS meetings,
       {_q.num0('avg_time_to_sale')} AS avg_time_to_sale, {_q.pct0('effectiveness')} AS effectiveness
FROM store_results
WHERE coalesce({_q.year('year')} > 0, false)
"""

CLEAN_REP_KPIS_SQL = f"""
SELECT CAST(row_no AS BIGINT) AS row_no, store, rep, period,
       {", ".join(f"{_q.num0(m)} AS {m}" for m in KPI_MEASURES)}, kpi2
FROM rep_kpis
WHERE period IS NOT NULL AND length(period) >= {MIN_PERIOD_LENGTH}
"""

REJECTED_EXPORT_ROWS_SQL = f"""
SELECT 'store_results' AS table_name, CAST(row_no AS BIGINT) AS row_no, 'invalid_year' AS reason
FROM store_results WHERE NOT coalesce({_q.year('year')} > 0, false)
UNION ALL
SELECT 'rep_kpis', CAST(row_no AS BIGINT), 'invalid_period'
FROM rep_kpis WHERE period IS NULL OR length(period) < {MIN_PERIOD_LENGTH}
"""


def _quality_sql(table: str, column: str, number_cell: str | None = None) -> str:
    cell = number_cell or column
    blank = f"({column} IS NULL OR regexp_replace({column}, '{WHITE_SPACE}+', '', 'g') = '')"
    number = f"(NOT {blank} AND {_q.is_number(cell)})"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
        f"count(*) FILTER (WHERE {blank}) AS n_blank, count(*) FILTER (WHERE {number}) AS n_number, "
        f"count(*) - count(*) FILTER (WHERE {blank}) - count(*) FILTER (WHERE {number}) AS n_other "
        f"FROM {table}"
    )


EXPORT_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_quality_sql("store_results", c) for c in ("year", *RESULT_MEASURES)]
    + [_quality_sql("store_results", "effectiveness", "replace(effectiveness, '%', '')")]
    + [_quality_sql("rep_kpis", c) for c in KPI_MEASURES]
    + [_quality_sql("field_visits", "potential"), _quality_sql("crm_leads", "hectares")]
)

RESULTS_DUPLICATE_KEYS_SQL = f"""
SELECT store, year, month, count(*) AS n_rows, count(DISTINCT sales) AS n_sales_values
FROM ({CLEAN_RESULTS_SQL}) c
GROUP BY store, year, month
HAVING count(*) > 1
"""
