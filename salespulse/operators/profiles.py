"""Market profiles: frequency tables of survey and CRM answers, and mean farm area.

Cells count whole, as exact text: no trimming, case folding or splitting of
multi-select answers. Missing cells (null, empty, or a missing-value token)
are skipped. Some dimensions keep only their most frequent values, ties
broken by value in binary order.

Each source table is scanned once for all of its dimensions: the dimension
columns are unpivoted into ``(dimension, value)`` pairs and counted with a
partially aggregated ``groupBy``. The top-N cut is a ranked window filtered
to ``<= N``, which Spark plans as a partial per-partition limit before the
shuffle, so only N candidates per dimension and task move.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions import sql_text as _q
from salespulse.functions import sqlexpr as _x
from salespulse.functions.text import MISSING_TOKENS

TOP_N = 8


@dataclass(frozen=True)
class Dimension:
    """A market dimension: report name, source table, column, optional top-N cut."""

    name: str
    table: str
    column: str
    top: int | None = None


# Report names of the market dimensions, their source table and column, and
# which keep only their top values.
DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("perfil_cliente", "crm_leads", "customer_type"),
    Dimension("interes_dron", "crm_leads", "product_interest", TOP_N),
    Dimension("tipo_pago", "crm_leads", "payment_type"),
    Dimension("procedencia_cliente", "crm_leads", "lead_source"),
    Dimension("cultivos", "crm_leads", "crops", TOP_N),
    Dimension("roi_meses", "field_visits", "payback_months", TOP_N),
    Dimension("intencion_compra", "field_visits", "purchase_intent"),
    Dimension("limitantes_compra", "field_visits", "purchase_barriers", TOP_N),
    Dimension("uso_dron", "closed_deals", "product_use"),
    Dimension("segmento_venta", "closed_deals", "sales_segment"),
    Dimension("financiamiento", "closed_deals", "financing"),
)

DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}


def _pairs(df: DataFrame, dims: Sequence[Dimension], keys: Sequence[str]) -> DataFrame:
    """Unpivot the dimension columns of ``df`` to ``(*keys, dimension, value)``, missing cells dropped.

    A column absent from ``df`` contributes nothing.
    """
    present = [d for d in dims if d.column in df.columns]
    if not present:
        schema = ", ".join([f"{k} string" for k in keys] + ["dimension string", "value string"])
        return df.sparkSession.createDataFrame([], schema)
    entries = ", ".join(
        f"named_struct('dimension', {_x.string(d.name)}, 'value', CAST({_x.ident(d.column)} AS STRING))"
        for d in present
    )
    missing = f"value IS NULL OR value = '' OR {_x.in_list('value', MISSING_TOKENS)}"
    return df.selectExpr(*keys, f"inline(array({entries}))").where(f"NOT ({missing})")


def _top(counts: DataFrame, group: Sequence[str], n: int) -> DataFrame:
    part = ", ".join(_x.ident(g) for g in group)
    ranked = counts.selectExpr("*", f"row_number() OVER (PARTITION BY {part} ORDER BY n DESC, value ASC) AS _rank")
    return ranked.where(f"_rank <= {int(n)}").drop("_rank")


def _counts(tables: dict[str, DataFrame], dims: Sequence[Dimension], keys: Sequence[str]) -> DataFrame | None:
    """``(*keys, dimension, value, n)`` for ``dims``, one scan per source table of only their columns."""
    counted = None
    for table, df in tables.items():
        table_dims = [d for d in dims if d.table == table]
        if not table_dims:
            continue
        source = df.where(f"{_x.ident(keys[0])} IS NOT NULL") if keys else df
        counts = _pairs(source, table_dims, keys).groupBy(*keys, "dimension", "value").agg(F.expr("count(1) AS n"))
        counted = counts if counted is None else counted.unionByName(counts)
    return counted


def _profile(
    tables: dict[str, DataFrame], dims: Sequence[Dimension], keys: Sequence[str]
) -> DataFrame:
    """Uncut dimensions and each top-N group are counted separately, so every
    source column is read once across the plan and the top-N window gets
    its partial, pre-shuffle limit."""
    parts = []
    plain = _counts(tables, [d for d in dims if not d.top], keys)
    if plain is not None:
        parts.append(plain)
    for n in sorted({d.top for d in dims if d.top}):
        counted = _counts(tables, [d for d in dims if d.top == n], keys)
        if counted is not None:
            parts.append(_top(counted, [*keys, "dimension"], n))
    if not parts:
        raise ValueError("no source table given for the requested dimensions")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, "dimension", "value", "n")


def market_profile(
    crm: DataFrame,
    visits: DataFrame,
    deals: DataFrame,
    dims: Sequence[Dimension] = DIMENSIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """All market frequency profiles in one long table ``(dimension, value, n)``.

    ``by`` names columns that keep several exports in each table apart; its first is never null.
    """
    return _profile({"crm_leads": crm, "field_visits": visits, "closed_deals": deals}, dims, list(by))


def market_profile_by_store(
    crm: DataFrame, visits: DataFrame, deals: DataFrame, dims: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """The market profiles per store (exact text, null stores skipped); top-N cuts per store."""
    return _profile({"crm_leads": crm, "field_visits": visits, "closed_deals": deals}, dims, ["store"])


def dimension_profile(source: DataFrame, dimension: str) -> DataFrame:
    """One dimension's profile ``(value, n)`` from its source table alone."""
    d = DIMENSIONS_BY_NAME[dimension]
    return _profile({d.table: source}, [d], []).select("value", "n")


def readable_hectares(crm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(store, hectares)`` for rows with a store and a hectares cell that reads as a number."""
    return crm.selectExpr(*by, "store", f"{_x.number('hectares')} AS hectares").where(
        "store IS NOT NULL AND hectares IS NOT NULL"
    )


def avg_hectares(crm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean readable farm area per store, rounded to whole hectares, ties to even."""
    if "hectares" not in crm.columns:
        return crm.sparkSession.createDataFrame([], "store string, avg_hectares double")
    return readable_hectares(crm, by).groupBy(*by, "store").agg(F.expr("rint(avg(hectares)) AS avg_hectares"))


# Reference SQL (DuckDB, over views named after the tables).


def _dimension_sql(d: Dimension, by_store: bool = False) -> str:
    keys = "store, " if by_store else ""
    where = f"NOT {_q.missing(d.column)}" + (" AND store IS NOT NULL" if by_store else "")
    counted = (
        f"SELECT {keys}'{d.name}' AS dimension, CAST({d.column} AS VARCHAR) AS value, count(*) AS n "
        f"FROM {d.table} WHERE {where} GROUP BY ALL"
    )
    if not d.top:
        return counted
    part = "PARTITION BY store" if by_store else ""
    return (
        f"SELECT {keys}dimension, value, n FROM (SELECT *, row_number() OVER ({part} ORDER BY n DESC, value) "
        f"AS rk FROM ({counted}) c) r WHERE rk <= {d.top}"
    )


MARKET_PROFILE_SQL = "\nUNION ALL\n".join(_dimension_sql(d) for d in DIMENSIONS)

MARKET_PROFILE_BY_STORE_SQL = "\nUNION ALL\n".join(_dimension_sql(d, by_store=True) for d in DIMENSIONS)


def dimension_profile_sql(dimension: str) -> str:
    return f"SELECT value, n FROM ({_dimension_sql(DIMENSIONS_BY_NAME[dimension])}) p"


AVG_HECTARES_SQL = f"""
SELECT store, round_even(avg({_q.num('hectares')}), 0) AS avg_hectares
FROM crm_leads WHERE store IS NOT NULL AND {_q.num('hectares')} IS NOT NULL GROUP BY store
"""
