"""How many alerts each rule would raise if one threshold were set differently.

For every threshold and every scale factor, the rules are re-evaluated with
that one threshold scaled. All scenarios of a grain are counted in a single
aggregate over that grain's signals table (one row per store, or per rep
and store): one ``count_if`` per (threshold, factor, rule) that the
threshold affects, and no extra scan or join per scenario.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.config import Thresholds
from salespulse.operators import trends as _trends
from salespulse.operators.alerts import REP, RULES, STORE, duckdb_thresholds, render_predicate, spark_thresholds

DEFAULT_FACTORS = (0.5, 0.75, 1.0, 1.25, 1.5)


def threshold_sensitivity(
    signals: DataFrame,
    trend: DataFrame,
    t: Thresholds = Thresholds(),
    factors: Sequence[float] = DEFAULT_FACTORS,
) -> DataFrame:
    """``(threshold_name, factor, threshold_value, code, level, n_alerts)`` per affected rule."""
    out = None
    for grain, source in ((STORE, signals), (REP, trend)):
        specs = []
        for name in Thresholds.names():
            for rule in (r for r in RULES if r.grain == grain):
                if not rule.uses(name):
                    continue
                for f in factors:
                    scaled = t.replace(**{name: getattr(t, name) * f})
                    specs.append((name, float(f), float(getattr(scaled, name)), rule, scaled))
        if not specs:
            continue
        aggs = [
            F.expr(f"count_if(coalesce({render_predicate(rule, spark_thresholds(scaled))}, false))").alias(f"c{i}")
            for i, (_, _, _, rule, scaled) in enumerate(specs)
        ]
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("threshold_name"),
                    F.lit(f).alias("factor"),
                    F.lit(v).alias("threshold_value"),
                    F.lit(rule.code).alias("code"),
                    F.lit(rule.level).alias("level"),
                    F.col(f"c{i}").cast("long").alias("n_alerts"),
                )
                for i, (name, f, v, rule, _) in enumerate(specs)
            ]
        )
        part = source.agg(*aggs).select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out


def threshold_sensitivity_sql(factors: Sequence[float] = DEFAULT_FACTORS) -> str:
    """Reference SQL (DuckDB): the same counts, one plain query per scenario and rule."""
    base = duckdb_thresholds()
    parts = []
    for name in Thresholds.names():
        for rule in RULES:
            if not rule.uses(name):
                continue
            source = _trends.STORE_SIGNALS_SQL if rule.grain == STORE else _trends.REP_KPI_TREND_SQL
            for f in factors:
                th = dict(base)
                factor = f"CAST({float(f)!r} AS DOUBLE)"
                th[name] = f"({base[name]} * {factor})"
                parts.append(
                    f"SELECT '{name}' AS threshold_name, {factor} AS factor, {th[name]} AS threshold_value, "
                    f"'{rule.code}' AS code, '{rule.level}' AS level, "
                    f"count(*) FILTER (WHERE coalesce({render_predicate(rule, th)}, false)) AS n_alerts "
                    f"FROM ({source}) s"
                )
    return "\nUNION ALL\n".join(parts)


THRESHOLD_SENSITIVITY_SQL = threshold_sensitivity_sql()
