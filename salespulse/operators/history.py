"""CRM record versions: the current state of each lead, and funnels as they stood each week.

The CRM export repeats a lead each time it is edited, with a later
``modified_at``; some rows are exact copies. The current state keeps the
newest version of each lead; arrival order never matters.

For the weekly history, each version is valid from the first export time
after its ``modified_at`` up to (not including) the first export time after
the lead's next version. Instead of pairing every lead with every week, each
version emits one +1 row where it starts to count and one -1 row where it
stops; the deltas are summed per store and week, accumulated over the (at
most a few hundred) weeks of each store, and spread over the weeks between
changes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.config import Thresholds
from salespulse.functions import sql_text as _q
from salespulse.functions import sqlexpr as _x
from salespulse.operators import alerts as _alerts
from salespulse.operators.funnel import DEFAULT_STAGES, FunnelStages, with_conversion_rates
from salespulse.plans import commits as _commits

CRM_COLUMNS = (
    "lead_id",
    "created_at",
    "modified_at",
    "store",
    "rep",
    "approval",
    "stage",
    "customer_type",
    "product_interest",
    "payment_type",
    "lead_source",
    "crops",
    "hectares",
    "notes",
)

# Weekly export times: every Monday 00:00 UTC over the covered period.
FIRST_EXPORT = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
LAST_EXPORT = dt.datetime(2027, 1, 4, tzinfo=dt.timezone.utc)
WEEK_MICROS = 7 * 86_400_000_000


def _micros(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1_000_000 + t.microsecond


def current_records(crm: DataFrame) -> DataFrame:
    """The newest version of each lead (greatest ``modified_at``), all columns untouched.

    ``max_by`` is a partial aggregate: each task keeps one candidate per
    lead before the shuffle, so repeated copies of a lead cost nothing extra.
    """
    cols = [c for c in CRM_COLUMNS if c in crm.columns]
    fields = ", ".join(_x.ident(c) for c in cols)
    latest = crm.groupBy("lead_id").agg(F.expr(f"max_by(struct({fields}), modified_at) AS r"))
    return latest.selectExpr(*[f"r.{_x.ident(c)} AS {_x.ident(c)}" for c in cols])


def merge_current_records(spark: SparkSession, updates: DataFrame, table: str) -> str:
    """Merge CRM rows into the current-state table at ``table``; return the new version's name.

    Each merge writes a new version (the previous current state plus the
    updates, newest ``modified_at`` per lead) and commits it. A rerun of the
    same updates gives the same content, and a merge stopped half way is never
    read. Merges that run at once leave a version each; readers and the next
    merge take them together, so no rows are lost.
    """
    previous = _commits.current(spark, table)
    rows = updates.select(*[c for c in CRM_COLUMNS if c in updates.columns])
    if previous:
        rows = _versions(spark, table, previous).unionByName(rows)
    version = f"v{uuid.uuid4().hex}"
    current_records(rows).write.mode("errorifexists").parquet(f"{table.rstrip('/')}/versions/{version}")
    _commits.commit(spark, table, version)
    _commits.supersede(spark, table, previous)
    return version


def _versions(spark: SparkSession, table: str, names: list[str]) -> DataFrame:
    return spark.read.parquet(*[f"{table.rstrip('/')}/versions/{name}" for name in names])


def read_current_records(spark: SparkSession, table: str) -> DataFrame:
    """The current state of each lead over all merges committed to ``table``."""
    names = _commits.current(spark, table)
    if not names:
        raise FileNotFoundError(f"no committed version under {table}")
    rows = _versions(spark, table, names)
    return rows if len(names) == 1 else current_records(rows)


def _first_export_after(ts: str, first_micros: int, n_weeks: int) -> str:
    """SQL: index of the first export time strictly after ``ts`` (``n_weeks`` when none)."""
    delta = f"(unix_micros({ts}) - {first_micros}L)"
    idx = f"CASE WHEN {delta} < 0 THEN 0L ELSE CAST(floor({delta} / {WEEK_MICROS}L) AS BIGINT) + 1L END"
    return f"least({idx}, {n_weeks}L)"


def funnel_as_of_weeks(
    crm: DataFrame,
    stages: FunnelStages = DEFAULT_STAGES,
    first: dt.datetime = FIRST_EXPORT,
    last: dt.datetime = LAST_EXPORT,
) -> DataFrame:
    """Per export time and store, the funnel counts over each lead's version current then."""
    first_micros = _micros(first)
    n_weeks = (_micros(last) - first_micros) // WEEK_MICROS + 1
    # A copy of a version ends when it begins, so the filter on spans below drops it.
    versions = crm.select("lead_id", "modified_at", "store", "approval", "stage")
    kept = f"approval = {_x.string(stages.approved)} AND store IS NOT NULL AND stage IS NOT NULL"
    spans = versions.selectExpr(
        "*", "lead(modified_at) OVER (PARTITION BY lead_id ORDER BY modified_at) AS _next"
    ).where(kept)
    start = _first_export_after("modified_at", first_micros, n_weeks)
    end = f"CASE WHEN _next IS NULL THEN {n_weeks}L ELSE {_first_export_after('_next', first_micros, n_weeks)} END"
    flags = (
        "named_struct('kept', 1, "
        f"'leads', CAST(stage = {_x.string(stages.lead)} AS INT), "
        f"'demos', CAST(stage = {_x.string(stages.demo)} AS INT), "
        f"'sales', CAST(stage = {_x.string(stages.sale)} AS INT))"
    )
    deltas = (
        spans.selectExpr("store", f"{start} AS _start", f"{end} AS _end", f"{flags} AS f")
        .where("_start < _end")
        .selectExpr(
            "store",
            "inline(array(named_struct('week', _start, 'sign', 1, 'f', f), named_struct('week', _end, 'sign', -1, 'f', f)))",
        )
        .where(f"week < {n_weeks}")
    )
    names = ["kept", "leads", "demos", "sales"]
    per_week = deltas.groupBy("store", "week").agg(*[F.expr(f"sum(sign * f.{n}) AS {n}") for n in names])
    acc = "PARTITION BY store ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    levels = per_week.selectExpr(
        "store",
        "week",
        f"coalesce(lead(week) OVER (PARTITION BY store ORDER BY week), {n_weeks}L) AS _until",
        *[f"sum({n}) OVER ({acc}) AS {n}" for n in names],
    ).where("kept > 0")
    return levels.selectExpr(
        "store", "explode(sequence(week, _until - 1)) AS week", "leads", "demos", "sales"
    ).selectExpr(
        f"timestamp_micros({first_micros}L + week * {WEEK_MICROS}L) AS as_of",
        "store",
        "CAST(leads AS BIGINT) AS leads",
        "CAST(demos AS BIGINT) AS demos",
        "CAST(sales AS BIGINT) AS sales",
    )


def conversion_alerts_by_week(weekly_funnel: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """The funnel-based alerts (A1, B3, B5) for every export time: ``(as_of, store, code, value)``."""
    rules = [_alerts.RULES_BY_CODE[c] for c in ("A1", "B3", "B5")]
    rated = with_conversion_rates(weekly_funnel)
    return _alerts.evaluate_rules(rated, rules, t, carry=["as_of"]).select("as_of", "store", "code", "value")


# Reference SQL (DuckDB, over views named after the tables).

_NAIVE = {"created_at": "created_at AT TIME ZONE 'UTC' AS created_at",
          "modified_at": "modified_at AT TIME ZONE 'UTC' AS modified_at"}

CRM_CURRENT_RECORDS_SQL = f"""
SELECT {", ".join(_NAIVE.get(c, c) for c in CRM_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY modified_at DESC) AS rn FROM crm_leads
) r WHERE rn = 1
"""

FUNNEL_AS_OF_WEEKS_SQL = f"""
WITH weeks AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '{FIRST_EXPORT.isoformat()}', TIMESTAMPTZ '{LAST_EXPORT.isoformat()}',
                                INTERVAL 7 DAY)) AS as_of
), versions AS (
  SELECT DISTINCT lead_id, modified_at, store, approval, stage FROM crm_leads
), current AS (
  SELECT w.as_of, v.*, row_number() OVER (PARTITION BY w.as_of, v.lead_id ORDER BY v.modified_at DESC) AS rn
  FROM weeks w JOIN versions v ON v.modified_at < w.as_of
)
SELECT as_of AT TIME ZONE 'UTC' AS as_of, store, count(*) FILTER (WHERE stage = 'CRM') AS leads,
       count(*) FILTER (WHERE stage = 'Demostracion') AS demos, count(*) FILTER (WHERE stage = 'Ventas') AS sales
FROM current
WHERE rn = 1 AND approval = 'AUTORIZADO' AND store IS NOT NULL AND stage IS NOT NULL
GROUP BY as_of, store
"""

CONVERSION_ALERTS_BY_WEEK_SQL = f"""
WITH f AS (
  SELECT *, {_q.rate('sales', 'leads')} AS lead_to_sale_pct, {_q.rate('sales', 'demos')} AS demo_to_sale_pct
  FROM ({FUNNEL_AS_OF_WEEKS_SQL}) w
)
SELECT as_of, store, 'A1' AS code, 0.0 AS value FROM f
WHERE lead_to_sale_pct = 0 AND leads >= {_q.threshold('min_leads', Thresholds.min_leads)} AND demos > 0
UNION ALL
SELECT as_of, store, 'B3', lead_to_sale_pct FROM f
WHERE lead_to_sale_pct >= {_q.threshold('conversion_red', Thresholds.conversion_red)}
  AND lead_to_sale_pct < {_q.threshold('conversion_amber', Thresholds.conversion_amber)}
UNION ALL
SELECT as_of, store, 'B5', demo_to_sale_pct FROM f
WHERE demos >= {_q.threshold('demos_high', Thresholds.demos_high)}
  AND demo_to_sale_pct < {_q.threshold('demo_to_sale_low', Thresholds.demo_to_sale_low)}
"""
