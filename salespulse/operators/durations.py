"""How long leads stay in each funnel stage, from the log of saved stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions import sqlexpr as _x
from salespulse.operators.funnel import DEFAULT_STAGES, FunnelStages, approved_records
from salespulse.operators.history import CRM_CURRENT_RECORDS_SQL, current_records

DAY = 86_400_000_000

# Ranges of values, in microseconds, in which a median is looked for: hours, seconds, single values.
RANGES = (3_600_000_000, 1_000_000, 1)


def exact_medians(values: DataFrame, by: Sequence[str], value: str, ranges: Sequence[int] = RANGES) -> DataFrame:
    """``(*by, n, median)``: number and exact median of a whole-numbered column per group, nulls left out.

    No task holds a group's values. They are counted in wide ranges first; the range that holds the middle value is then
    counted in narrower ones, and so on down to single values. A window sees a group's counts of one range only, however
    many rows the group has. Each range divides the one before, and the last is 1. The columns of ``by`` are never null.
    """
    rows = values.where(f"{value} IS NOT NULL").selectExpr(*by, f"CAST({value} AS BIGINT) AS _v")
    in_range = lambda width: f"(_v - pmod(_v, {width})) div {width} AS _range"
    found, held = None, []
    for wide, width in zip((None, *ranges), ranges):
        if held:
            rows_left = rows.selectExpr("*", in_range(wide)).join(found, [*by, "_range"]).drop("_range")
        else:
            rows_left = rows
        counts = rows_left.groupBy(*by, *held, F.expr(in_range(width))).agg(F.expr("count(1) AS _n"))
        group = ", ".join([*by, *held])
        counts = counts.selectExpr("*", f"sum(_n) OVER (PARTITION BY {group} ORDER BY _range) AS _upto")
        if not held:
            # Places of the middle value, or of the two in the middle, counted from 1.
            counts = counts.selectExpr("*", f"sum(_n) OVER (PARTITION BY {group}) AS n")
            counts = counts.selectExpr("*", "posexplode(array((n + 1) div 2, n div 2 + 1)) AS (_half, _place)")
            held = ["n", "_half", "_place"]
        hit = counts.where("_place <= _upto AND _place > _upto - _n")
        found = hit.selectExpr(*by, "n", "_half", "_range", "_place - (_upto - _n) AS _place")
    return found.groupBy(*by, "n").agg(F.expr("avg(_range) AS median"))


def stage_stays(changes: DataFrame) -> DataFrame:
    """``(lead_id, stage, began, ended)``: each stay of a lead in a stage, from the stages saved over time.

    A stage saved again goes on; null counts as a stage. A lead's last stay has no end.
    """
    in_order = "OVER (PARTITION BY lead_id ORDER BY changed_at)"
    saved = changes.select("lead_id", "changed_at", "stage").dropDuplicates(["lead_id", "changed_at"])
    before = saved.selectExpr("*", f"lag(struct(stage)) {in_order} AS _before")
    began = before.where("_before IS NULL OR NOT _before.stage <=> stage")
    return began.selectExpr("lead_id", "stage", "changed_at AS began", f"lead(changed_at) {in_order} AS ended")


def funnel_stage_durations(crm: DataFrame, changes: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """Per store and stage: leads that end in it, stays that left it, and the exact median days of both.

    Approved leads count, with the store and stage of their last edit. ``median_days_to_last_edit`` runs from entry to
    last edit, ``median_days_in_stage`` from the start of a stay to the next; a lead's open stay is left out.
    """
    columns = ("lead_id", "created_at", "modified_at", "store", "stage", "approval")
    leads = approved_records(current_records(crm.select(*columns)), stages)
    ends = leads.selectExpr("store", "stage", "'lead' AS _kind", "unix_micros(modified_at) - unix_micros(created_at) AS _time")
    stays = (
        stage_stays(changes)
        .where("ended IS NOT NULL AND stage IS NOT NULL")
        .join(leads.select("lead_id", "store"), "lead_id")
        .selectExpr("store", "stage", "'stay' AS _kind", "unix_micros(ended) - unix_micros(began) AS _time")
    )
    medians = exact_medians(ends.unionByName(stays), ["store", "stage", "_kind"], "_time")
    of = lambda kind, figure: f"max(CASE WHEN _kind = {_x.string(kind)} THEN {figure} END)"
    return medians.groupBy("store", "stage").agg(
        F.expr(f"coalesce({of('lead', 'n')}, 0) AS leads"),
        F.expr(f"{of('lead', f'median / {DAY}')} AS median_days_to_last_edit"),
        F.expr(f"coalesce({of('stay', 'n')}, 0) AS stays"),
        F.expr(f"{of('stay', f'median / {DAY}')} AS median_days_in_stage"),
    )


# Reference SQL (DuckDB, over views named after the tables).

FUNNEL_STAGE_DURATIONS_SQL = f"""
WITH leads AS (
  SELECT * FROM ({CRM_CURRENT_RECORDS_SQL}) c WHERE approval = 'AUTORIZADO' AND store IS NOT NULL AND stage IS NOT NULL
), saved AS (
  SELECT *, lag(stage) OVER w AS before, row_number() OVER w AS place
  FROM (SELECT DISTINCT ON (lead_id, changed_at) * FROM lead_stage_changes) d WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at)
), stays AS (
  SELECT lead_id, stage, epoch_us(lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at)) - epoch_us(changed_at) AS t
  FROM saved WHERE place = 1 OR before IS DISTINCT FROM stage
), ended AS (
  SELECT store, stage, count(*) AS leads, median(epoch_us(modified_at) - epoch_us(created_at)) / {DAY} AS days
  FROM leads GROUP BY store, stage
), left_stage AS (
  SELECT store, s.stage, count(*) AS stays, median(t) / {DAY} AS days
  FROM stays s JOIN leads USING (lead_id) WHERE t IS NOT NULL AND s.stage IS NOT NULL GROUP BY store, s.stage
)
SELECT store, stage, coalesce(leads, 0) AS leads, e.days AS median_days_to_last_edit, coalesce(stays, 0) AS stays,
       l.days AS median_days_in_stage
FROM ended e FULL JOIN left_stage l USING (store, stage)
"""
