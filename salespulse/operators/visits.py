"""Field visits before each closed deal.

A deal's visits are counted, never joined to it. Each key's events are split by day: a running count within the day, plus
the count of the days before, says how many there are up to any moment. So neither a large store nor a prospect with many
visits lands in one task, and the work grows with the rows, not with the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions.time import MICROS_PER_DAY


def counts_up_to(events: DataFrame, moments: DataFrame) -> DataFrame:
    """``moments`` with ``n``, the events of the same ``kind`` and ``key`` at or before ``at``, and ``latest``, the last one.

    ``at`` is in microseconds. ``events`` has a column ``what``, a struct that comes back as ``latest``; of events at one
    time, the greatest is the last. The windows hold one day of a key, or one row for each of its days.
    """
    own = [c for c in moments.columns if c not in ("kind", "key", "at")]
    day = F.expr(f"at div {MICROS_PER_DAY} AS day")
    rows = events.select("kind", "key", "at", day, F.expr("1 AS _event"), "what").unionByName(
        moments.select("*", day, F.expr("0 AS _event")), allowMissingColumns=True
    )
    days = rows.groupBy("kind", "key", "day").agg(F.sum("_event").alias("_n"), F.expr("max(CASE WHEN _event = 1 THEN struct(at, what) END).what AS _last"))
    before = "OVER (PARTITION BY kind, key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    days = days.selectExpr("kind", "key", "day", f"coalesce(sum(_n) {before}, 0) AS _before", f"last(_last, true) {before} AS _last")
    within = "OVER (PARTITION BY kind, key, day ORDER BY at, _event DESC, what ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    counted = rows.selectExpr("*", f"sum(_event) {within} AS _upto", f"last(what, true) {within} AS _recent").where("_event = 0")
    return counted.join(days, ["kind", "key", "day"]).selectExpr(
        "kind", "key", "at", *own, "_before + _upto AS n", "coalesce(_recent, _last) AS latest"
    )


def visits_before_deals(deals: DataFrame, visits: DataFrame, days: int = 180) -> DataFrame:
    """Per deal, the visits of its prospect and of its store in the ``days`` before it, and the prospect's last one.

    Both ends of the span count. Repeated deals and visits count once; null prospects and stores match nothing.
    """
    deals = deals.select("deal_id", "lead_id", "store", "closed_at").dropDuplicates(["deal_id"])
    visits = visits.select("visit_id", "lead_id", "store", "rep", "visited_at").dropDuplicates(["visit_id"])
    keys = "stack(2, 'lead', CAST(lead_id AS STRING), 'store', store) AS (kind, key)"
    events = visits.selectExpr("unix_micros(visited_at) AS at", "struct(visit_id, rep, visited_at) AS what", keys).where("key IS NOT NULL")
    closed = deals.selectExpr("deal_id", "unix_micros(closed_at) AS closed", keys).where("key IS NOT NULL")
    # Visits up to the deal, less those before the span.
    moments = closed.selectExpr("deal_id", "kind", "key", f"stack(2, 1, closed, -1, closed - {days * MICROS_PER_DAY} - 1) AS (sign, at)")
    counts = counts_up_to(events, moments).groupBy("deal_id").agg(
        F.expr("sum(CASE WHEN kind = 'lead' THEN sign * n ELSE 0 END) AS lead_visits"),
        F.expr("sum(CASE WHEN kind = 'store' THEN sign * n ELSE 0 END) AS store_visits"),
        F.expr("max(CASE WHEN kind = 'lead' AND sign = 1 THEN latest END) AS last"),
    )
    last = "CASE WHEN lead_visits > 0 THEN last END"
    return deals.join(counts, "deal_id", "left").selectExpr(
        "deal_id",
        "store",
        "closed_at",
        "coalesce(lead_visits, 0) AS lead_visits",
        "coalesce(store_visits, 0) AS store_visits",
        f"({last}).visit_id AS last_visit_id",
        f"({last}).rep AS last_visit_rep",
        f"(unix_micros(closed_at) - unix_micros(({last}).visited_at)) / {MICROS_PER_DAY}D AS days_since_visit",
    )


# Reference SQL (DuckDB, over views named after the tables).

VISITS_BEFORE_DEALS_SQL = """
WITH deals AS (SELECT DISTINCT ON (deal_id) * FROM closed_deals), visits AS (SELECT DISTINCT ON (visit_id) * FROM field_visits),
near AS (
  SELECT d.deal_id, v.visit_id, v.rep, v.visited_at, coalesce(v.lead_id = d.lead_id, false) AS own, coalesce(v.store = d.store, false) AS shared
  FROM deals d JOIN visits v ON (v.lead_id = d.lead_id OR v.store = d.store)
    AND epoch_us(v.visited_at) BETWEEN epoch_us(d.closed_at) - 180 * 86400000000 AND epoch_us(d.closed_at)
), counts AS (
  SELECT deal_id, count(*) FILTER (WHERE own) AS lead_visits, count(*) FILTER (WHERE shared) AS store_visits,
         max({'t': epoch_us(visited_at), 'id': visit_id, 'rep': rep}) FILTER (WHERE own) AS last
  FROM near GROUP BY deal_id
)
SELECT deal_id, store, closed_at, coalesce(lead_visits, 0), coalesce(store_visits, 0), last.id, last.rep,
       (epoch_us(closed_at) - last.t) / 86400000000
FROM deals LEFT JOIN counts USING (deal_id)
"""
