"""Streaming jobs: new leads per week, field potential, current funnel, export ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.functions import sql_text as _q
from salespulse.functions.numbers import parse_number
from salespulse.functions.time import utc_date, week_monday
from salespulse.operators import history as _history
from salespulse.operators.funnel import DEFAULT_STAGES, FunnelStages
from salespulse.sources import exports as _exports
from salespulse.streaming.sinks import BATCH_COL, append_changes, latest_changes, use_rocksdb_state


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# New leads per store and week.


def weekly_new_leads_changes(stream: DataFrame) -> DataFrame:
    """Running distinct-lead counts per (store, week of entry), as an update stream.

    Deduplication keeps every (store, week, lead) seen, without a watermark:
    a late row still counts in its own week, however late it arrives.
    """
    return (
        stream.where(F.col("store").isNotNull())
        .select("store", week_monday(utc_date("created_at")).alias("week_start"), "lead_id")
        .dropDuplicates(["store", "week_start", "lead_id"])
        .groupBy("store", "week_start")
        .agg(F.count(F.lit(1)).alias("new_leads"))
    )


def run_weekly_new_leads(stream: DataFrame, sink: str, checkpoint: str) -> None:
    use_rocksdb_state(stream.sparkSession)
    changes = weekly_new_leads_changes(stream)
    _run(
        changes.writeStream.outputMode("update").foreachBatch(lambda df, i: append_changes(df, i, sink)),
        checkpoint,
    )


def weekly_new_leads_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_changes(spark, sink, ["store", "week_start"]).select(
        "store", "week_start", F.col("new_leads").cast("long")
    )


# Field potential per store, double-submitted forms counted once.


def field_potential_changes(stream: DataFrame) -> DataFrame:
    return (
        stream.dropDuplicates(["visit_id"])
        .where(F.col("store").isNotNull())
        .groupBy("store")
        .agg(F.sum(parse_number("potential", 0.0)).alias("potential"))
    )


def run_field_potential(stream: DataFrame, sink: str, checkpoint: str) -> None:
    use_rocksdb_state(stream.sparkSession)
    _run(
        field_potential_changes(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, i: append_changes(df, i, sink)),
        checkpoint,
    )


def field_potential_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_changes(spark, sink, ["store"]).select("store", "potential")


# Current funnel: the newest version of each lead wins.

_COUNTS = ("kept", "leads", "demos", "sales")


def lead_versions(rows: DataFrame, stages: FunnelStages = DEFAULT_STAGES) -> DataFrame:
    """``(lead_id, modified_at, version)`` per CRM row; a version holds its store and what it adds to that store's counts."""
    kept = F.coalesce(
        (F.col("approval") == stages.approved) & F.col("store").isNotNull() & F.col("stage").isNotNull(),
        F.lit(False),
    )
    adds = [kept, *(kept & (F.col("stage") == s) for s in (stages.lead, stages.demo, stages.sale))]
    counts = [c.cast("int").alias(name) for c, name in zip(adds, _COUNTS)]
    return rows.select("lead_id", "modified_at", F.struct("store", *counts).alias("version"))


def _newest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("lead_id").agg(
        F.max_by("version", "modified_at").alias("version"), F.max("modified_at").alias("modified_at")
    )


def store_count_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """What newer versions of leads change in the counts of their stores, given the newest version before of each lead.

    The old version's counts are taken from its store and the new one's are added to its own. A version that isn't newer
    changes nothing.
    """
    old = old.select(F.col("lead_id").alias("_id"), F.col("modified_at").alias("_at"), F.col("version").alias("_old"))
    newer = new.join(old, F.col("lead_id").eqNullSafe(F.col("_id")), "left").where("_at IS NULL OR modified_at > _at")
    sides = F.explode(F.array(F.struct(F.lit(1).alias("sign"), "version"), F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("version"))))
    parts = newer.select(sides.alias("_p")).where("_p.version.kept = 1").select("_p.sign", "_p.version.*")
    return parts.groupBy("store").agg(*(F.sum(F.col("sign") * F.col(c)).alias(c) for c in _COUNTS))


def _funnel_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        append_changes(_newest_versions(lead_versions(batch)), batch_id, f"{root}/versions", partition_by=(BATCH_COL,))
        # A batch that runs again finds its own rows twice, and none of them among the earlier ones.
        log = spark.read.parquet(f"{root}/versions")
        new = log.where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL).distinct()
        earlier = log.where(F.col(BATCH_COL) < batch_id)
        touched = earlier.join(new.select(F.col("lead_id").alias("_id")), F.col("lead_id").eqNullSafe(F.col("_id")), "left_semi")
        append_changes(store_count_changes(new, _newest_versions(touched)), batch_id, f"{root}/changes")
        changes = spark.read.parquet(f"{root}/changes").where(F.col(BATCH_COL) <= batch_id).distinct()
        totals = changes.groupBy("store").agg(*(F.sum(c).alias(c) for c in _COUNTS), F.max(BATCH_COL).alias("_last"))
        append_changes(totals.where(F.col("_last") == batch_id).drop("_last"), batch_id, f"{root}/stores")

    return handle


def run_store_funnel(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Keep each store's counts over the newest version of each lead current as CRM rows arrive, in any order.

    Versions go to a log in ``sink``, which gives the version that a newer one replaces. The counts of the stores that a
    batch changes are then written anew. The stream itself keeps no state.
    """
    _run(stream.writeStream.foreachBatch(_funnel_batch(sink)), checkpoint)


def store_funnel_result(spark: SparkSession, sink: str) -> DataFrame:
    return (
        latest_changes(spark, f"{sink}/stores", ["store"])
        .where(F.col("kept") > 0)
        .select("store", F.col("leads").cast("long"), F.col("demos").cast("long"), F.col("sales").cast("long"))
    )


# Export files: parse each file once its lines are in; quarantine invalid files.


def _ingest_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn("export_week", _exports.export_week("file_name"))
        append_changes(tagged, batch_id, f"{root}/lines", partition_by=("export_week",))
        touched = tagged.select("file_name", "export_week").distinct()
        # The weeks a batch touches are few; reading only their partitions keeps
        # each batch's work proportional to the files it touches, not to history.
        weeks = [r.export_week for r in touched.select("export_week").distinct().collect()]
        known = [w for w in weeks if w is not None]
        cond = F.col("export_week").isin(*known) if known else F.lit(False)
        if len(known) < len(weeks):
            cond = cond | F.col("export_week").isNull()
        lines = (
            spark.read.parquet(f"{root}/lines")
            .where(cond)
            .join(touched.select("file_name"), on="file_name", how="left_semi")
            .dropDuplicates(["file_name", "line_no"])
            .select("file_name", "line_no", "line")
        )
        recs, hdrs = _exports.parsed_parts(lines)
        validation = _exports.validate_headers(hdrs)
        append_changes(validation, batch_id, f"{root}/files")
        valid = validation.where("is_valid").select("file_name")
        parsed = _exports.parse_records(recs, hdrs).join(valid, on="file_name", how="left_semi")
        append_changes(parsed, batch_id, f"{root}/records")

    return handle


def run_export_ingest(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Land export lines as they arrive; files touched by a batch are re-parsed from all their lines."""
    _run(stream.writeStream.foreachBatch(_ingest_batch(root)), checkpoint)


def export_ingest_result(spark: SparkSession, root: str) -> DataFrame:
    """Records of each valid file as parsed at the newest batch that touched it."""
    files = spark.read.parquet(f"{root}/files")
    newest = files.groupBy("file_name").agg(F.max("_batch_id").alias("_batch_id"))
    valid_now = files.join(newest, on=["file_name", "_batch_id"], how="left_semi").where("is_valid")
    recs = spark.read.parquet(f"{root}/records")
    return (
        recs.join(valid_now.select("file_name", "_batch_id"), on=["file_name", "_batch_id"], how="left_semi")
        .dropDuplicates(["file_name", "record_no"])
        .select("file_name", "export", "record_no", "cells")
    )


def export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid files as of their newest batch, with the missing required columns."""
    files = spark.read.parquet(f"{root}/files")
    newest = files.groupBy("file_name").agg(F.max("_batch_id").alias("_batch_id"))
    return (
        files.join(newest, on=["file_name", "_batch_id"], how="left_semi")
        .where(~F.col("is_valid"))
        .select("file_name", "export", "missing_required")
        .dropDuplicates(["file_name"])
    )


# Spells of activity: a prospect's stage changes and visits, each at most some days after the one before.

SPELL_GAP_DAYS = 7
LEAD_BUCKETS = 64
_LEAD_BUCKET = f"CAST(pmod(xxhash64(lead_id), {LEAD_BUCKETS}) AS INT)"


def lead_events(changes: DataFrame, visits: DataFrame) -> DataFrame:
    """``(lead_id, at, visit_id)`` of saved stages and of visits to a known prospect; batch tables or streams."""
    saved = changes.select("lead_id", F.col("changed_at").alias("at"), F.lit(None).cast("long").alias("visit_id"))
    return saved.unionByName(visits.select("lead_id", F.col("visited_at").alias("at"), "visit_id")).where("lead_id IS NOT NULL")


def activity_spells(events: DataFrame, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """``(lead_id, first_at, last_at, stage_changes, visits)`` per spell; repeated events count once."""
    in_order = "OVER (PARTITION BY lead_id ORDER BY at"
    gap = f"unix_micros(at) - unix_micros(lag(at) {in_order})) > {gap_days * 86_400_000_000}L"
    starts = events.select("lead_id", "at", "visit_id").distinct().selectExpr("*", f"CASE WHEN {gap} THEN 1 ELSE 0 END AS _start")
    spells = starts.selectExpr("*", f"sum(_start) {in_order} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _spell")
    return spells.groupBy("lead_id", "_spell").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.expr("count_if(visit_id IS NULL) AS stage_changes"),
        F.expr("count(visit_id) AS visits"),
    ).drop("_spell")


def _spell_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.withColumn("_bucket", F.expr(_LEAD_BUCKET)).hint("rebalance", "_bucket")
        append_changes(events, batch_id, f"{root}/events", partition_by=("_bucket",))
        new = spark.read.parquet(f"{root}/events").where(F.col("_batch_id") == batch_id)
        # At most LEAD_BUCKETS numbers; only these parts of the log are read again.
        buckets = [r["_bucket"] for r in new.select("_bucket").distinct().collect()]
        if buckets:
            known = spark.read.parquet(f"{root}/events").where(F.col("_bucket").isin(buckets))
            touched = known.join(new.select("lead_id").distinct(), "lead_id", "left_semi")
            append_changes(activity_spells(touched), batch_id, f"{root}/spells")

    return handle


def run_lead_activity(events: DataFrame, root: str, checkpoint: str) -> None:
    """Keep the spells of each prospect current as events arrive, in any order and however late.

    Events go to a log on disk. The spells of the prospects in a batch are worked out anew from it, so late events extend
    or join spells written before. The stream itself keeps no state.
    """
    _run(events.writeStream.foreachBatch(_spell_batch(root)), checkpoint)


def lead_activity_result(spark: SparkSession, root: str) -> DataFrame:
    """The spells of each prospect as of the newest batch with an event of it; a batch that ran twice counts once."""
    spells = spark.read.parquet(f"{root}/spells")
    newest = spells.groupBy("lead_id").agg(F.max("_batch_id").alias("_batch_id"))
    return spells.join(newest, ["lead_id", "_batch_id"], "left_semi").drop("_batch_id").distinct()


# Reference SQL (DuckDB, over views named after the tables): the final
# result of each stream equals a batch query over the whole table.

WEEKLY_NEW_LEADS_SQL = """
SELECT store, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(DISTINCT lead_id) AS new_leads
FROM crm_leads WHERE store IS NOT NULL GROUP BY ALL
"""

FIELD_POTENTIAL_SQL = f"""
SELECT store, sum({_q.num0('potential')}) AS potential
FROM (SELECT DISTINCT ON (visit_id) * FROM field_visits) v
WHERE store IS NOT NULL GROUP BY store
"""

STORE_FUNNEL_SQL = f"""
SELECT store, count(*) FILTER (WHERE stage = 'CRM') AS leads,
       count(*) FILTER (WHERE stage = 'Demostracion') AS demos, count(*) FILTER (WHERE stage = 'Ventas') AS sales
FROM ({_history.CRM_CURRENT_RECORDS_SQL}) c
WHERE approval = 'AUTORIZADO' AND store IS NOT NULL AND stage IS NOT NULL GROUP BY store
"""

LEAD_ACTIVITY_SQL = """
WITH events AS (
  SELECT DISTINCT lead_id, changed_at AS t, NULL AS visit_id FROM lead_stage_changes
  UNION ALL SELECT DISTINCT lead_id, visited_at, visit_id FROM field_visits WHERE lead_id IS NOT NULL
), starts AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY lead_id ORDER BY t) > INTERVAL 168 HOURS, false) AS start FROM events
), spells AS (
  SELECT *, count(*) FILTER (WHERE start) OVER (PARTITION BY lead_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS spell FROM starts
)
SELECT lead_id, min(t), max(t), count(*) FILTER (WHERE visit_id IS NULL), count(visit_id) FROM spells GROUP BY lead_id, spell
"""
