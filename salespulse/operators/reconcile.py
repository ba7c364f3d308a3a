"""Cross-table checks: reported sales against deals, dangling lead ids, split store names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.functions import sql_text as _q
from salespulse.functions import sqlexpr as _x
from salespulse.functions.months import MONTHS
from salespulse.functions.text import store_key
from salespulse.functions.time import MICROS_PER_DAY
from salespulse.operators import cleaning as _cleaning


def results_vs_deals(clean: DataFrame, deals: DataFrame) -> DataFrame:
    """Monthly sales reported per store next to the distinct deals closed that month.

    A full outer join on exact store text, year and month number; a missing
    side counts 0. Deal ids are counted once however often a deal repeats.
    """
    months = " ".join(f"WHEN {_x.string(m)} THEN {i}" for i, m in enumerate(MONTHS, start=1))
    reported = (
        clean.selectExpr("store", "year", f"CASE month {months} END AS month_no", "sales")
        .where("store IS NOT NULL AND month_no IS NOT NULL")
        .groupBy("store", "year", "month_no")
        .agg(F.expr("sum(sales) AS reported_sales"))
    )
    closed = f"date_from_unix_date(CAST(floor(unix_micros(closed_at) / {MICROS_PER_DAY}L) AS INT))"
    recorded = (
        deals.where("store IS NOT NULL")
        .selectExpr("store", f"year({closed}) AS year", f"month({closed}) AS month_no", "deal_id")
        .groupBy("store", "year", "month_no")
        .agg(F.expr("count(DISTINCT deal_id) AS deals"))
    )
    joined = reported.join(recorded, on=["store", "year", "month_no"], how="full")
    return joined.selectExpr(
        "store",
        "CAST(year AS INT) AS year",
        "CAST(month_no AS INT) AS month_no",
        "coalesce(reported_sales, 0.0D) AS reported_sales",
        "CAST(coalesce(deals, 0) AS BIGINT) AS deals",
        "coalesce(reported_sales, 0.0D) - coalesce(deals, 0) AS difference",
    )


def orphan_lead_refs(crm: DataFrame, visits: DataFrame, deals: DataFrame) -> DataFrame:
    """Visits and deals pointing at a lead id that the CRM export does not hold."""
    refs = (
        visits.where(F.col("lead_id").isNotNull())
        .select(F.lit("field_visits").alias("table_name"), F.col("visit_id").alias("row_id"), "lead_id")
        .unionByName(
            deals.where(F.col("lead_id").isNotNull()).select(
                F.lit("closed_deals").alias("table_name"), F.col("deal_id").alias("row_id"), "lead_id"
            )
        )
        .distinct()
    )
    known = crm.select("lead_id").where(F.col("lead_id").isNotNull()).distinct()
    return refs.join(known, on="lead_id", how="left_anti").select("table_name", "row_id", "lead_id")


def store_name_variants(*tables: DataFrame) -> DataFrame:
    """Store cells that differ only in case or white space, grouped by their normalised key.

    Each table is reduced to ``(store, n)`` before the union, so only one
    partial row per distinct cell and task is shuffled.
    """
    counts = None
    for t in tables:
        c = t.where(F.col("store").isNotNull()).groupBy("store").agg(F.count(F.lit(1)).alias("n"))
        counts = c if counts is None else counts.unionByName(c)
    variants = (
        counts.groupBy("store")
        .agg(F.sum("n").alias("n_rows"))
        .withColumn("store_key", store_key("store"))
        .where(F.col("store_key") != "")
    )
    w = Window.partitionBy("store_key")
    return (
        variants.withColumn("_n_variants", F.count(F.lit(1)).over(w))
        .where(F.col("_n_variants") >= 2)
        .select("store_key", F.col("store").alias("variant"), F.col("n_rows").cast("long"))
    )


# Reference SQL (DuckDB, over views named after the tables).

RESULTS_VS_DEALS_SQL = f"""
WITH reported AS (
  SELECT store, year, {_q.month_number('month')} AS month_no, sum(sales) AS reported_sales
  FROM ({_cleaning.CLEAN_RESULTS_SQL}) c
  WHERE store IS NOT NULL AND {_q.month_number('month')} IS NOT NULL GROUP BY ALL
), recorded AS (
  SELECT store, CAST(year(closed_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
         CAST(month(closed_at AT TIME ZONE 'UTC') AS INTEGER) AS month_no, count(DISTINCT deal_id) AS deals
  FROM closed_deals WHERE store IS NOT NULL GROUP BY ALL
)
SELECT coalesce(r.store, d.store) AS store, CAST(coalesce(r.year, d.year) AS INTEGER) AS year,
       CAST(coalesce(r.month_no, d.month_no) AS INTEGER) AS month_no,
       coalesce(r.reported_sales, 0.0) AS reported_sales, CAST(coalesce(d.deals, 0) AS BIGINT) AS deals,
       coalesce(r.reported_sales, 0.0) - coalesce(d.deals, 0) AS difference
FROM reported r FULL OUTER JOIN recorded d
  ON r.store = d.store AND r.year = d.year AND r.month_no = d.month_no
"""

ORPHAN_LEAD_REFS_SQL = """
SELECT DISTINCT table_name, row_id, lead_id FROM (
  SELECT 'field_visits' AS table_name, visit_id AS row_id, lead_id FROM field_visits WHERE lead_id IS NOT NULL
  UNION ALL
  SELECT 'closed_deals', deal_id, lead_id FROM closed_deals WHERE lead_id IS NOT NULL
) r
WHERE lead_id NOT IN (SELECT lead_id FROM crm_leads WHERE lead_id IS NOT NULL)
"""

_KEY_SQL = (
    f"lower(regexp_replace({_q.trim('store')}, '[\\s\\x0B\\x85\\p{{Z}}]+', ' ', 'g'))"
)

STORE_NAME_VARIANTS_SQL = f"""
WITH cells AS (
  SELECT store FROM crm_leads UNION ALL SELECT store FROM field_visits UNION ALL
  SELECT store FROM closed_deals UNION ALL SELECT store FROM store_results UNION ALL SELECT store FROM rep_kpis
), v AS (
  SELECT {_KEY_SQL} AS store_key, store AS variant, count(*) AS n_rows
  FROM cells WHERE store IS NOT NULL GROUP BY store
)
SELECT store_key, variant, n_rows FROM v
WHERE store_key <> '' AND store_key IN (SELECT store_key FROM v WHERE store_key <> '' GROUP BY 1 HAVING count(*) >= 2)
"""
