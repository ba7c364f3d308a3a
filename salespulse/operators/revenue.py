"""Revenue from closed deals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.functions.amounts import amount, amount_sql
from salespulse.functions.time import utc_date


def revenue_by_store_month(deals: DataFrame) -> DataFrame:
    """Deals, revenue and deals without a readable amount per store and UTC month of closing.

    A deal that was saved several times counts once; null is a store of its own.
    """
    once = deals.select("deal_id", "store", "closed_at", "amount").dropDuplicates(["deal_id"])
    month = F.date_format(utc_date("closed_at"), "yyyy-MM").alias("month")
    read = once.select("store", month, F.expr(amount("amount")).alias("amount"))
    return read.groupBy("store", "month").agg(
        F.expr("count(1) AS deals"),
        F.expr("CAST(coalesce(sum(CAST(amount AS DECIMAL(28,2))), 0) AS DECIMAL(38,2)) AS revenue"),
        F.expr("count_if(amount IS NULL) AS unread"),
    )


# Reference SQL (DuckDB, over views named after the tables).

REVENUE_BY_STORE_MONTH_SQL = f"""
SELECT store, strftime(closed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS deals,
       CAST(coalesce(sum({amount_sql('amount')}), 0) AS DECIMAL(38,2)) AS revenue,
       count(*) - count({amount_sql('amount')}) AS unread
FROM (SELECT DISTINCT ON (deal_id) * FROM closed_deals) d GROUP BY ALL
"""
