"""The dashboard document, as fragments that Spark builds in parallel.

The weekly report's single JSON document nests the run date, thresholds,
alerts by level and market profiles by name. Alerts and profiles grow with
the data, so the document is produced as rows of JSON fragments instead of
one value built in one place. An alert level's store and a market dimension
each give one fragment, or several of about ``FRAGMENT_ROWS`` entries where
there are more. A reader joins the fragments of equal section and name.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.config import Thresholds
from salespulse.operators import alerts as _alerts

# Entries that a fragment holds on average where one does not hold them all.
FRAGMENT_ROWS = 1000
LEVEL_NAMES = {_alerts.RED: "rojas", _alerts.AMBER: "ambar"}

SUMMARY_SCHEMA = "section string, name string, part string, doc string"


def _in_fragments(rows: DataFrame, by: list[str], key: list[str]) -> DataFrame:
    """Add ``_fragment``: 0, or for groups of more than ``FRAGMENT_ROWS`` rows a number that ``key`` decides."""
    sizes = rows.groupBy(*by).agg(F.ceil(F.count("*") / FRAGMENT_ROWS).alias("_fragments"))
    sizes = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in by], "_fragments")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
    dealt = rows.join(sizes, same).withColumn("_fragment", F.pmod(F.xxhash64(*key), "_fragments"))
    return dealt.select(*rows.columns, "_fragment")


def report_summary(
    spark: SparkSession,
    alerts: DataFrame,
    market: DataFrame,
    t: Thresholds,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Fragments ``(section, name, part, doc)`` of the dashboard document.

    * ``last_update``: the run date; ``umbrales``: the thresholds;
    * ``alertas`` / ``rojas`` or ``ambar`` / store: alerts of that store as a JSON array;
    * ``mercado`` / dimension / number: ``{value: count}`` for part of the dimension;
    * ``mercado`` / ``hectareas_promedio`` / number: ``{store: mean hectares}``.
    """
    run_date = run_date or dt.date.today()
    header = spark.createDataFrame(
        [
            ("last_update", None, None, json.dumps(run_date.isoformat())),
            ("umbrales", None, None, json.dumps(t.as_dict())),
        ],
        SUMMARY_SCHEMA,
    )
    level_name = F.create_map(*[x for k, v in LEVEL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    alert_docs = _in_fragments(alerts, ["level", "store"], ["code", "rep"]).groupBy("level", "store", "_fragment").agg(
        F.to_json(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("code").alias("tipo"),
                        F.col("store").alias("tienda"),
                        F.col("rep").alias("ejecutivo"),
                        F.col("title").alias("titulo"),
                        F.col("detail").alias("detalle"),
                        F.col("metric").alias("kpi_variable"),
                        F.col("value").alias("valor"),
                    )
                )
            )
        ).alias("doc")
    )
    alert_rows = alert_docs.select(
        F.lit("alertas").alias("section"), level_name[F.col("level")].alias("name"), F.col("store").alias("part"), "doc"
    )
    hectares = F.col("dimension") == "hectareas_promedio"
    entries = market.select(
        "dimension", F.when(hectares, F.col("store")).otherwise(F.col("value")).alias("key"), "n", "avg_hectares"
    )
    entries = _in_fragments(entries.where("key IS NOT NULL"), ["dimension"], ["key"])
    to_map = lambda value: F.to_json(F.map_from_entries(F.collect_list(F.struct("key", value))))
    market_rows = (
        entries.groupBy("dimension", "_fragment")
        .agg(F.when(hectares, to_map("avg_hectares")).otherwise(to_map("n")).alias("doc"))
        .select(F.lit("mercado").alias("section"), F.col("dimension").alias("name"), F.col("_fragment").cast("string").alias("part"), "doc")
    )
    return header.unionByName(alert_rows).unionByName(market_rows)
