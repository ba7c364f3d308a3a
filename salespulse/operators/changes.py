"""What changed in each weekly export since the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_record_changes(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records that a week's export holds more or less often than the same export's latest earlier week.

    ``records`` has ``file_name, export, export_week, record_no, cells``, ``files`` the valid files with ``export`` and
    ``export_week``, those without records included. Two records are equal if their cells are, nulls left out, so the order
    of columns and absent ones don't matter. An export's first week has nothing to compare with. Each record goes once to
    its own week and once to the next: the weeks are grouped together, never joined with each other.
    """
    weeks = files.where("export_week IS NOT NULL").select("export", "export_week").distinct()
    in_order = "OVER (PARTITION BY export ORDER BY export_week)"
    weeks = weeks.selectExpr("export", "export_week", f"lag(export_week) {in_order} AS previous_week", f"lead(export_week) {in_order} AS next_week")
    entries = F.array_sort(F.map_entries(F.map_filter("cells", lambda _, cell: cell.isNotNull())))
    copies = records.withColumn("entries", entries).groupBy("export", "export_week", "entries").agg(
        F.count("*").alias("n"), F.min(F.struct("file_name", "record_no")).alias("place")
    )
    sides = "stack(2, true, export_week, previous_week, false, next_week, export_week) AS (now, week, earlier)"
    compared = copies.join(weeks, ["export", "export_week"]).selectExpr("export", "entries", "n", "place", sides)
    counts = compared.where("week IS NOT NULL AND earlier IS NOT NULL").groupBy("export", "week", "earlier", "entries").agg(
        F.expr("coalesce(sum(CASE WHEN NOT now THEN n END), 0) AS copies_before"),
        F.expr("coalesce(sum(CASE WHEN now THEN n END), 0) AS copies_now"),
        F.expr("coalesce(max(CASE WHEN now THEN place END), max(place)) AS place"),
    )
    return counts.where("copies_before <> copies_now").selectExpr(
        "export",
        "week AS export_week",
        "earlier AS previous_week",
        "place.file_name",
        "place.record_no",
        "copies_before",
        "copies_now",
        "map_from_entries(entries) AS cells",
    )
