"""Consecutive positions in a large order without funnelling a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.session import reliable_checkpoint


def positions(df: DataFrame, by: Sequence[str], order: Sequence[str], out: str = "position") -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``by`` group following ``order`` (like ``row_number``, nulls first).

    Rows are dealt out by ranges of ``by`` and ``order``, so that a large group spreads over as many tasks as its size
    asks for, whatever its values have in common. Each row keeps its range's number in the checkpoint, where no retried
    task can change it. Rows are then numbered within their range, and the ranges' counts give where each begins.
    """
    dealt = df.repartitionByRange(*[F.col(c) for c in (*by, *order)]).withColumn("_range", F.spark_partition_id())
    dealt = reliable_checkpoint(dealt)
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy(*by, "_range").agg(F.count("*").alias("_n"))
    starts = counts.select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)],
        F.col("_range").alias("_of"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    numbered = dealt.withColumn("_place", F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order)))
    same = [F.col("_range") == F.col("_of"), *[F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]]
    return numbered.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_place")).alias(out))
