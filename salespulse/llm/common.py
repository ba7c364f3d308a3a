"""Pieces that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.session import run_dir
from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: A word is a run of characters other than the space and the five ASCII line and tab characters.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows of one group that one task numbers.
BLOCK_ROWS = 20_000


def word_count(text: str | Column) -> Column:
    """Number of words of a text, 0 for null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(WORD)), F.lit(0)).cast("long")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a fresh folder of the cluster's shared checkpoint folder and read them back.

    This cuts lineage, survives the loss of executors, and gives the planner the true size of the rows, so that it
    broadcasts them only where they are small.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column ``out`` of type long.

    Each group is dealt into blocks by a hash of ``order``, so that no task has to hold a large group: rows are
    numbered in their block, and the blocks' counts give where each block starts. ``order`` must tell rows apart,
    or rows that it doesn't tell apart must be equal. ``rows`` is read three times: to count it, to count the blocks
    (only the columns named here) and to number it.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    rows = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    keys = [*by, "_block"]
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    starts = starts.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", place)
        .join(starts, keys)
        .withColumn(out, F.col("_start") + F.col("_place") - 1)
        .drop("_block", "_place", "_start")
    )


def byte_runs(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows with at most ``most`` bytes of UTF-8 (or one longer text).

    Yields the first row, the bytes of the run, and the offset of each of its texts and of the end. Null counts as
    empty.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, places, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        end = min(end, n)
        yield first, raw[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end
