"""Export CSV files on disk, turned into the raw-lines table the parser reads.

Spark's CSV reader applies one encoding and one header (by position) to a
whole scan, and the exports mix UTF-8, UTF-8 with a byte order mark and
Latin-1, and put columns in different orders. So files are first cut into
``(file_name, line_no, line)`` rows with the line's bytes untouched, and
:mod:`salespulse.sources.exports` does the decoding and parsing in Spark.

The text source cuts large files into splits, which tasks read side by side,
so a file may have any size. Lines are numbered by their place in the split
and the number of lines in the splits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.session import reliable_checkpoint


def export_lines_from_files(
    spark: SparkSession, paths: Sequence[str] | str, glob: str = "*.csv", strip_prefix: str | None = None
) -> DataFrame:
    """Raw lines of every CSV export file under ``paths``.

    ``file_name`` is the file's path, minus ``strip_prefix`` when given
    (so that names read ``exports/semana_.../Resultados.csv``).
    """
    files = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").option("lineSep", "\n")
    # Checkpointed, so that both uses below see the same places.
    lines = reliable_checkpoint(
        files.text(paths).selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _path",
            "_metadata.file_block_start AS _split",
            "_metadata.file_size AS _size",
            "monotonically_increasing_id() AS _place",
            "CAST(value AS BINARY) AS line",
        )
    )
    splits = lines.groupBy("_path", "_split", "_size").agg(
        F.expr("min(_place) AS _first"), F.expr("count(1) AS _lines"), F.expr("sum(octet_length(line) + 1) AS _bytes")
    )
    # The text source drops a byte order mark. Then the lines are shorter than the file, and the mark is put back.
    splits = splits.selectExpr(
        "_path",
        "_split",
        "_first - coalesce(sum(_lines) OVER (PARTITION BY _path ORDER BY _split "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - 1 AS _before",
        "sum(_bytes) OVER (PARTITION BY _path) < _size AS _marked",
    )
    name = F.col("_path")
    if strip_prefix:
        name = F.when(name.startswith(strip_prefix), F.substring(name, len(strip_prefix) + 1, 1 << 20)).otherwise(name)
    numbered = lines.join(splits, ["_path", "_split"]).withColumn("line_no", F.expr("_place - _before"))
    line = F.expr("CASE WHEN _marked AND line_no = 1 THEN concat(X'EFBBBF', line) ELSE line END")
    return numbered.select(name.alias("file_name"), "line_no", line.alias("line"))
