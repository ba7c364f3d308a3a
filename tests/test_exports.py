"""Export file parsing checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import io
from collections import defaultdict

import duckdb
import pytest
from tests.conftest import data_dir

MISSING = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"}


def _python_files(base: str):
    con = duckdb.connect()
    rows = con.sql(
        f"SELECT file_name, line_no, line FROM read_parquet('{base}/export_lines.parquet') ORDER BY 1, 2"
    ).fetchall()
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append(bytes(line))
    return files


def _decode(lines: list[bytes]) -> tuple[str, list[str]]:
    marked = lines[0].startswith(b"\xef\xbb\xbf")
    plain = [lines[0][3:] if marked else lines[0], *lines[1:]]
    try:
        texts = [b.decode("utf-8") for b in plain]
        enc = "utf-8-sig" if marked else "utf-8"
    except UnicodeDecodeError:
        texts = [b.decode("latin-1") for b in plain]
        enc = "latin-1"
    texts = [t[:-1] if t.endswith("\r") else t for t in texts]
    return enc, texts


def expected(base: str):
    encodings, parsed, headers = {}, {}, {}
    for f, lines in _python_files(base).items():
        enc, texts = _decode(lines)
        encodings[f] = (enc, len(lines))
        header, *body = [r for r in csv.reader(io.StringIO("\n".join(texts))) if r != []]
        headers[f] = header
        for i, r in enumerate(body, start=1):
            cells = {}
            for j, h in enumerate(header):
                if h in cells:
                    continue
                v = r[j] if j < len(r) else None
                cells[h] = None if v is None or v in MISSING else v
            parsed[(f, i)] = cells
    return encodings, parsed, headers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    base = data_dir(request.param)
    lines = spark.read.parquet(f"{base}/export_lines.parquet")
    return lines, expected(base)


def _lines_of(spark, files: dict[str, list[bytes]]):
    rows = [(name, n, bytearray(line)) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line binary")


def test_positions_of_a_large_group_with_a_common_prefix(spark):
    from pyspark.sql import functions as F

    from salespulse.operators.ordering import positions

    df = spark.range(0, 50_000).select(
        F.when(F.col("id") % 5 > 0, F.lit("hot")).alias("k"), F.format_string("Sucursal %06d", F.col("id") * 7919 % 50_000).alias("o")
    )
    got = positions(df.repartition(5), ["k"], ["o"]).collect()
    brute = defaultdict(list)
    for r in got:
        brute[r.k].append((r.o, r.position))
    assert {k: len(v) for k, v in brute.items()} == {"hot": 40_000, None: 10_000}
    for v in brute.values():
        assert [p for _, p in sorted(v)] == list(range(1, len(v) + 1))
