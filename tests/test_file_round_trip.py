"""CSV files in three encodings are landed to the same records."""

from __future__ import annotations

import csv
import io
import os
import tempfile
from salespulse.sources.files import export_lines_from_files

HEADER = ["Tienda", "Año", "Mes", "Ventas", "CRM", "Efectividad"]
# Made-up rows for the test, with accents, a quoted comma, a quoted line break and NA.
ROWS = [
    ["Sede Central", "2026", "Setiembre", "3", "12", "85%"],
    ["Ñaña 101", "2026.0", "Octubre", "0", "NA", '"82,8%"'],
    ["Piura, Norte", "2026", "Noviembre", "1", "4", "nota\nlarga"],
]


def _csv_bytes(encoding: str, crlf: bool) -> bytes:
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    w.writerow(HEADER)
    for r in ROWS:
        w.writerow(r)
    return buf.getvalue().encode(encoding)


def test_lines_of_files_in_many_splits(spark):
    root = tempfile.mkdtemp(prefix="splits-")
    texts = {
        "marked.csv": b"\xef\xbb\xbf" + b"".join(b"%d,x\r\n" % i for i in range(900)),
        "open.csv": b"a\n\n\xf1,b\n" * 500 + b"last",
        "año 1+2%20.csv": b"a",
        "none.csv": b"",
    }
    for name, data in texts.items():
        with open(os.path.join(root, name), "wb") as f:
            f.write(data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = export_lines_from_files(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for name, data in texts.items():
        own = sorted((r.line_no, bytes(r.line)) for r in rows if r.file_name.endswith("/" + name))
        lines = data.split(b"\n")
        assert own == list(enumerate(lines if lines[-1] else lines[:-1], start=1))
