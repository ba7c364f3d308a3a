"""Five CSV exports in, report out: every section against values worked out by hand."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

import pytest
from salespulse.plans.summary import FRAGMENT_ROWS, report_summary

# Made up for the test. The results lack effectiveness and meetings, the KPIs lack the second KPI.
FILES = {
    "Resultados": ("latin-1", 'Tienda,Año,Mes,Ventas,CRM\n"Norte",2026,Enero,3,10\nNorte,2026,Febrero,0,5\nNorte,2026,Marzo,0,0\nNorte,,Abril,1,1\n'),
    "KPI_Equipo_comercial": ("utf-8-sig", "Ejecutivo comercial,Tienda,Fecha,KPI\r\nAna,Norte,2026-01,0.90\r\nAna,Norte,2026-02,0.45\r\n"),
    "CRM": ("utf-8", 'Tienda,Aprobación,Estado,Hectareas,Notas\nNorte,AUTORIZADO,CRM,10,"a ""b"",\nc"\nNorte,AUTORIZADO,CRM,20,dron 5" usado\nNorte,RECHAZADO,CRM,90,\n'),
    "Visitas_y_demostraciones": ("utf-8", "Tienda,Ventas Potenciales,Comentarios\nNorte,2,\nNorte,1.5,x\n"),
    "Ventas": ("utf-8", "Tienda,Uso,Monto\nNorte,Propio,1\n"),
}


def write_exports() -> str:
    root = tempfile.mkdtemp(prefix="csv-")
    folder = Path(root, "semana_2026_14")
    folder.mkdir()
    for name, (encoding, text) in FILES.items():
        (folder / f"{name}.csv").write_bytes(text.encode(encoding))
    (folder / "sub").mkdir()
    (folder / "sub" / "CRM.csv").write_text("Tienda,Estado\nSur,CRM\n")  # lacks a required column
    return root


def test_large_groups_give_several_fragments(spark):
    alerts = spark.range(100_000).selectExpr(
        "'red' AS level", "'A5' AS code", "'Norte' AS store", "CAST(id AS STRING) AS rep", "'m' AS metric", "1.0D AS value", "'t' AS title", "'d' AS detail"
    )
    market = spark.range(5000).selectExpr("'cultivos' AS dimension", "CAST(NULL AS STRING) AS store", "CAST(id AS STRING) AS value", "id AS n", "CAST(NULL AS DOUBLE) AS avg_hectares")
    from salespulse.config import Thresholds

    rows = report_summary(spark, alerts, market, Thresholds()).collect()
    red = [json.loads(r["doc"]) for r in rows if r["name"] == "rojas"]
    assert sum(map(len, red)) == 100_000 and max(map(len, red)) < 2 * FRAGMENT_ROWS
    entries = [json.loads(r["doc"]) for r in rows if r["name"] == "cultivos"]
    assert len(entries) == 5 and {k: v for e in entries for k, v in e.items()} == {str(i): i for i in range(5000)}
    assert all(isinstance(v, int) for e in entries for v in e.values())
