"""Lead scoring beats chance on held-out leads; the forecast equals a plain-Python fit."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from salespulse import jobs
from salespulse.operators import models
from tests.conftest import data_dir


def test_lead_model_held_out_auc(spark):
    base = data_dir("sf0.1")
    feats = models.lead_features(
        spark.read.parquet(f"{base}/crm_leads.parquet"), spark.read.parquet(f"{base}/field_visits.parquet")
    ).where(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=7)
    model = models.fit_lead_model(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(scored)
    assert auc > 0.6


def test_lead_scoring_scores_open_leads_only(spark):
    out = jobs.lead_scoring(spark, data_dir("sf0.01"))
    rows = out.collect()
    assert rows
    assert all(r.stage not in ("Ventas", "Perdido") for r in rows)
    assert all(0.0 <= r.sale_probability <= 1.0 for r in rows)
    assert len({r.lead_id for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_matches_python_fit(spark, folder):
    base = data_dir(folder)
    clean = jobs.clean_results(spark, base).collect()
    months = {m: i for i, m in enumerate(models.MONTHS, start=1)}
    latest = {}
    for r in clean:
        if r.store is None or r.month not in months:
            continue
        key = (r.store, r.year, months[r.month])
        if key not in latest or r.row_no > latest[key][0]:
            latest[key] = (r.row_no, r.sales)
    series = defaultdict(list)
    for (store, year, m), (_, sales) in latest.items():
        series[store].append((year * 12 + m - 1, sales))
    got = {r.store: r for r in jobs.store_sales_forecast(spark, base).collect()}
    assert got.keys() == series.keys()
    for store, pts in series.items():
        pts.sort()
        n = len(pts)
        ts = [p[0] for p in pts]
        ys = [p[1] for p in pts]
        recent = sum(ys[-3:]) / len(ys[-3:])
        next_t = ts[-1] + 1
        if n >= 2 and len(set(ts)) > 1:
            mt, my = sum(ts) / n, sum(ys) / n
            sxx = sum((t - mt) ** 2 for t in ts)
            slope = sum((t - mt) * (y - my) for t, y in zip(ts, ys)) / sxx
            trend = my + slope * (next_t - mt)
        else:
            trend = recent
        want = max(0.0, 0.5 * trend + 0.5 * recent)
        r = got[store]
        assert (r.year, r.month_no) == (next_t // 12, next_t % 12 + 1)
        assert r.forecast_sales == pytest.approx(want, rel=1e-9, abs=1e-9)
