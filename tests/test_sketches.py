"""Approximate summaries stay inside their stated error against exact brute force."""

from __future__ import annotations

import datetime
import math
import tempfile
from collections import Counter, defaultdict

import duckdb
import pytest

from salespulse import jobs
from salespulse.functions import sql_text
from salespulse.operators import profiles
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def _hectares(base):
    con = duckdb.connect()
    h = sql_text.num("hectares")
    return con.sql(
        f"SELECT store, {h} FROM read_parquet('{base}/crm_leads.parquet') WHERE store IS NOT NULL AND {h} IS NOT NULL"
    ).fetchall()


def test_distinct_leads_within_five_percent(spark, base):
    con = duckdb.connect()
    exact = dict(
        con.sql(
            f"SELECT store, count(DISTINCT lead_id) FROM read_parquet('{base}/crm_leads.parquet') "
            "WHERE store IS NOT NULL GROUP BY store"
        ).fetchall()
    )
    got = {r.store: r.approx_leads for r in jobs.approx_distinct_leads(spark, base).collect()}
    assert got.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(got[store] - n) <= 0.05 * n


def test_hectare_quantiles_within_rank_tolerance(spark, base):
    values = defaultdict(list)
    for store, h in _hectares(base):
        values[store].append(h)
    got = {r.store: r for r in jobs.approx_hectares_quantiles(spark, base).collect()}
    assert got.keys() == values.keys()
    for store, vs in values.items():
        vs.sort()
        n = len(vs)
        tol = max(1, math.floor(0.01 * n))
        r = got[store]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_top_values_within_error(spark, base):
    con = duckdb.connect()
    got = defaultdict(dict)
    for r in jobs.approx_top_values(spark, base).collect():
        got[r.dimension][r.value] = r.approx_n
    for name in ("interes_dron", "cultivos", "roi_meses", "limitantes_compra"):
        d = profiles.DIMENSIONS_BY_NAME[name]
        rows = con.sql(
            f"SELECT {d.column} FROM read_parquet('{base}/{d.table}.parquet') WHERE NOT {sql_text.missing(d.column)}"
        ).fetchall()
        exact = Counter(v for (v,) in rows)
        m = sum(exact.values())
        e = 0.01 * m
        eighth = sorted(exact.values(), reverse=True)[7] if len(exact) >= 8 else 0
        assert len(got[name]) <= 8
        for value, n in got[name].items():
            assert abs(n - exact[value]) <= e
        for value, n in exact.items():
            if n > eighth + 2 * e:
                assert value in got[name]
