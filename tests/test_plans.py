"""Plan shape of every batch job: no cartesian product, nested-loop join,
row-at-a-time Python UDF or unpartitioned window; scans read only what they need."""

from __future__ import annotations

import inspect
import re

import pytest

from salespulse import jobs
from tests.conftest import data_dir

SKIP = {"weekly_report", "lead_scoring", "thresholds"}
BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and not name.startswith("streaming_")
    and name not in SKIP
    and list(inspect.signature(fn).parameters) == ["spark", "base"]
)

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
UNPARTITIONED_WINDOW = re.compile(r"Window \[.*\], \[\], \[")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
    assert not UNPARTITIONED_WINDOW.search(plan), f"{name} has a window without partitioning"


def test_funnel_scan_is_pruned_and_filtered(spark):
    plan = _plan(jobs.stage_counts(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<store:string,approval:string,stage:string>" in scan
    assert "EqualTo(approval,AUTORIZADO)" in scan


def test_top_values_limit_before_shuffle(spark):
    plan = jobs.profile_crops(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def test_uncut_profiles_sum_to_non_missing_rows(spark):
    import duckdb

    from salespulse.functions import sql_text
    from salespulse.operators import profiles

    base = data_dir("odd")
    got = {r.dimension: r.n for r in jobs.market_profile(spark, base).groupBy("dimension").sum("n")
           .withColumnRenamed("sum(n)", "n").collect()}
    con = duckdb.connect()
    for d in profiles.DIMENSIONS:
        if d.top:
            continue
        want = con.sql(
            f"SELECT count(*) FROM read_parquet('{base}/{d.table}.parquet') WHERE NOT {sql_text.missing(d.column)}"
        ).fetchall()[0][0]
        assert got[d.name] == want
