"""Append-only landing skips loaded files; the current-state merge is order- and rerun-proof."""

from __future__ import annotations

import tempfile

from salespulse.operators import history
from tests.conftest import data_dir, spark_rows


def test_merge_current_records_any_order_and_rerun(spark):
    crm = spark.read.parquet(f"{data_dir('odd')}/crm_leads.parquet")
    cut = crm.selectExpr("percentile_approx(unix_micros(modified_at), 0.5) AS m").collect()[0].m
    older = crm.where(f"unix_micros(modified_at) <= {cut}")
    newer = crm.where(f"unix_micros(modified_at) > {cut}")
    want = spark_rows(history.current_records(crm))
    for batches in ([older, newer], [newer, older], [older, newer, newer]):
        table = tempfile.mkdtemp(prefix="current-")
        for b in batches:
            history.merge_current_records(spark, b, table)
        assert spark_rows(history.read_current_records(spark, table)) == want


def test_merges_at_once_lose_no_rows(spark, monkeypatch):
    crm = spark.read.parquet(f"{data_dir('odd')}/crm_leads.parquet")
    first, second, third = (crm.where(f"pmod(xxhash64(lead_id, modified_at), 3) = {i}") for i in range(3))
    table = tempfile.mkdtemp(prefix="current-")
    start = history.merge_current_records(spark, first, table)
    history.merge_current_records(spark, second, table)
    with monkeypatch.context() as m:  # this merge began before the second one was committed
        m.setattr(history._commits, "current", lambda *_: [start])
        history.merge_current_records(spark, third, table)
    want = spark_rows(history.current_records(crm))
    assert spark_rows(history.read_current_records(spark, table)) == want
    history.merge_current_records(spark, third, table)
    assert len(history._commits.current(spark, table)) == 1
    assert spark_rows(history.read_current_records(spark, table)) == want
