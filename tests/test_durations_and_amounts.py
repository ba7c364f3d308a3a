"""Exact medians, stays in a stage and typed amounts against plain Python."""

from __future__ import annotations

import random
import statistics

import pytest
from salespulse.operators import durations


@pytest.mark.parametrize("ranges", [durations.RANGES, (100, 10, 1), (1,)])
def test_medians_of_large_and_small_groups(spark, ranges):
    draw = random.Random(7)
    groups = {"hot": [draw.randrange(-500, 5000) for _ in range(20_001)], "even": [3, -1, 8, 8], "one": [5], "equal": [7] * 10, "far": [0, 10**12]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None)]
    got = durations.exact_medians(spark.createDataFrame(rows, "k string, v long").repartition(5), ["k"], "v", ranges)
    assert {r.k: (r.n, r.median) for r in got.collect()} == {k: (len(v), statistics.median(v)) for k, v in groups.items()}


def test_stays_join_equal_stages_and_count_null_as_a_stage(spark):
    # Made-up log: a stage saved twice, a stage without a name, a copied row, and a lead with one stage only.
    saved = [(1, 10, "CRM"), (1, 20, "CRM"), (1, 20, "CRM"), (1, 30, None), (1, 40, None), (1, 50, "CRM"), (1, 70, "Ventas"), (2, 5, "CRM")]
    changes = spark.createDataFrame(saved, "lead_id long, t long, stage string").selectExpr("lead_id", "timestamp_seconds(t) AS changed_at", "stage")
    got = durations.stage_stays(changes).selectExpr("lead_id", "stage", "unix_seconds(began)", "unix_seconds(ended)")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(1, "CRM", 10, 30), (1, None, 30, 50), (1, "CRM", 50, 70), (1, "Ventas", 70, None), (2, "CRM", 5, None)], key=repr
    )


# Made-up cells.
AMOUNTS = {
    "S/ 41,900.00": "41900", "41.900,00": "41900", "41900,00": "41900", "41,900": "41900", "41900": "41900", "41,9": "41.9",
    "S/-5": "-5", " 1 234\t": "1234", "1.234.567,8": "1234567.8", "9" * 18: "9" * 18, "999,999,999,999,999,999.99": "9" * 18 + ".99",
    "0,001": "1", "1,234,56": None, "1.234.56": None, "12,34,567": None, "1,23,456": None, "1,234.567": None, "9" * 19: None, "-S/5": None, "S/S/5": None,
    "s/5": None, "5.": None, ".5": None, "+5": None, "1e3": None, "": None, "S/": None, "41,900,00": None, "1,2345": None, "1234,567": None, None: None,
}
