"""Semantics on small made-up rows: parsing, rounding, streaks, KPI drops, funnels, top-k."""

from __future__ import annotations

import pytest

from salespulse.config import Thresholds
from salespulse.functions.numbers import parse_number, parse_percent, pct_rate, round_exact_binary
from salespulse.operators import cleaning, funnel, profiles, trends

RESULTS = (
    "row_no long, store string, year string, month string, sales string, sales_target string, leads string, "
    "meetings string, avg_time_to_sale string, effectiveness string"
)
KPIS = (
    "row_no long, store string, rep string, period string, academy string, demos string, demos_target string, "
    "meetings string, meetings_target string, new_customers string, new_customers_target string, sales string, "
    "sales_target string, kpi string, kpi2 string"
)
CRM = "store string, approval string, stage string, hectares string"
VISITS = "store string, potential string"


def results(spark, rows):
    full = [(i + 1, s, y, m, sa, None, le, None, None, e) for i, (s, y, m, sa, le, e) in enumerate(rows)]
    return spark.createDataFrame(full, RESULTS)


def kpis(spark, rows):
    full = [(i + 1, s, r, p, *([None] * 9), k, None) for i, (s, r, p, k) in enumerate(rows)]
    return spark.createDataFrame(full, KPIS)


def test_number_rule(spark):
    cells = ["12", "-3.5", ".5", "2025.0", "1e3", " 12 ", "\t7 ", None, "", "NA", "12,5", "1_000", "1d", "aprox 10"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(parse_number("c").alias("v")).collect()]
    assert got == [12.0, -3.5, 0.5, 2025.0, 1000.0, 12.0, 7.0, None, None, None, None, None, None, None]
    pct = spark.createDataFrame([(" 85% ",), ("85,5%",), (None,), ("85.5",)], "c string")
    assert [r.v for r in pct.select(parse_percent("c", 0.0).alias("v")).collect()] == [85.0, 0.0, 0.0, 85.5]


def test_rounding(spark):
    df = spark.createDataFrame([(1, 16), (3, 2), (0, 0), (2, 0), (1, 11)], "s long, d long")
    got = [r.p for r in df.select(pct_rate("s", "d").alias("p")).collect()]
    assert got == [6.2, 150.0, 0.0, 0.0, 9.1]
    m = spark.createDataFrame([((0.39 + 0.10) / 2 * 100,), (2.675,)], "x double")
    assert [r.v for r in m.select(round_exact_binary("x", 1).alias("v")).collect()] == [24.5, 2.7]
    assert [r.v for r in m.select(round_exact_binary("x", 2).alias("v")).collect()][1] == 2.67


def test_clean_results_year_and_percent(spark):
    df = results(
        spark,
        [
            ("A", "2025.0", "Enero", "1", "2", " 85% "),
            ("A", "abc", "Enero", "1", "2", "85%"),
            ("A", None, "Enero", "1", "2", "85%"),
            ("A", "0", "Enero", "1", "2", "85%"),
            ("A", "2025", "Enero", "x", "2", "85,5%"),
        ],
    )
    got = [(r.row_no, r.year, r.sales, r.effectiveness) for r in cleaning.clean_results(df).collect()]
    assert got == [(1, 2025, 1.0, 85.0), (5, 2025, 0.0, 0.0)]
    rejected = sorted(r.row_no for r in cleaning.rejected_rows(df, kpis(spark, [])).collect())
    assert rejected == [2, 3, 4]


def test_clean_kpis_period_and_percent(spark):
    df = kpis(spark, [("S", "R", "2026-01", "85%"), ("S", "R", "2026-1", "0.5"), ("S", "R", None, "0.5")])
    got = [(r.row_no, r.kpi) for r in cleaning.clean_rep_kpis(df).collect()]
    assert got == [(1, 0.0)]


def _streaks(spark, rows):
    clean = cleaning.clean_results(results(spark, rows))
    return {r.store: (r.zero_streak, r.latest_leads) for r in trends.sales_streaks(trends.latest_year_rows(clean)).collect()}


def test_streaks_and_month_order(spark):
    rows = [
        ("S1", "2026", "Enero", "3", "1", None),
        ("S1", "2026", "Febrero", "0", "1", None),
        ("S1", "2026", "Marzo", "0", "1", None),
        ("S2", "2026", "Enero", "0", "1", None),
        ("S2", "2026", "Febrero", "3", "1", None),
        ("S2", "2026", "Marzo", "0", "1", None),
        ("S3", "2026", "Enero", "0", "1", None),
        ("S3", "2026", "Febrero", "0", "1", None),
        ("S3", "2026", "Marzo", "3", "1", None),
        ("S4", "2026", "Octubre", "2", "4", None),
        ("S4", "2026", "Septiembre", "2", "0", None),
        ("OLD", "2025", "Diciembre", "0", "0", None),
        (None, "2026", "Enero", "0", "3", None),
    ]
    got = _streaks(spark, rows)
    assert got == {"S1": (2, 1.0), "S2": (1, 1.0), "S3": (0, 1.0), "S4": (0, 0.0), None: (1, 3.0)}


def test_year_boundary(spark):
    got = _streaks(spark, [("S", "2025", "Diciembre", "0", "1", None), ("S", "2026", "Enero", "0", "1", None)])
    assert got == {"S": (1, 1.0)}


def _trend(spark, rows):
    return {
        (r.rep, r.store): r
        for r in trends.rep_kpi_trend(cleaning.clean_rep_kpis(kpis(spark, rows)), Thresholds()).collect()
    }


def test_other_stage_gets_zero_row(spark):
    crm = spark.createDataFrame([("P", "AUTORIZADO", "Perdido", None), ("P", "autorizado", "CRM", None)], CRM)
    assert [tuple(r) for r in funnel.stage_counts(crm).collect()] == [("P", 0, 0, 0)]


def test_top_values_ties_by_value(spark):
    crm = spark.createDataFrame([(f"v{i}",) for i in range(9)], "product_interest string")
    got = sorted(r.value for r in profiles.dimension_profile(crm, "interes_dron").collect())
    assert got == [f"v{i}" for i in range(8)]


def test_hectares_mean(spark):
    crm = spark.createDataFrame(
        [("A", "AUTORIZADO", "CRM", "2"), ("A", "X", "CRM", "3"), ("B", "X", "CRM", None), ("B", "X", "CRM", "NA")], CRM
    )
    assert [tuple(r) for r in profiles.avg_hectares(crm).collect()] == [("A", 2.0)]


def test_absent_profile_column(spark):
    deals = spark.createDataFrame([("Directa",)], "sales_segment string")
    assert profiles.dimension_profile(deals, "uso_dron").count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_alerts_do_not_depend_on_partitioning(spark, parts):
    from salespulse import jobs
    from tests.conftest import data_dir, spark_rows

    base = data_dir("sf0.01")
    base_rows = spark_rows(jobs.all_alerts(spark, base))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        assert spark_rows(jobs.all_alerts(spark, base)) == base_rows
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    keys = [(r[1], r[2], r[3]) for r in base_rows]
    assert len(keys) == len(set(keys))
    codes = {}
    for r in base_rows:
        codes.setdefault((r[2], r[3]), set()).add(r[1])
    assert not any({"A2", "B4"} <= c or {"A5", "B2"} <= c for c in codes.values())


def test_monthly_funnel_sums_to_stage_counts(spark):
    from tests.conftest import data_dir

    crm = spark.read.parquet(f"{data_dir('odd')}/crm_leads.parquet")
    monthly = funnel.store_funnel_by_month(crm).groupBy("store").sum("leads", "demos", "sales")
    got = {tuple(r) for r in monthly.collect()}
    assert got == {tuple(r) for r in funnel.stage_counts(crm).collect()}


def test_optional_measures_may_be_absent(spark):
    results = spark.createDataFrame([(1, "S", "2026", "Enero", "3", "4")], "row_no long, store string, year string, month string, sales string, leads string")
    row = cleaning.clean_results(results).first()
    assert (row["sales"], row["leads"], row["meetings"], row["effectiveness"]) == (3.0, 4.0, 0.0, 0.0)
    kpis = spark.createDataFrame([(1, "S", "R", "2026-01", "0.5")], "row_no long, store string, rep string, period string, kpi string")
    row = cleaning.clean_rep_kpis(kpis).first()
    assert (row["kpi"], row["demos"], row["kpi2"]) == (0.5, 0.0, None)
