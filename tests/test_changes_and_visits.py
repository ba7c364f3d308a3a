"""Weekly changes of the exports against plain Python, and visits at the edges of a deal's span."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from salespulse.operators.changes import export_record_changes
from salespulse.operators.visits import visits_before_deals


def _compared(records: dict, valid: dict) -> dict:
    """``records``: (file, number) to cells; ``valid``: file to (export, week)."""
    weeks, held = defaultdict(set), defaultdict(list)
    for export, week in valid.values():
        weeks[export].add(week)
    for (file, number), cells in sorted(records.items()):
        if file in valid:
            held[valid[file]].append((frozenset((k, v) for k, v in cells.items() if v is not None), (file, number)))
    out = {}
    for export, found in weeks.items():
        for earlier, week in zip(sorted(found), sorted(found)[1:]):
            old, new = ([c for c, _ in held[export, w]] for w in (earlier, week))
            before, now = Counter(old), Counter(new)
            for cells in before.keys() | now.keys():
                if before[cells] != now[cells]:
                    place = next(p for c, p in held[export, week if now[cells] else earlier] if c == cells)
                    out[week, *place] = (export, earlier, before[cells], now[cells], dict(cells))
    return out


def _rows(df) -> dict:
    return {(r.export_week, r.file_name, r.record_no): (r.export, r.previous_week, r.copies_before, r.copies_now, r.cells) for r in df.collect()}


def test_copies_columns_in_another_order_and_weeks_without_records(spark):
    # Made-up records: copies that change their number, a cell that is null or absent, a valid file without records.
    records = {("a", 1): {"T": "x", "U": None}, ("a", 2): {"T": "x"}, ("a", 3): {"T": "y"}, ("b", 1): {"U": None, "T": "x"}, ("b", 2): {"T": "z"}, ("b", 3): {"T": "y"}, ("d", 9): {"T": "y"}}
    valid = {"a": ("E", "2026_01"), "b": ("E", "2026_02"), "c": ("E", "2026_05"), "d": ("E", "2026_06")}
    rows = [(f, *valid[f], n, cells) for (f, n), cells in records.items()]
    table = spark.createDataFrame(rows, "file_name string, export string, export_week string, record_no long, cells map<string,string>")
    files = spark.createDataFrame(list(valid.values()), "export string, export_week string")
    got = _rows(export_record_changes(table, files))
    assert got == _compared(records, valid) and len(got) == 6


def test_visits_at_the_edges_of_the_span(spark):
    end, day = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc), dt.timedelta(days=1)
    tick = dt.timedelta(microseconds=1)
    # Made-up visits of one prospect and store: at both ends of the span, just outside them, and two at once.
    times = [end, end + tick, end - 180 * day, end - 180 * day - tick, end - day, end]
    visits = [(i, 7, "Norte", f"rep{i}", t) for i, t in enumerate(times)] + [(9, None, "Norte", None, end), (9, None, "Norte", None, end), (10, 7, None, "x", end - day)]
    deals = [(1, 7, "Norte", end), (1, 7, "Norte", end), (2, None, None, end), (3, 8, "Norte", end - 200 * day), (4, 7, "Sur", end - 180 * day - 2 * tick)]
    got = visits_before_deals(
        spark.createDataFrame(deals, "deal_id long, lead_id long, store string, closed_at timestamp"),
        spark.createDataFrame(visits, "visit_id long, lead_id long, store string, rep string, visited_at timestamp"),
    )
    assert {r.deal_id: (r.lead_visits, r.store_visits, r.last_visit_id, r.last_visit_rep, r.days_since_visit) for r in got.collect()} == {
        1: (5, 5, 5, "rep5", 0.0), 2: (0, 0, None, None, None), 3: (0, 0, None, None, None), 4: (0, 0, None, None, None),
    }
