"""The number rule on random cells, checked against a plain-Python reading of the same rule."""

from __future__ import annotations

import random
import re

from salespulse.functions.numbers import is_number_text, parse_number, parse_percent

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
SPACES = " \t\n\r\x0b\x0c\x85\xa0  　"


def _python_number(cell):
    if cell is None:
        return None
    text = cell.strip(SPACES)
    return float(text) if NUMBER.fullmatch(text) else None


def _cells(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    alphabet = "0123456789" * 3 + "+-.eE,_%d " + "\t\xa0　" + "ax"

    def pad() -> str:
        return "".join(rng.choice(SPACES) for _ in range(rng.randint(0, 2)))

    cells = []
    for _ in range(n):
        body = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7)))
        cells.append(pad() + body + pad())
    return cells


def test_random_cells_match_python(spark):
    cells = _cells(3000, seed=11) + ["12", "-3.5", ".5", "2025.0", "1e3", "5.", "1e999", "+0", "-0.0e-0"]
    df = spark.createDataFrame([(c,) for c in cells] + [(None,)], "c string")
    got = df.select(
        "c", parse_number("c").alias("v"), is_number_text("c").alias("ok"), parse_percent("c").alias("p")
    ).collect()
    for r in got:
        want = _python_number(r.c)
        assert r.v == want, r.c
        assert r.ok == (want is not None), r.c
        assert r.p == _python_number(None if r.c is None else r.c.replace("%", "")), r.c
