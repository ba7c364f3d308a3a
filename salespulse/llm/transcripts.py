"""Turning plain-text chat transcripts into turns with roles.

Transcripts mark their speakers in many ways, or only by a blank line. A hidden Markov model reads each line as an
observation: what marker it opens with, whether a blank line stands before it, its length and its last character. The
hidden state is the role that speaks and whether the line opens its turn. The Viterbi path gives the most likely roles of
all lines together, so a turn without a marker gets its role from the turns around it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.udf import ship_by_value

ship_by_value(__name__)

ROLES = ("system", "user", "assistant")

#: Names of speakers, by role. Any other short name before a colon is an unknown speaker.
SPEAKERS = {
    "system": "system instruction instructions context",
    "user": "user human customer client question prompt q me",
    "assistant": "assistant ai bot agent answer response model a gpt",
}
MARKER = re.compile(r"\s*(?:#{1,4}\s*|<\|?|\[|\*\*)?([^\W\d_][\w.-]{0,19})\s*(?:\|?>|\]|\*\*)?\s*(:|$)\s*")
LINE_FEATURES = (5, 2, 5, 3)


def marker(line: str) -> tuple[int, int]:
    """The place in ``ROLES`` of the speaker that opens the line, and where its text begins.

    3 stands for an unknown speaker and 4 for none. A marker ends with a colon or stands alone in brackets or as a heading.
    """
    found = MARKER.match(line)
    if found and (found[2] == ":" or line.lstrip()[:1] in "#<[*"):
        name = found[1].lower()
        for place, role in enumerate(ROLES):
            if name in SPEAKERS[role].split():
                return place, found.end()
        if found[2] == ":":
            return 3, found.end()
    return 4, 0


def observe(lines: list[str]) -> np.ndarray:
    """A row of ``LINE_FEATURES`` for each line."""
    rows, blank = np.empty((len(lines), len(LINE_FEATURES)), np.int64), True
    for i, line in enumerate(lines):
        text = line.strip()
        rows[i] = marker(line)[0], blank, min(4, len(text).bit_length() // 2), 0 if not text else 1 + (text[-1] == "?")
        blank = not text
    return rows


@dataclass
class Model:
    """Logarithms of chances. State ``2 * role`` opens a turn and ``2 * role + 1`` goes on with it."""

    start: np.ndarray
    step: np.ndarray
    shown: list[np.ndarray]

    def path(self, seen: np.ndarray) -> np.ndarray:
        """The most likely states, by Viterbi's algorithm."""
        fit = sum(table[:, column].T for table, column in zip(self.shown, seen.T))
        score, back = self.start + fit[0], np.zeros(fit.shape, np.int64)
        for i in range(1, len(fit)):
            ways = score[:, None] + self.step
            back[i] = ways.argmax(0)
            score = ways.max(0) + fit[i]
        states = np.empty(len(fit), np.int64)
        states[-1] = score.argmax()
        for i in range(len(fit) - 1, 0, -1):
            states[i - 1] = back[i, states[i]]
        return states


def train(labelled: DataFrame) -> Model:
    """Fit on transcripts ``lines``: an array of ``line, role, opens`` each. All of them are counted, in their tasks.

    Lines of other roles teach nothing; without any lines all chances are even but for the order of states.
    """
    states, width = 2 * len(ROLES), max(LINE_FEATURES)

    def count(batch: pa.Array) -> pa.Array:
        found: dict[tuple[int, int, int], int] = {}
        for lines in batch.to_pylist():
            lines = [x for x in lines or [] if x["role"] in ROLES]
            path = [2 * ROLES.index(x["role"]) + (not x["opens"]) for x in lines]
            keys = [(-1, -1, first) for first in path[:1]] + [(-1, a, b) for a, b in zip(path, path[1:])]
            keys += [(k, s, int(v)) for s, row in zip(path, observe([x["line"] or "" for x in lines])) for k, v in enumerate(row)]
            for key in keys:
                found[key] = found.get(key, 0) + 1
        rows = [[(*k, n) for k, n in found.items()]] + [[]] * (len(batch) - 1)
        return pa.array(rows[: len(batch)], pa.list_(pa.struct([(x, pa.int64()) for x in ("kind", "a", "b", "n")])))

    tally = F.arrow_udf(count, "array<struct<kind:long,a:long,b:long,n:long>>")
    totals = labelled.select(F.explode(tally("lines")).alias("c")).select("c.*").groupBy("kind", "a", "b").agg(F.sum("n").alias("n"))
    start, step = np.full(states, 0.1), np.full((states, states), 0.1)
    shown = [np.full((states, size), 0.1) for size in LINE_FEATURES]
    for row in totals.collect():
        table = shown[row["kind"]] if row["kind"] >= 0 else step if row["a"] >= 0 else start
        table[(row["a"], row["b"]) if row["a"] >= 0 else row["b"]] += row["n"]
    start[1::2] = 1e-9  # a transcript opens with a turn, and a turn goes on only in its own role
    for state in range(states):
        step[state, [2 * r + 1 for r in range(len(ROLES)) if r != state // 2]] = 1e-9
    share = lambda table: np.log(table / table.sum(-1, keepdims=True))
    return Model(share(start), share(step), [share(x) for x in shown])


def parse_turns(text: str | None, model: Model) -> list[tuple[str, str]]:
    lines = (text or "").split("\n")
    if not "".join(lines).strip():
        return []
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.path(observe(lines)).tolist()):
        if state % 2 == 0 or not turns:
            turns.append((ROLES[state // 2], []))
            line = line[marker(line)[1] :]
        turns[-1][1].append(line)
    return [(role, "\n".join(lines).strip()) for role, lines in turns]


def parse_transcripts(transcripts: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``transcripts``, and its ``text`` as ``turns`` and as ``chat``.

    ``turns`` is an array of ``role, text``. ``chat`` is the same in one canonical form: each turn between ``<|role|>``
    and ``<|end|>``. A null or blank text has no turns and an empty chat. Columns that have these names are replaced.
    """
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([parse_turns(x, model) for x in texts.to_pylist()], pa.list_(turn))

    parsed = transcripts.withColumn("turns", F.arrow_udf(parse, "array<struct<role:string,text:string>>")("text"))
    rendered = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>\n")))
    return parsed.withColumn("chat", F.array_join(rendered, ""))
