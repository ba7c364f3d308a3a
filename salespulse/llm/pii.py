"""Finding and redacting personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Strict formats give the base spans. They miss what is written a little differently, such as two card numbers in a row.
So generous generators propose further, overlapping spans. Boosted trees score each from its format and its context.
They learn from the corpus itself: from what the strict formats confirm, from the same data written in other ways, and
from look-alikes in its place. A proposal is taken where nearly all that score as high are right, and where it overlaps
nothing better.
"""

from __future__ import annotations

import random
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.session import bound_batches
from salespulse.udf import ship_by_value

ship_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # place of the kind in KINDS, start, end

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
NUMBERS = {
    1: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    2: re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    3: re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Proposals: anything around an at sign, also a spelled one, and runs of digits with separators and the groups in them.
AT = re.compile(r"(?<!\S)[^\s@]{1,64}(?: ?[(\[]at[)\]] ?|@)[^\s@]{1,255}")
RUN = re.compile(r"[+(]{0,2}[0-9](?:[ ().\-/]{0,3}[0-9])+")
GROUP = re.compile(r"[^ ]+")
DOMAIN_END = re.compile(r"[@)\]] ?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}$")
HINTS = re.compile(r"(?i)mail|phone|tel|call|mobile|fax|card|visa|iban|address|contact|host|\bip\b")
TRIGGER = re.compile(r"[0-9@]|[(\[]at[)\]]")


def luhn(digits: str) -> bool:
    twice = [2 * int(x) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in twice)) % 10 == 0


def valid(kind: int, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in text.split("."))
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else kind == 0 or 9 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """Strict matches, leftmost and without overlap within a kind, by kind and start."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            end = found.end()
            spans.append((0, start, end))
        else:
            end = max(end, start)
        at = text.find("@", max(at + 1, end))
    for kind, pattern in NUMBERS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def proposals(text: str) -> list[Span]:
    spans = set()
    for m in AT.finditer(text) if "@" in text or "at" in text else ():
        spans |= {(0, m.start(), m.end()), (0, m.start() + len(m[0]) - len(m[0].lstrip("(<[\"'")), m.start() + len(m[0].rstrip(".,;:!?)>]\"'")))}
    for run in RUN.finditer(text):
        inside = [(run.start(), run.end())]
        if " " in run[0]:
            inside += [(run.start() + m.start(), run.start() + m.end()) for m in GROUP.finditer(run[0])]
        spans |= {(kind, a, b) for a, b in inside if 7 <= b - a <= 40 for kind in (1, 2, 3)}
    return sorted(spans)


def rounded(n: int) -> int:
    """A number by its five leading binary digits, so that long spans don't all differ."""
    least = max(0, n.bit_length() - 5)
    return n >> least << least


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a span."""
    kind, start, end = span
    part = text[start:end]
    digits = re.sub("[^0-9]", "", part)
    groups = re.findall("[0-9]+", part)
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    return [
        *(float(kind == k) for k in range(len(KINDS))),
        *map(rounded, (len(part), len(digits), len(groups), max(map(len, groups), default=0))),
        *(rounded(part.count(c)) for c in ".- ()/@"),
        part.startswith("+"), not part[-1].isalnum(), bool(digits) and luhn(digits), len(groups) == 4 and max(map(len, groups)) <= 3 and max(map(int, groups)) <= 255,
        before.isalnum(), before.isspace() or not before, before == "+", after.isalnum(), after.isspace() or not after,
        bool(HINTS.search(text, max(0, start - 30), start)), bool(DOMAIN_END.search(part)),
    ]  # fmt: off


def rewritten(kind: int, text: str, draw: random.Random) -> str:
    """The same data as people also write it, outside the strict formats. IP addresses have one form only."""
    digits = re.sub("[^0-9]", "", text)
    if kind == 0:
        return text.replace("@", draw.choice((" (at) ", "(at)", " [at] ", "[at]")))
    if kind == 2:
        return draw.choice("./").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == 3:
        a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
        return draw.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"{a}/{b}-{c}", text.lstrip("+")))
    return text


def look_alike(kind: int, text: str, draw: random.Random) -> str:
    """Something of a similar form that is no personal data: a place, a version, a wrong check digit, a time or an amount."""
    n = draw.randrange
    if kind == 0:
        return text.partition("@")[0] + draw.choice((" (at) ", " [at] ", "@")) + re.sub("[^A-Za-z]", "", text.partition("@")[2])
    if kind == 1:
        return draw.choice((f"{text}.{n(99)}", f"{n(256, 999)}.{text.partition('.')[2]}"))
    if kind == 2:
        return text[:-1] + str((int(text[-1]) + 1 + n(9)) % 10)
    day = f"{n(1950, 2050)}-{n(1, 13):02}-{n(1, 29):02}"
    return draw.choice((day, f"{day} {n(24):02}.{n(60):02}", f"{day}/{n(1950, 2050)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(1, 999)} {n(1000):03} {n(1000):03}.{n(100):02}", str(n(10**6, 10**12)), f"{n(1950, 2050)}-{n(1950, 2050)}"))


def replaced(text: str, base: list[Span], write, draw: random.Random) -> tuple[str, list[Span]]:
    """The text with its strict matches written anew, and where these stand now. Of overlapping ones the first counts."""
    parts, spans, end, size = [], [], 0, 0
    for start, stop, kind in sorted((a, b, k) for k, a, b in base):
        if start >= end:
            parts += [text[end:start], write(kind, text[start:stop], draw)]
            size += len(parts[-2]) + len(parts[-1])
            spans.append((kind, size - len(parts[-1]), size))
            end = stop
    return "".join([*parts, text[end:]]), spans


def undecided(kind: int, part: str) -> bool:
    """Whether a proposal that no strict format confirms may well be personal data, so that it can't be a negative."""
    return kind == 0 and "." in part.strip(".") or kind >= 2 and valid(kind, part)


def examples(text: str) -> list[list[float]]:
    """Labelled proposals: whether each is personal data, whether it was rewritten, and its description."""
    base, draw = base_spans(text), random.Random(zlib.crc32(text.encode()))
    apart = lambda s, spans: all(s[2] <= a or b <= s[1] for _, a, b in spans)
    rows = [(s in base, False, text, s) for s in proposals(text) if not (apart(s, base) and undecided(s[0], text[s[1] : s[2]]))]
    for write in (rewritten, look_alike) if base else ():
        other, spans = replaced(text, base, write, draw)
        right = set(spans) if write is rewritten else set(base_spans(other))
        rows += [(s in right, s in right and s not in base_spans(other), other, s) for s in proposals(other) if not apart(s, spans)]
    return [[float(yes), float(new), *map(float, describe(source, s))] for yes, new, source, s in rows]


def grow(x: np.ndarray, times: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int):
    """A regression tree: a number, or ``(feature, limit, tree up to the limit, tree above)``.

    Row ``i`` of ``x`` stands for ``times[i]`` examples, whose slopes and bends are summed.
    """
    score = lambda s, b: s * s / (b + 1)
    best, whole = (1e-3, None, None), score(slope.sum(), bend.sum())
    for k in range(x.shape[1] if depth else 0):
        for limit in np.unique(np.quantile(x[:, k], np.linspace(0, 1, 17)[:-1], weights=times, method="inverted_cdf")):
            low = x[:, k] <= limit
            if 5 <= times[low].sum() <= times.sum() - 5:
                s, b = slope[low].sum(), bend[low].sum()
                best = max(best, (score(s, b) + score(slope.sum() - s, bend.sum() - b) - whole, k, limit), key=lambda y: y[0])
    _, k, limit = best
    if k is None:
        return -slope.sum() / (bend.sum() + 1)
    low = x[:, k] <= limit
    return k, limit, *(grow(x[own], times[own], slope[own], bend[own], depth - 1) for own in (low, ~low))


def value(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    k, limit, low, high = tree
    return np.where(x[:, k] <= limit, value(low, x), value(high, x))


@dataclass
class Model:
    """Boosted trees, and the least score at which a proposal of each kind is taken."""

    trees: list = field(default_factory=list)
    limits: tuple[float, ...] = (np.inf,) * len(KINDS)
    rate: float = 0.3
    #: The part of the rewritten data of each kind, held out from the trees, that reaches the limits.
    recall: tuple[float, ...] = (np.nan,) * len(KINDS)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return sum((self.rate * value(t, x) for t in self.trees), np.zeros(len(x)))


def fitted(found: list[tuple[bool, list[float], int]], trees: int, depth: int, precision: float) -> Model:
    """A model from labelled examples: whether they are held out from the trees, the example, and how often it occurs."""
    if not found:
        return Model()
    held, times = np.array([h for h, _, _ in found]), np.array([n for _, _, n in found], float)
    every = np.array([r for _, r, _ in found], np.float32)
    y, new, x = every[:, 0], every[:, 1] == 1, every[:, 2:]
    model, score = Model(), np.zeros(int((~held).sum()))
    for _ in range(trees if len(score) else 0):
        chance = 1 / (1 + np.exp(-score))
        own = times[~held]
        model.trees.append(grow(x[~held], own, own * (chance - y[~held]), own * chance * (1 - chance), depth))
        score += model.rate * value(model.trees[-1], x[~held])
    limits, recall, score = [], [], model.scores(x[held])
    for kind in range(len(KINDS)):
        own = x[held][:, kind] == 1
        order = np.argsort(-score[own], kind="stable")
        n = times[held][own][order]
        s, right = score[own][order], np.cumsum(n * y[held][own][order])
        last = np.append(s[1:] != s[:-1], True)[: len(s)]  # equal scores stand or fall together
        sure = s >= np.log(precision / (1 - precision))
        good = np.flatnonzero(last & sure & (right >= precision * np.cumsum(n)) & (right >= 20))
        # halfway to the next lower score, as what lies between is nearer to none of the two
        below = s[good[-1] + 1] if len(good) and good[-1] + 1 < len(s) else -np.inf
        limits.append(float(max(np.log(precision / (1 - precision)), (s[good[-1]] + below) / 2)) if len(good) else np.inf)
        other = own & new[held]
        recall.append(float(np.average(score[other] >= limits[-1], weights=times[held][other])) if other.any() else np.nan)
    model.limits, model.recall = tuple(limits), tuple(recall)
    return model


def train(docs: DataFrame, trees: int = 60, depth: int = 3, precision: float = 0.9) -> Model:
    """Learn from all documents in which there is something to propose.

    Equal examples are counted where they are found, so what the trees are fitted to hardly grows with the documents.
    Two thirds of the documents, chosen by their ids, fit the trees. On the rest, the limit of each kind is the least score
    that itself stands for a chance of ``precision``, and from which on so many proposals are right. A kind with fewer
    than 20 right ones gets none.
    """
    bound_batches(docs.sparkSession)

    def label(texts: pa.Array) -> pa.Array:
        return pa.array([examples(x) for x in texts.to_pylist()], pa.list_(pa.list_(pa.float32())))

    held = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 0
    rows = docs.where(F.col("text").rlike(TRIGGER.pattern)).select(held.alias("held"), F.explode(F.arrow_udf(label, "array<array<float>>")("text")).alias("x"))
    counts = rows.groupBy("held", "x").count().collect()
    return fitted(sorted((r["held"], r["x"], r["count"]) for r in counts), trees, depth, precision)


def added_spans(text: str, base: list[Span], model: Model) -> list[Span]:
    """Proposals that the model takes, best first, each free of overlap with the base spans and the ones before."""
    open_ = [s for s in proposals(text) if s not in base and model.limits[s[0]] < np.inf]
    if not open_:
        return []
    score = model.scores(np.array([describe(text, s) for s in open_], np.float32))
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in base:
        taken[start:end] = True
    added = []
    for i in np.argsort(-score, kind="stable"):
        kind, start, end = open_[i]
        if score[i] >= model.limits[kind] and not taken[start:end].any():
            taken[start:end] = True
            added.append(open_[i])
    return added


def redact(text: str, spans: list[Span]) -> str:
    """The text with each stretch of spans that overlap replaced by the kind of the first, such as ``[EMAIL]``."""
    parts, end = [], 0
    for start, stop, kind in sorted((a, b, k) for k, a, b in spans):
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def finder(model: Model, redacted: bool):
    """A column function from texts to their spans, or to the redacted texts."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            spans, extra = [], []
            if text and TRIGGER.search(text):
                spans = base_spans(text)
                extra = added_spans(text, spans, model)
            if redacted:
                out.append(redact(text, spans + extra) if text else text)
            else:
                out.append([(KINDS[k], a, b, (k, a, b) not in extra) for k, a, b in sorted(spans + extra)])
        return pa.array(out, pa.string() if redacted else pa.list_(span))

    return F.arrow_udf(find, "string" if redacted else "array<struct<kind:string,start:int,end:int,base:boolean>>")


def find_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """All rows and columns of ``docs``, and a column ``spans`` with the personal data in the text.

    Each span has its ``kind``, ``start`` and ``end`` in code points (end exclusive), and ``base`` where a strict format
    found it. They are in the order of ``KINDS`` and then of start. A null or empty text has none.
    A column of ``docs`` that is named ``spans`` is replaced.
    """
    return docs.withColumn("spans", finder(model, False)("text"))


def redact_personal_data(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind. Null stays null."""
    return docs.withColumn("text", finder(model, True)("text"))
