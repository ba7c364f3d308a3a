"""Quality rules on documents: counts of words, symbols and repeats, and bands of compression ratios.

Prose compresses by a factor that depends on its length. Text that compresses much better repeats itself, and text
that compresses much worse is noise or encoded data. The ratio is taken over the whole document and over chunks of
fixed size, so that a long document can't hide a long bad stretch. How well prose compresses also depends on its
language and alphabet, so narrow limits are learned from the documents themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespulse.llm.common import WORD
from salespulse.session import bound_batches
from salespulse.udf import ship_by_value

ship_by_value(__name__)

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Curve:
    """The greatest ratio of sound text as a polynomial in the binary logarithm of its bytes, between two lengths."""

    least: int
    most: int
    factors: tuple[float, ...]

    def above(self, size: int, ratio: float) -> bool:
        return self.least <= size <= self.most and ratio > np.polyval(self.factors, np.log2(size))


@dataclass(frozen=True)
class Bands:
    """Limits of the ratio of bytes to compressed bytes.

    ``limits``: from so many bytes on, the least and the greatest ratio of a sound text; shorter texts pass.
    ``bad_chunks``: the part of the chunks that may be outside their limits.
    ``bad_run``: from so many bytes on, a run of chunks outside their limits is too long, however long the text is.
    ``curves``: narrower upper limits by the value of the column ``by``, from ``learn_bands``.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.0, 3.0),
        (256, 1.1, 3.0),
        (1024, 1.3, 3.2),
        (4096, 1.4, 3.5),
        (65536, 1.4, 4.5),
    )
    chunk: int = 4096
    bad_chunks: float = 0.25
    bad_run: int = 16384
    level: int = 3
    by: str = "lang"
    curves: tuple[tuple[str | None, Curve], ...] = ()

    def sound(self, size: int, ratio: float, curve: Curve | None = None) -> bool:
        low, high = next(((a, b) for least, a, b in reversed(self.limits) if size >= least), (0.0, float("inf")))
        return low <= ratio <= high and not (curve and curve.above(size, ratio))


def repeated_words(words: list[str]) -> int:
    """Number of words in windows of three words that occur twice or more."""
    if len(words) < 4:
        return 0
    known: dict[str, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)
    _, which, found = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    twice = found[which] > 1
    marked = np.zeros(len(words), bool)
    for shift in range(3):
        marked[shift : shift + len(twice)] |= twice
    return int(marked.sum())


def repeated_lines(text: str, find_word) -> int:
    """Number of lines that have a word and equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if find_word(x)]
    return len(lines) - len(set(lines))


def text_stats(bands: Bands):
    """A column function from texts and their kinds to a struct with their counts, ratios and the verdict of the bands."""
    kind = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,ratio:double,bad_chunks:double,sound:boolean>"
    names = [x.partition(":")[0] for x in kind[7:-1].split(",")]

    @F.arrow_udf(kind)
    def measure(texts: pa.Array, kinds_of_text: pa.Array) -> pa.Array:
        word, curves = re.compile(WORD), dict(bands.curves)
        packer = zstandard.ZstdCompressor(level=bands.level)

        def ratio(data: bytes) -> float:
            return len(data) / len(packer.compress(data))

        rows = []
        for value, own in zip(texts, kinds_of_text.to_pylist()):
            curve = curves.get(own)
            text = value.as_py() or ""
            words, data = word.findall(text), text.encode()
            whole = ratio(data) if data else 1.0
            chunks = [data[i : i + bands.chunk] for i in range(0, len(data), bands.chunk)] if len(data) > bands.chunk else []
            wrong = [not bands.sound(len(c), ratio(c), curve) for c in chunks]
            bad, run = sum(wrong) / max(1, len(chunks)), max((len(list(g)) for x, g in groupby(wrong) if x), default=0)
            sound = bands.sound(len(data), whole, curve) and bad <= bands.bad_chunks and run * bands.chunk < bands.bad_run
            rows.append((len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text, word.search), repeated_words(words), whole, bad, sound))
        kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 8, kinds)], names)

    return measure.asNondeterministic()  # so that a filter on the result doesn't make Spark measure each text twice


def base_failed(stats: str, min_words: int = 50, max_repeated: float = 0.5) -> Column:
    """Too few words, or too many words in repeated windows."""
    words, again = F.col(f"{stats}.n_words"), F.col(f"{stats}.n_repeat_words")
    return (words < min_words) | (again > max_repeated * words)


def fit_curve(sizes: np.ndarray, ratios: np.ndarray, texts: np.ndarray, spreads: float = 6.0) -> Curve | None:
    """The ratio of most texts by their length, and so many standard deviations above it; None for under 100 texts.

    ``texts`` is how many texts each size and ratio stands for. Texts far from the curve are left out and it is fitted
    again, so that the unsound ones among them don't bend it.
    """
    if texts.sum() < 100:
        return None
    share = lambda values, part, own: np.quantile(values, part, weights=own, method="inverted_cdf")
    x, near = np.log2(sizes), np.ones(len(sizes), bool)
    for _ in range(10):
        factors = np.polyfit(x[near], ratios[near], 2, w=np.sqrt(texts[near]))
        off = ratios - np.polyval(factors, x)
        spread = max(0.01, 1.4826 * float(share(np.abs(off[near]), 0.5, texts[near])))
        near = np.abs(off) <= 3 * spread
    factors[-1] += spreads * spread
    least, most = share(sizes, [0.01, 0.99], texts)
    return Curve(int(least), int(most), tuple(map(float, factors)))


def learn_bands(docs: DataFrame, bands: Bands = Bands()) -> Bands:
    """``bands`` with a curve for each value of the column ``bands.by``, or one for all if ``docs`` has no such column.

    Learned from all different texts of each kind that the base rules keep; a text with many copies counts once. Texts
    are counted by length, in steps of about a hundredth, and by ratio, in steps of 1/1024, so what the curves are fitted
    to doesn't grow with their number. No labels are needed, but most documents of each kind must be sound. Kinds with
    fewer than 100 such texts keep the wide limits alone.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("text", kind_of_text(docs, bands).alias("kind"))
    rows = texts.select("kind", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"), text_stats(replace(bands, curves=()))("text", "kind").alias("_s"))
    sound = rows.where(~base_failed("_s") & F.col("_s.sound"))
    steps = F.round(F.log2("size") * 64).cast("int").alias("size"), F.round(F.col("_s.ratio") * 1024).cast("int").alias("ratio")
    counts = sound.select("kind", "hash", *steps).distinct().groupBy("kind", "size", "ratio").count()
    found = defaultdict(list)
    for r in counts.collect():
        found[r["kind"]].append((2 ** (r["size"] / 64), r["ratio"] / 1024, r["count"]))
    curves = {kind: fit_curve(*np.array(sorted(own), float).T) for kind, own in found.items()}
    return replace(bands, curves=tuple((k, c) for k, c in curves.items() if c))


def kind_of_text(docs: DataFrame, bands: Bands) -> Column:
    return (F.col(bands.by) if bands.by in docs.columns else F.lit(None)).cast("string")


def judge_quality(docs: DataFrame, bands: Bands = Bands(), min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """All rows and columns of ``docs``, and a column ``quality``: a struct of counts, ratios, ``base_failed`` and ``kept``.

    A document is kept if it has at least ``min_words`` words, at most ``max_repeated`` of them stand in windows of
    three words that occur again, and its compression ratios are in their bands. A null or empty text has no words and
    so isn't kept. Each text is judged whole and by itself: copies get the same verdict. A column of ``docs`` that is
    named ``quality`` is replaced; ``good_documents`` keeps it.
    """
    measured = docs.withColumn("quality", text_stats(bands)(F.col("text"), kind_of_text(docs, bands)))
    failed = base_failed("quality", min_words, max_repeated)
    return measured.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), (~failed & F.col("quality.sound")).alias("kept")))


def good_documents(docs: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """The documents that the rules keep, with their columns as they were."""
    names = docs.columns
    wrapped = docs.select(F.col("text"), kind_of_text(docs, bands).alias(bands.by), F.struct("*").alias("_doc"))
    return judge_quality(wrapped, bands).where("quality.kept").select(*(F.col("_doc")[n].alias(n) for n in names))
