"""Grouping spelling variants: words one edit apart, each led to the far more frequent form that it stands for.

Letters are hashed to a few symbols. All strings within one edit of a reduced word are then few enough to be written out
and joined with the reduced vocabulary; the words that meet are compared in full. Very long words have too many
neighbours: one edit leaves the first or the second half of a word as it is, so those are joined by their halves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from salespulse.llm.common import stored
from salespulse.udf import ship_by_value

ship_by_value(__name__)

LETTERS = "A-Za-z\\u00C0-\\u00FF"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Size of the reduced alphabet; a letter's symbol is its code modulo this. With more symbols there are more neighbours to
#: write out, and fewer words that meet in vain.
SYMBOLS = 8

#: Words up to this length are joined by their neighbours, from this length on by their halves.
LONG = 64

#: A string of symbols is known by the sum of each symbol times this odd number to the power of its place, modulo 2^64.
BASE = 0x9E3779B97F4A7C15


def runs_of_letters(text: str | Column) -> Column:
    """All runs of letters of a text."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]+"), F.lit(0))


def lower_ascii(run: str) -> str:
    """SQL text: the text with A to Z in lower case and other letters as they are."""
    return f"CASE WHEN octet_length({run}) = length({run}) THEN lower({run}) ELSE translate({run}, '{UPPER}', '{LOWER}') END"


def count_words(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: how often each word of the column ``word`` occurs; short and rare ones are left out."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _symbols(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all words side by side, each one's word and place, the powers of the places, and sums before them."""
    texts = words.to_pylist()
    sizes = np.array([len(t) for t in texts], np.int64)
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) % SYMBOLS + 1
    word = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    power = np.cumprod(np.append(np.uint64(1), np.full(max(sizes, default=0) + 1, BASE, np.uint64)))[place]
    sums = np.append(np.uint64(0), np.cumsum(symbols * power))
    return symbols, word, place, power, sums


@F.arrow_udf(LongType())
def reduced_key(words: pa.Array) -> pa.Array:
    """The number that stands for each word in the reduced alphabet."""
    _, word, _, _, sums = _symbols(words)
    ends = np.searchsorted(word, np.arange(len(words) + 1))
    return pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64))


#: Bits of the largest filter that is sent to all tasks: 16 MB.
FILTER_BITS = 1 << 27


def known_keys(keys: DataFrame) -> np.ndarray:
    """A bitmap of at most ``FILTER_BITS`` in which each ``key`` sets the bit that its first binary digits name.

    Other strings may share a bit: the more keys there are, the more of them the bitmap lets pass.
    """
    digits = min(FILTER_BITS.bit_length() - 1, max(15, (64 * keys.count()).bit_length()))
    place = F.shiftrightunsigned("key", 64 - digits) + 1  # the bitmap functions count from 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(((1 << digits) // 32768, 4096), np.uint8)
    for part, bits in maps.collect():
        found[part - 1] = np.frombuffer(bits, np.uint8)
    return found.ravel()


def neighbour_keys(known: Broadcast):
    """A column function from words to the numbers of all strings of symbols within one edit of each reduced word.

    The reduced word itself is included, and each string comes once. Those that ``known`` (see ``known_keys``) shows to
    be no reduced word are left out, as they would meet nothing.
    """

    def neighbours(words: pa.Array) -> pa.Array:
        owner, keys = _neighbours(words)
        place = keys >> np.uint64(65 - (8 * len(known.value)).bit_length())
        found = (known.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        owner, keys = owner[found], keys[found]
        order = np.argsort(owner, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(words))))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[order].view(np.int64)))

    return F.arrow_udf(neighbours, ArrayType(LongType()))


def _neighbours(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all strings of symbols within one edit of each reduced word, and the row of that word."""
    symbols, word, place, power, sums = _symbols(words)
    ends = np.searchsorted(word, np.arange(len(words) + 1))
    base, inverse = np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    whole = sums[ends[1:]] - sums[ends[:-1]]
    before = sums[:-1] - sums[ends[:-1]][word]
    after = whole[word] - before - symbols * power  # from the next symbol on
    previous = np.where(place > 0, np.append(np.uint64(0), symbols[:-1]), 0)
    owner, keys = [np.arange(len(words))], [whole]

    def add(where: np.ndarray, key: np.ndarray, of: np.ndarray = word) -> None:
        owner.append(of[where])
        keys.append(key[where])

    # In a run of equal symbols, one deletion and one insertion of that symbol stand for all.
    add(symbols != previous, before + after * inverse)
    last = np.where(ends[1:] > ends[:-1], symbols[np.maximum(ends[1:], 1) - 1], 0) if len(symbols) else np.zeros(len(words), np.uint64)
    end_power = np.ones(len(words), np.uint64)
    filled = ends[1:] > ends[:-1]
    end_power[filled] = power[ends[1:][filled] - 1] * base
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        add(symbols != symbol, before + symbol * power + after)
        add(previous != symbol, before + symbol * power + (after + symbols * power) * base)
        add(last != symbol, whole + symbol * end_power, np.arange(len(words)))
    return np.concatenate(owner), np.concatenate(keys)


def _half_keys() -> str:
    """SQL text: the keys of a word's halves, for partners that are one letter shorter, as long, or one longer."""
    half = "least(l, m) div 2"
    keys = f"array(xxhash64('first', l + m, left(word, {half})), xxhash64('last', l + m, right(word, {half})))"
    return f"flatten(transform(array(l - 1, l, l + 1), m -> {keys}))"


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: each two words that differ by one inserted, deleted or replaced letter, both ways."""
    words = words.withColumn("l", F.length("word"))
    short, long = words.where(f"l <= {LONG}"), words.where(f"l >= {LONG}").withColumn("key", F.explode(F.expr(_half_keys())))
    known = words.sparkSession.sparkContext.broadcast(known_keys(short.select(reduced_key("word").alias("key"))))
    asked = short.select("word", F.explode(neighbour_keys(known)("word")).alias("key")).unionByName(long.select("word", "key"))
    known = short.withColumn("key", reduced_key("word")).unionByName(long).selectExpr("word AS near", "n AS near_n", "key")
    # The vocabulary is the small side: one row per word, against all its neighbours.
    met = asked.join(known.hint("shuffle_hash"), "key").where("levenshtein(word, near, 1) = 1")
    # Long words may meet by both halves.
    is_long = f"length(word) >= {LONG} AND length(near) >= {LONG}"
    return met.where(f"NOT ({is_long})").drop("key").unionByName(met.where(is_long).drop("key").distinct())


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word leads if one follows ``form`` to the end, by doubling the steps each time."""
    steps = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "spelling-roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stored(steps.join(ahead, "root").select("word", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("_moved")), "spelling-roots")
        steps = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for a table of distinct words with their counts ``n``.

    ``n_near`` counts the words one edit away. The most frequent of them (of equals, the first in code-point order) is the
    word's form if it occurs at least ``times`` as often; ``root`` is where the forms lead. Null words are left out. An
    empty table gives an empty result.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.expr("min_by(struct(near, near_n), struct(-near_n, near)) AS _best")
    )
    led = F.col("_best.near_n") >= times * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("_best.near")).alias("form"),
        F.when(led, F.col("_best.near_n")).alias("form_n"),
    )
    forms = stored(forms, "spelling-forms")
    return forms.join(roots(forms), "word")
