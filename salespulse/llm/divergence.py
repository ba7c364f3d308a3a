"""How far each source's use of words lies from that of the other sources, and of all texts, of its language.

Words are counted by Arrow functions inside each task: lower-casing, splitting and two hash groupings over coded words.
Spark adds up these partial counts and deals the words of a language into shards of a bounded size. Each shard is one
table of counts, words by sources, from which its share of every divergence is worked out.

Shares are whole billionths and divergences sums of whole numbers, so that the result is exact in any order of the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salespulse.llm.common import stored
from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: What stands between words: ASCII characters other than letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Counts that one shard holds: its words times the sources of its language.
SHARD_CELLS = 250_000

#: Counts that a task holds before it hands them on.
HELD_ROWS = 1_000_000

COUNTS = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def _counted(batch: pa.RecordBatch) -> pa.Table:
    docs = pa.table({c: pc.fill_null(batch.column(c), "") for c in ("lang", "source", "text")})
    groups = docs.select(["lang", "source"]).group_by(["lang", "source"]).aggregate([])
    codes = {pair: i for i, pair in enumerate(zip(*(groups[c].to_pylist() for c in ("lang", "source"))))}
    group = pa.array([codes[pair] for pair in zip(docs["lang"].to_pylist(), docs["source"].to_pylist())], pa.int64())
    words = pc.split_pattern_regex(pc.ascii_lower(docs["text"].combine_chunks()), BETWEEN)
    coded = words.flatten().dictionary_encode()
    one = pa.table({"doc": pc.list_parent_indices(words), "term": coded.indices}).group_by(["doc", "term"]).aggregate([([], "count_all")])
    one = one.append_column("group", group.take(one["doc"].combine_chunks()))
    total = one.group_by(["group", "term"]).aggregate([("count_all", "sum"), ("count_all", "count")])
    columns = [*(groups[c].take(total["group"]) for c in ("lang", "source")), coded.dictionary.take(total["term"].combine_chunks())]
    counts = pa.table([*columns, total["count_all_sum"], total["count_all_count"]], ["lang", "source", "term", "n", "docs"])
    return counts.filter(pc.not_equal(counts["term"], ""))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, docs``: how often a term occurs in a group's texts, and in how many of them.

    Counts of several batches are added up as long as they stay few.
    """
    held, rows = [], 0
    for batch in batches:
        held.append(_counted(batch))
        rows += len(held[-1])
        if rows > HELD_ROWS:
            merged = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
            merged = merged.rename_columns(["lang", "source", "term", "n", "docs"])
            held, rows = [merged], len(merged)
            if rows > HELD_ROWS / 2:
                yield from merged.to_batches()
                held, rows = [], 0
    for counts in held:
        yield from counts.to_batches()


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total) for count <= total, in three steps of 1000, so that no product grows too large."""
    share = np.zeros_like(count)
    for _ in range(3):
        count = count * 1000
        share = share * 1000 + count // total
        count = count % total
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def shard_divergences(top: int):
    """For one shard: its share of the divergence of each two sources, and each source's ``top`` words."""

    def of_shard(key: tuple, counts: pa.Table, totals: pa.Table) -> pa.Table:
        sources = totals["source"].to_pylist()
        own, everyone, terms = (totals[c].to_numpy() for c in ("n_source", "n_lang", "terms"))
        counts = counts.sort_by("term").combine_chunks()
        names, cells = counts["term"], counts["counts"].combine_chunks()
        column = pc.index_in(cells.flatten().field("source"), pa.array(sources, pa.string())).to_numpy(zero_copy_only=False)
        n = np.zeros((len(names), len(sources)), np.int64)
        n[pc.list_parent_indices(cells).to_numpy(), column] = cells.flatten().field("n").to_numpy()
        share = billionths(n + 2, own + 2 * terms) if len(names) else n
        usual = billionths(n.sum(axis=1) + 2, everyone[:1] + 2 * terms[:1]) if len(names) else n.sum(axis=1)

        found = []
        for i, source in enumerate(sources):
            apart = divergence(share[:, [i]], share).sum(axis=0) if len(names) else np.zeros(len(sources), np.int64)
            found += [(source, "pair", other, int(apart[j])) for j, other in enumerate(sources) if j != i]
            more = np.flatnonzero((n[:, i] > 0) & (share[:, i] > usual))
            value = divergence(share[more, i], usual[more])
            first = np.argsort(-value, kind="stable")[:top]  # the names are in order, so ties are too
            found += [(source, "term", names[t].as_py(), v) for t, v in zip(more[first].tolist(), value[first].tolist())]
        columns = list(zip(*found)) or [()] * 4
        lang = pa.array([key[0].as_py()] * len(found), pa.string())
        return pa.table([lang, *(pa.array(c, k) for c, k in zip(columns, [pa.string()] * 3 + [pa.int64()]))], ["lang", "source", "part", "item", "value"])

    return of_shard


def source_divergences(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` from documents with ``lang``, ``source`` and ``text``.

    Part ``pair`` tells how far the source is from each other source of its language, part ``term`` which ``top`` words it
    uses more than its language does. Words in fewer than ``min_docs`` texts of a language are left out. Null counts as
    the empty text, repeated rows as texts of their own. An empty table gives an empty result. Other columns aren't read.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # Dealt by word, so that both groupings need no further shuffle.
    counts = texts.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = stored(terms.where(F.col("docs") >= min_docs).select("lang", "term", "counts"), "kept-terms")

    # Small tables: one row per source of a language.
    own = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = texts.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(sizes, "lang", "left").na.fill(0)
    totals = totals.selectExpr(
        "*", "sum(n_source) OVER (PARTITION BY lang) AS n_lang", f"1 + terms * count(1) OVER (PARTITION BY lang) div {SHARD_CELLS} AS shards"
    )
    totals = stored(totals, "source-totals")
    dealt = terms.join(totals.select("lang", "shards").distinct(), "lang").withColumn("shard", F.expr("pmod(xxhash64(term), shards)")).drop("shards")
    totals = totals.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).drop("shards")

    found = dealt.groupBy("lang", "shard").cogroup(totals.groupBy("lang", "shard")).applyInArrow(shard_divergences(top), FOUND)
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.expr("row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)")
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
