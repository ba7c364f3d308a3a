"""Near-duplicate documents by SetSketch registers.

Each document is the set of its runs of five words. For each of a number of hash functions a sketch keeps the least
hash of the set, taken as an exponential variable, as its place on a scale of exponentially growing steps, cut off at
both ends. Sketches of two sets merge into that of their union by the greater registers, and two sets share a register
about as often as they share elements. So documents that are alike share a whole band of registers somewhere. For those
that do, the similarity is first estimated from all registers and both sizes by likelihood, and links are then confirmed
on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespulse.llm.common import byte_runs, stored
from salespulse.llm.components import components
from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: Words in a run.
RUN = 5
#: Bands of so many registers: of pairs at a similarity of 0.8, all but one in 1.6 million share a band.
BANDS, ROWS = 36, 5
#: Growth of the steps, rate of the exponential variables, and greatest register.
BASE, RATE, TOP = 1.001, 20.0, 65535

_random = np.random.default_rng(20240229)
_odd = lambda n: _random.integers(0, 2**63, n, np.uint64) * np.uint64(2) + np.uint64(1)
#: A random number for each byte, the same for A-Z and a-z.
BYTES = _odd(256)
BYTES[65:91] = BYTES[97:123]
FLIPS, FACTORS, PLACES, CHECKS = _odd(BANDS * ROWS), _odd(BANDS * ROWS), _odd(RUN), _odd(2)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Bytes of a text that are hashed at a time.
PIECE = 1 << 16


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, from 1 on."""
    return np.cumprod(np.append(np.uint64(1), np.full(n, base)))[:n]


def word_hashes(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, and the first word of each text and the end."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[places] = True
    before, after = np.append(False, inside[:-1]) & ~cut[:-1], np.append(inside[1:], False) & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    factors, backward = (powers(x, min(len(data), PIECE)) for x in (STEP, BACK))
    words, total = np.empty(len(starts), np.uint64), np.zeros(1, np.uint64)
    scale = np.empty(len(starts), np.uint64)
    for first in range(0, len(data), PIECE):
        piece = data[first : first + PIECE]
        ahead, back = (np.uint64(pow(int(x), first, 2**64)) for x in (STEP, BACK))
        sums = np.append(total, total + np.cumsum(BYTES[piece] * factors[: len(piece)]) * ahead)
        opened = slice(*np.searchsorted(starts, [first, first + len(piece)]))
        closed = slice(*np.searchsorted(ends, [first, first + len(piece)], "right"))
        words[opened] = -sums[starts[opened] - first]
        scale[opened] = backward[starts[opened] - first] * back
        words[closed] += sums[ends[closed] - first]
        total = sums[-1:]
    return mixed(words * scale), np.searchsorted(starts, places)


def run_sets(texts: pa.Array):
    """For each text in turn the distinct hashes of its runs of words, sorted. With fewer words, all are one run."""
    for _, data, places in byte_runs(texts):
        words, firsts = word_hashes(data, places)
        runs = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
        for k in range(RUN if len(runs) else 0):
            runs += words[k : k + len(runs)] * PLACES[k]
        runs = mixed(runs)
        for first, end in zip(firsts[:-1], firsts[1:]):
            if end - first >= RUN:
                yield np.unique(runs[first : end - RUN + 1])
            else:
                few = words[first:end]
                yield mixed(np.array([(few * PLACES[: len(few)]).sum() + np.uint64(len(few))], np.uint64))[: len(few)]


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers for each set; none may be empty."""
    every = np.concatenate(sets)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat((every ^ flip) * factor, firsts) for flip, factor in zip(FLIPS, FACTORS)], 1)
    waits = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-52)) / RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_keys(values: np.ndarray) -> np.ndarray:
    """A hash of each band of each row of registers."""
    keys = values.reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mixed((keys * PLACES[:ROWS]).sum(2) + np.arange(BANDS, dtype=np.uint64) * STEP).view(np.int64)


SKETCH = "struct<size:long,low:long,high:long,bands:array<long>,registers:binary>"


def sketch(texts: pa.Array) -> pa.Array:
    """Number of runs, a fingerprint of the set in two parts, a hash for each band, and the registers."""
    size = np.zeros(len(texts), np.int64)
    low, high = np.zeros((2, len(texts)), np.uint64)
    rows, waiting, parts = [], [], []

    def flush() -> None:
        if waiting:
            parts.append(registers(waiting))
            waiting.clear()

    held = 0
    for i, found in enumerate(run_sets(texts)):
        size[i], low[i], high[i] = len(found), (found * CHECKS[0]).sum(), mixed(found ^ CHECKS[1]).sum()
        if len(found):
            rows.append(i)
            waiting.append(found)
            held += len(found)
            if held > 1 << 18:
                flush()
                held = 0
    flush()
    values = np.concatenate(parts) if parts else np.zeros((0, BANDS * ROWS), np.uint16)
    keys = band_keys(values)
    ends = np.zeros(len(texts) + 1, np.int64)
    ends[np.add(rows, 1, dtype=int)] = 1
    ends = np.cumsum(ends)
    bands = pa.ListArray.from_arrays(pa.array(ends * BANDS, pa.int32()), pa.array(keys.ravel()))
    data = values.astype("<u2").tobytes()
    width = BANDS * ROWS * 2
    packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(data)])
    columns = [pa.array(size), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), bands, packed]
    return pa.StructArray.from_arrays(columns, ["size", "low", "high", "bands", "registers"])


def estimated_at_least(
    limit: float, one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Whether the most likely similarity of each pair of sets, given their registers and sizes, is at least ``limit``.

    With shares u and v of the sizes in their sum, the first register is the greater one with chance p(u - vJ) and the
    second with p(v - uJ), where p(x) = -log(1 - x (b - 1) / b) / log(b). The likelihood of the counts has one peak in
    J, so the peak is not below the limit where the likelihood still rises there. A limit above the ratio of the sizes,
    which no similarity exceeds, is never reached.
    """
    more, less = (one > other).sum(1), (one < other).sum(1)
    same = one.shape[1] - more - less
    u = sizes / (sizes + other_sizes)
    v = 1 - u
    part = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * part) / np.log(BASE)
    slope = lambda x: part / (1 - x * part) / np.log(BASE)
    a, b = np.maximum(u - v * limit, 1e-12), np.maximum(v - u * limit, 1e-12)
    rest = np.maximum(1 - chance(a) - chance(b), 1e-12)
    rise = same * (v * slope(a) + u * slope(b)) / rest - more * v * slope(a) / chance(a) - less * u * slope(b) / chance(b)
    return (rise >= 0) & (limit <= np.minimum(u / v, v / u))


def shared(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements each two of the sets share, by products of their 0-1 matrices over some columns at a time."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(found > 1) - 1
    keep = found[column] > 1
    owner, column = owner[keep], common[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float64)
    columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        matrix = np.zeros((len(sets), min(width, columns - first)), np.float32)
        matrix[owner[part], column[part] - first] = 1
        total += matrix @ matrix.T
    return total


def find_links(percent: int):
    """A column function from a group of documents ``doc, label, text`` to links between different labels.

    The sets are compared whole. Of the links that tie labels together, a spanning tree is given.
    """

    def link(groups: pa.Array) -> pa.Array:
        ends, edges = [0], []
        for group in groups:
            rows = group.values
            docs, labels = (rows.field(x).to_numpy() for x in ("doc", "label"))
            sets = list(run_sets(rows.field("text")))
            both, sizes = shared(sets), np.array(list(map(len, sets)), np.float64)
            alike = 100 * both >= percent * (sizes[:, None] + sizes - both)
            tied = {x: x for x in labels.tolist()}
            for i, j in zip(*np.nonzero(np.triu(alike & (labels[:, None] != labels), 1))):
                a, b = labels[i], labels[j]
                while tied[a] != a:
                    a = tied[a]
                while tied[b] != b:
                    b = tied[b]
                if a != b:
                    tied[a] = b
                    edges.append((docs[i], docs[j]))
            ends.append(len(edges))
        a, b = zip(*edges) if edges else ((), ())
        pairs = pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)

    return F.arrow_udf(link, "array<struct<a:long,b:long>>")


def find_plausible(percent: int):
    """A column function from a group of sketches to those documents that may be linked to one of another label.

    A pair is looked at in the first band that it shares only. It is plausible unless the similarity estimated from the
    registers is six standard deviations below the limit.
    """
    limit = percent / 100
    limit -= 6 * (limit * (1 - limit) / (BANDS * ROWS)) ** 0.5

    def select(groups: pa.Array, band: pa.Array) -> pa.Array:
        ends, chosen = [0], []
        for group, here in zip(groups, band.to_pylist()):
            rows = group.values
            docs, labels, sides, sizes = (rows.field(x).to_numpy() for x in ("doc", "label", "side", "size"))
            values = np.stack([np.frombuffer(x.as_buffer(), "<u2") for x in rows.field("registers")])
            earlier = band_keys(values)[:, :here]
            both_sides, near = len(np.unique(sides)) > 1, np.zeros(len(docs), bool)
            for i in range(len(docs) - 1):
                other = i + 1 + np.flatnonzero((labels[i + 1 :] != labels[i]) & ((sides[i + 1 :] != sides[i]) | (not both_sides)))
                small, large = np.minimum(sizes[i], sizes[other]), np.maximum(sizes[i], sizes[other])
                other = other[100 * small >= percent * large]
                other = other[~(earlier[other] == earlier[i]).any(1)]
                if len(other):
                    hit = estimated_at_least(limit, values[[i]], values[other], sizes[[i]], sizes[other])
                    near[other[hit]] = True
                    near[i] |= hit.any()
            chosen.append(np.unique(docs[near]))
            ends.append(ends[-1] + len(chosen[-1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*chosen, np.empty(0, np.int64)]).astype(np.int64)))

    return F.arrow_udf(select, "array<long>")


#: Documents, and bytes of their texts, that are compared at a time.
BLOCK, BLOCK_BYTES = 256, 1 << 26

#: Parts into which the documents of a centre are dealt where they learn its number of blocks.
PARTS = 64


def blocks_for(rows: str, size: str) -> Column:
    """Into how many blocks so many documents with so many bytes are dealt."""
    return F.greatest(F.ceil(F.col(rows) / BLOCK), F.ceil(F.col(size) / BLOCK_BYTES), F.lit(1)).cast("int")


#: Bits of the largest filter that is broadcast: 16 MB.
FILTER_BITS = 1 << 27


def likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among the distinct ``doc`` of ``ids``, and about one in 64 others.

    Spares a shuffle of all texts where few are needed. Each id sets one bit of a bitmap of at most ``FILTER_BITS``; with
    more ids than it can tell apart, more rows pass.
    """
    bits = min(FILTER_BITS, 1 << (64 * ids.count()).bit_length())
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    maps = ids.select(place("doc").alias("p")).groupBy(F.bitmap_bucket_number("p").alias("_bucket"))
    maps = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("_map"))
    rows = docs.withColumn("_p", place("doc_id")).withColumn("_bit", F.bitmap_bit_position("_p"))
    byte = F.conv(F.hex(F.expr("substring(_map, CAST(_bit DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    hit = byte.bitwiseAND(F.expr("shiftleft(1, CAST(_bit % 8 AS INT))")) != 0
    joined = rows.join(F.broadcast(maps), F.bitmap_bucket_number("_p") == F.col("_bucket")).where(hit)
    return joined.select(docs.columns)


def links_in(groups: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` within groups of rows ``group, doc, label``, confirmed on the texts of ``docs``."""
    rows = groups.join(docs.select(F.col("doc_id").alias("doc"), "text"), "doc")
    gathered = rows.groupBy("group").agg(F.collect_list(F.struct("doc", "label", "text")).alias("rows"))
    return gathered.select(F.explode(find_links(percent)("rows")).alias("link")).select("link.*")


#: Where a document of a bucket is compared. Those outside its largest component, in ``few`` blocks, meet all documents, in
#: ``every`` blocks; those of the largest component needn't meet each other. A bucket of one block is compared as it is.
PLACES_IN_BUCKET = """
    CASE WHEN every = 1 THEN array(struct(0L AS i, 0L AS j, 0 AS side))
    ELSE concat(
        transform(sequence(0, few - 1), i -> struct(CAST(i AS BIGINT) AS i, pmod(h, every) AS j, 0 AS side)),
        IF(label = main, array(), transform(sequence(0, every - 1), j -> struct(pmod(h, few) AS i, CAST(j AS BIGINT) AS j, 1 AS side)))
    ) END"""


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    Documents are linked if their sets of five-word runs (A-Z in lower case) have at least ``percent`` hundredths of
    their union in common. ``component_id`` is the least id that a document is linked with, over any number of links,
    and ``kept`` marks that document. A text of fewer words is one run; a null or empty one has none and is linked with
    nothing. ``doc_id`` must be a whole number; rows that repeat one stay or go together, and null ids are linked with
    nothing.

    Equal sets are first made one. In each bucket of a shared band, all are then compared with the document that shares
    most buckets with others: that joins even huge groups of near copies in one pass. Documents of a bucket that this
    leaves in different components are compared with each other, in blocks; those of its largest component only with the
    others.
    """
    measured = docs.select("doc_id", F.octet_length("text").alias("bytes"), F.arrow_udf(sketch, SKETCH)("text").alias("_s"))
    measured = measured.select("doc_id", "bytes", "_s.*")
    measured = stored(measured, "near-duplicates-sketches")
    same = ["size", "low", "high"]
    classes = stored(measured.where("size > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("doc")), "near-duplicates-classes")
    firsts = measured.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = firsts.select(F.col("doc_id").alias("doc"), "bytes", F.posexplode("bands").alias("band", "key"))
    shared_keys = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(buckets.join(shared_keys, "key"), "near-duplicates-buckets")

    # stars: each document with the centres of its buckets
    fame = buckets.groupBy("doc").agg(F.sum("n").alias("fame"))
    centre = F.max(F.struct("fame", -F.col("doc")))
    centres = buckets.join(fame, "doc").groupBy("key").agg((-centre["col2"]).alias("centre"))
    rays = stored(buckets.join(centres, "key").where("doc <> centre").select("centre", "doc", "bytes").distinct(), "near-duplicates-rays")
    blocks = rays.groupBy("centre").agg(F.count("*").alias("n"), F.sum("bytes").alias("size"))
    blocks = blocks.select("centre", blocks_for("n", "size").alias("blocks")).where("blocks > 1")
    blocks = blocks.withColumn("part", F.explode(F.expr(f"sequence(0L, {PARTS - 1}L)")))
    block = F.pmod(F.xxhash64("doc"), F.coalesce("blocks", F.lit(1))).alias("block")
    rays = rays.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(PARTS)))
    rays = rays.join(blocks, ["centre", "part"], "left").select("centre", block, "doc")
    rays = rays.unionByName(rays.select("centre", "block", F.col("centre").alias("doc")).distinct())
    rays = rays.select(F.struct("centre", "block").alias("group"), "doc", F.col("doc").alias("label"))
    texts = stored(likely_in(docs.select("doc_id", "text"), buckets.select("doc").distinct()), "near-duplicates-texts")
    links = stored(links_in(rays, texts, percent), "near-duplicates-links")
    found = stored(components(links), "near-duplicates-components")

    # the rest: buckets with several components
    label = F.coalesce("component", "doc")
    open_rows = buckets.join(found.withColumnRenamed("node", "doc"), "doc", "left").select("key", "band", "doc", "bytes", label.alias("label"))
    parts = open_rows.groupBy("key", "label").agg(F.count("*").alias("n"), F.sum("bytes").alias("size"))
    several = parts.groupBy("key").agg(
        F.max(F.struct("n", "size", "label")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"), F.count("*").alias("labels")
    )
    several = several.where("labels > 1").withColumns({"few": F.col("n") - F.col("main.n"), "few_size": F.col("size") - F.col("main.size")})
    several = several.select("key", F.col("main.label").alias("main"), blocks_for("n", "size").alias("every"), blocks_for("few", "few_size").alias("few"))
    open_rows = open_rows.join(several, "key").withColumn("h", F.xxhash64("doc"))
    open_rows = open_rows.withColumn("place", F.explode(F.expr(PLACES_IN_BUCKET)))
    group = F.struct("key", "place.i", "place.j").alias("group")
    open_rows = stored(open_rows.select(group, "band", "doc", "label", "place.side"), "near-duplicates-open")
    sketches = firsts.select(F.col("doc_id").alias("doc"), "size", "registers")
    gathered = open_rows.join(sketches, "doc").groupBy("group", "band")
    gathered = gathered.agg(F.collect_list(F.struct("doc", "label", "side", "size", "registers")).alias("rows"))
    plausible = gathered.select("group", F.explode(find_plausible(percent)("rows", "band")).alias("doc"))
    plausible = plausible.join(found.withColumnRenamed("node", "doc"), "doc", "left").select("group", "doc", label.alias("label"))
    late = stored(links_in(plausible, texts, percent), "near-duplicates-late-links")
    if not late.isEmpty():
        stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = stored(components(stars.unionByName(late)), "near-duplicates-components")

    classes = classes.join(found.withColumnRenamed("node", "doc"), "doc", "left").select(*same, label.alias("component_id"))
    rows = measured.select("doc_id", *same).join(classes, same, "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("size") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The document with the least id of each group, and all that are in no group, with their columns as they were."""
    copies = stored(near_duplicates(docs.select("doc_id", "text"), percent).where("NOT kept").select("doc_id"), "near-duplicates-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
