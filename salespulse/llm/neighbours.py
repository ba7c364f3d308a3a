"""Nearest neighbours by multi-index hashing.

Learned rotations turn vectors into binary codes whose bits differ more the wider the angle. A code is cut into bytes,
and each byte has an index. Codes within a Hamming radius r of a query must be within r / (number of bytes) in at least
one byte, so looking up all close bytes in each index finds every code within the radius. Those are compared with the
query by their original vectors.

Vectors are held in blocks of bounded size and every block of queries meets every block of vectors, so equal vectors
can't gather in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespulse.udf import ship_by_value

ship_by_value(__name__)

#: Vectors and queries in a block.
VECTORS, QUERIES = 8192, 1024


def usable(vector: str) -> Column:
    """Neither null nor zero, without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def learn_rotations(sample: np.ndarray, count: int = 4, rounds: int = 20) -> np.ndarray:
    """Rotations, side by side, each turned step by step so that the sample lies close to the corners of a cube."""
    draw, found = np.random.default_rng(11), []
    for _ in range(count):
        turn = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        found.append(turn)
    return np.hstack(found)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ rotations > 0, axis=1)


def learn_radius(sample: np.ndarray, rotations: np.ndarray, k: int, reached: float = 0.98) -> int:
    """The radius that holds so large a part of the ``k`` nearest in the sample of some of its vectors.

    Among all vectors the nearest are at least as near as in the sample.
    """
    packed, distances = codes(sample, rotations), []
    for i in range(min(400, len(sample))):
        near = np.argsort(-(sample @ sample[i]), kind="stable")
        near = near[near != i][:k]
        distances.append(np.bitwise_count(packed[near] ^ packed[i]).sum(1))
    return int(np.quantile(np.concatenate(distances), reached)) if len(sample) > 1 else packed.shape[1] * 8


def probe(index: np.ndarray, radius: int):
    """A function from a code to the rows of ``index`` within the radius, by a list of rows for each value of each byte."""
    width = index.shape[1]
    values = np.arange(256, dtype=np.uint8)
    close = np.bitwise_count(values[:, None] ^ values) <= radius // width
    tables = np.empty((width, 256, -(-len(index) // 8)), np.uint8)
    for j in range(width):
        rows = np.packbits(index[:, j] == values[:, None], axis=1)
        for value in values:
            tables[j, value] = np.bitwise_or.reduce(rows[close[value]], axis=0)

    def within(code: np.ndarray) -> np.ndarray:
        hits = np.bitwise_or.reduce(tables[np.arange(width), code], axis=0)
        rows = np.flatnonzero(np.unpackbits(hits, count=len(index)))
        return rows[np.bitwise_count(index[rows] ^ code).sum(1) <= radius]

    return within


def searcher(rotations: np.ndarray, radius: int, k: int):
    """A column function from a block of vectors and one of queries to the best ``k`` of the block for each query."""

    def unpack(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        ids = rows.field("id").to_numpy()
        return ids, rows.field("vector").flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)

    def search(blocks: pa.Array, asked: pa.Array) -> pa.Array:
        ends, found = [0], []
        for block, queries in zip(blocks, asked):
            ids, vectors = unpack(block.values)
            within = probe(codes(vectors, rotations), radius)
            query_ids, wanted = unpack(queries.values)
            for own, vector, code in zip(query_ids, wanted, codes(wanted, rotations)):
                rows = within(code)
                rows = rows[ids[rows] != own]
                if len(rows) < k:  # too few near: the whole block
                    rows = np.flatnonzero(ids != own)
                scores = (vectors[rows] * vector).sum(1)
                best = np.lexsort((ids[rows], -scores))[:k]
                found.append((np.full(len(best), own), ids[rows][best], scores[best]))
            ends.append(sum(len(x[0]) for x in found))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, t) for t in (np.int64, np.int64, float)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(x) for x in columns], ["query_id", "vec_id", "score"]))

    return F.arrow_udf(search, "array<struct<query_id:long,vec_id:long,score:double>>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample: int = 8000) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` vectors with the largest inner product.

    Both tables have ``vec_id, embedding``. A query's own id is no candidate. Ties go to the smaller id. Vectors that
    aren't usable, or are of another length than most, take no part. The rotations and the radius are learned from about
    ``sample`` vectors, chosen by a hash of their ids; all vectors are searched. A query with fewer than ``k`` codes in
    the radius of a block is compared with the whole block.
    """
    clean = lambda rows: rows.where(usable("embedding")).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))
    sizes = {r[0]: r[1] for r in clean(vectors).groupBy(F.size("vector")).count().collect()}
    spark = vectors.sparkSession
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = max(sizes, key=lambda x: (sizes[x], x))
    total = sizes[width]
    rows, asked = (clean(x).where(F.size("vector") == width) for x in (vectors, queries))
    drawn = rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30)))
    learned = np.array([r["vector"] for r in drawn.orderBy("id").collect()] or [[1.0] * width], np.float64)
    rotations = learn_rotations(learned)

    def blocks(table: DataFrame, count: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(count)).alias(f"{name}_block")
        return table.groupBy(part).agg(F.collect_list(F.struct("id", "vector")).alias(name))

    many = total // VECTORS + 1
    asked = blocks(asked, asked.count() // QUERIES + 1, "asked").withColumn("rows_block", F.explode(F.sequence(F.lit(0), F.lit(many - 1))))
    pairs = blocks(rows, many, "rows").withColumn("rows_block", F.col("rows_block").cast("int")).join(asked, "rows_block")
    pairs = pairs.repartition(max(1, spark.sparkContext.defaultParallelism), "rows_block", "asked_block")
    found = searcher(rotations, learn_radius(learned, rotations, k), k)("rows", "asked")
    found = pairs.select(F.explode(found).alias("hit")).select("hit.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
