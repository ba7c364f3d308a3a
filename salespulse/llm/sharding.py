"""Assigning documents to shards by a hierarchical weighted hash tree.

Shards stand in racks, and racks in regions. A document draws a region, then one of its racks, then one of its
shards. In each draw every child has a random number of its own from a hash of the document's id and the child's name,
stretched by the child's weight, and the least wins. So the shares follow the weights, and when a weight changes,
documents move only between the subtrees whose weights change and the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    shard: int
    rack: str
    region: str
    weight: float = 1.0


def shard_tree(shards: int, regions: int = 2, racks: int = 4, per_rack: int = 5) -> list[Shard]:
    """The standard tree over ``shards`` equal shards.

    The first ``regions * racks * per_rack`` fill racks in turn. Each later shard is a region of its own: no other
    weight changes when it comes, so it takes documents from all others and none moves between those.
    """
    base = regions * racks * per_rack
    placed = [Shard(s, f"rack {s // per_rack}", f"region {s // (per_rack * racks)}") for s in range(min(shards, base))]
    return placed + [Shard(s, f"added rack {s}", f"added region {s}") for s in range(base, shards)]


def _draw(key: Column, parent: Column, level: dict[str, dict[str, float]]) -> Column:
    """The child of ``parent`` whose hash, stretched by its weight, is the least. Weight 0 gets nothing."""
    children = F.create_map(
        *(
            x
            for name, inside in level.items()
            for x in (F.lit(name), F.array(*(F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in inside.items() if w > 0)))
            if any(w > 0 for w in inside.values())
        )
    )

    def score(child: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) / float(2**53)
        return F.struct((-F.log(even) / child["weight"]).alias("score"), child["name"].alias("name"))

    return F.array_min(F.transform(F.element_at(children, parent), score))["name"]


def assign_shards(docs: DataFrame, tree: list[Shard], key: str = "doc_id", out: str = "shard") -> DataFrame:
    """All rows and columns of ``docs``, and the shard of each in a column ``out`` of type int.

    Only ``key`` and the tree decide, so rows of equal key are in one shard; rows with a null key are in one shard too.
    A column that is named as ``out`` is replaced, and columns named ``_region`` and ``_rack`` are left out.
    """
    regions: dict[str, dict[str, float]] = {}
    racks: dict[str, dict[str, float]] = {}
    for s in tree:
        regions.setdefault(s.region, {}).setdefault(s.rack, 0.0)
        regions[s.region][s.rack] += s.weight
        racks.setdefault(s.rack, {})[str(s.shard)] = s.weight
    if not any(s.weight > 0 for s in tree):
        raise ValueError("no shard has a weight above 0")
    k = F.coalesce(F.col(key).cast("string"), F.lit(""))
    top = {"": {name: sum(inside.values()) for name, inside in regions.items()}}
    return (
        docs.withColumn("_region", _draw(k, F.lit(""), top))
        .withColumn("_rack", _draw(k, F.col("_region"), regions))
        .withColumn(out, _draw(k, F.col("_rack"), racks).cast("int"))
        .drop("_region", "_rack")
    )


def write_shards(sharded: DataFrame, path: str, shard: str = "shard") -> None:
    """Write a folder per shard, each by several tasks."""
    sharded.repartition(F.col(shard), F.pmod(F.xxhash64("doc_id"), F.lit(8))).write.partitionBy(shard).parquet(path)
