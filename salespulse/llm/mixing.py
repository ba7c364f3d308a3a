"""Mixing sources of documents to target weights.

Each source has a weight. The mix shares a number of words among the sources by weight, but no source is read more
than ``max_epochs`` times: what a source can't give is shared among the others by weight, until no source is above its
limit. A source that gives 2.3 times its size has each document twice, and 0.3 of its words a third time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespulse.llm.common import stored, word_count

#: Seeded draws fall into so many equal intervals; the fraction of a source that is taken once more is a run of them.
DRAWS = 4096


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """``source, weight``: the weights in turn over the sources by name, a null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place).cast("double"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, n_docs, target`` from rows ``source, size`` and weights ``source, weight``.

    The targets add up to ``share`` of all words where the limits allow it. Filling each source up to
    ``min(limit, weight * level)`` with one common level is what repeated clamping and resharing comes to. With the
    sources ordered by limit per weight, the level is the greatest of those that each place in the order would give
    if exactly the sources before it were at their limits. A source without a weight gets nothing.
    """
    ahead = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ahead.rowsBetween(Window.unboundedPreceding, -1)
    onward = ahead.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    totals = totals.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    totals = totals.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight"))).withColumn(
        "_limit", F.col("source_size") * F.lit(float(max_epochs))
    )
    totals = totals.withColumn("_goal", F.sum("source_size").over(whole) * F.lit(float(share)))
    fed = (
        totals.where("weight IS NOT NULL")
        .withColumn("_level", (F.col("_goal") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("target", F.least("_limit", F.col("weight") * F.greatest(F.max("_level").over(whole), F.lit(0.0))))
    )
    unfed = totals.where("weight IS NULL").withColumn("target", F.lit(0.0))
    columns = ["source", "source_size", "n_docs", "target"]
    return fed.select(columns).unionByName(unfed.select(columns))


def plan_mix(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 17
) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, and a struct ``mix`` with how often the mix takes it.

    ``docs`` has ``doc_id, source, text``. ``mix`` is a struct: ``copies`` (0 and up), ``size`` (words of the text, 0
    for null), ``source_size`` and ``target`` (words). ``share`` is the size of the mix in parts of all words.

    Which documents are taken once more depends on a seeded hash of ``doc_id`` alone, so reruns agree and repeated
    ids are treated alike. Long documents (above their source's mean) are chosen first, and the short ones then make
    up what is missing, so that a source comes close to its target even where a few documents hold most of its words.
    A null source is a source of its own; an empty table gives an empty result.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(DRAWS)).cast("int")
    sizes = stored(docs.select("source", word_count("text").alias("size"), draw.alias("draw")), "mix-sizes")
    plan = stored(source_targets(sizes, weights, share, max_epochs), "mix-targets")
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_epochs)))).otherwise(0.0)
    plan = plan.select(
        F.col("source").alias("_source"), "source_size", "n_docs", "target", F.floor(ratio).alias("whole"), (ratio - F.floor(ratio)).alias("part")
    )
    is_long = F.col("size") * F.col("n_docs") > F.col("source_size")

    in_order = Window.partitionBy("_source", "long").orderBy("draw")
    drawn = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("_source", "source_size", "part", is_long.alias("long"), "draw")
        .agg(F.sum("size").alias("words"))
        .withColumn("middle", F.sum("words").over(in_order) - F.col("words") / 2)
    )

    def limit(rows: DataFrame, goal, name: str) -> DataFrame:
        """The draws up to the limit have the number of words closest to the goal."""
        inside = F.col("middle") <= goal
        return rows.groupBy("_source").agg(
            F.coalesce(F.max(F.when(inside & (goal > 0), F.col("draw"))), F.lit(-1)).alias(name),
            F.coalesce(F.sum(F.when(inside & (goal > 0), F.col("words"))), F.lit(0)).alias(f"{name}_words"),
        )

    of_source = Window.partitionBy("_source")
    long_words = F.sum(F.when(F.col("long"), F.col("words")).otherwise(0)).over(of_source)
    drawn = drawn.withColumn("long_goal", F.col("part") * long_words)
    long_limit = limit(drawn.where("long"), F.col("long_goal"), "long_limit").withColumnRenamed("_source", "_s")
    short = drawn.where("NOT long").join(long_limit, F.col("_source").eqNullSafe(F.col("_s")), "left").drop("_s")
    goal = F.col("part") * F.col("source_size") - F.coalesce("long_limit_words", F.lit(0))
    short_limit = limit(short, goal, "short_limit").withColumnRenamed("_source", "_t")
    plan = stored(
        plan.join(long_limit, F.col("_source").eqNullSafe(F.col("_s")), "left")
        .join(short_limit, F.col("_source").eqNullSafe(F.col("_t")), "left")
        .select("_source", "source_size", "n_docs", "target", "whole", F.coalesce("long_limit", F.lit(-1)).alias("long_limit"), F.coalesce("short_limit", F.lit(-1)).alias("short_limit")),
        "mix-plan",
    )
    once_more = F.col("draw") <= F.when(is_long, F.col("long_limit")).otherwise(F.col("short_limit"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("_of"), word_count("text").alias("size"), draw.alias("draw"))
    copies = (F.col("whole") + once_more.cast("int")).cast("int")
    return rows.join(plan, F.col("_of").eqNullSafe(F.col("_source"))).select(
        "doc", F.struct(copies.alias("copies"), "size", "source_size", "target").alias("mix")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **limits: float) -> DataFrame:
    """All rows and columns of ``docs``, and the column ``mix`` of ``plan_mix``, which replaces one of that name."""
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != "mix"]
    return plan_mix(docs, weights, **limits).select(*kept, "mix")


def sample_mix(docs: DataFrame, weights: DataFrame, **limits: float) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns as they were."""
    planned = plan_mix(docs, weights, **limits).where("mix.copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select("doc.*")
