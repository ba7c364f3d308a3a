"""Text jobs over a folder of Parquet tables: each takes ``(spark, base)`` and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespulse.llm import (
    bpe,
    divergence,
    language,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    spelling,
)
from salespulse.llm.common import numbered
from salespulse.session import bound_batches
from salespulse.sources.tables import read_table


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, compression ratios and verdict of each document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    judged = quality.judge_quality(docs, quality.learn_bands(docs))
    return judged.select("doc_id", "quality.*").drop("sound")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents").select("doc_id", "text"))


def document_shards(spark: SparkSession, base: str, shards: int = 40) -> DataFrame:
    """The shard of each document among 40, its place there, and its shard if there were one more."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = sharding.assign_shards(read_table(spark, base, "documents").select("doc_id", "text"), sharding.shard_tree(shards))
    docs = sharding.assign_shards(docs, sharding.shard_tree(shards + 1), out="grown_shard").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"), "shard", "grown_shard"
    )
    return numbered(docs, ["shard"], ["doc_id", "text_crc32"], "slot")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of copies alike by 0.85 that each document is in, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents").select("doc_id", "text"), percent=85)


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts, a digest and the places of the personal data in each document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.train(docs))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    strict = F.filter("spans", lambda s: s["base"])
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.base AND s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(F.array_join(F.transform(strict, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def spelling_forms(spark: SparkSession, base: str) -> DataFrame:
    """The words of all documents, and the more frequent spelling that each one stands for.

    One run of letters in 97, picked by its document and its text, loses a letter first: typing errors at a known rate.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    runs = docs.select("doc_id", F.explode(spelling.runs_of_letters("text")).alias("run"))
    runs = runs.select("doc_id", F.expr(spelling.lower_ascii("run")).alias("run"))
    runs = runs.withColumn("h", F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary")))
    typed = "CASE WHEN h % 97 = 0 THEN concat(left(run, CAST(h % length(run) AS INT)), substr(run, CAST(h % length(run) AS INT) + 2)) ELSE run END"
    return spelling.spelling_variants(spelling.count_words(runs.select(F.expr(typed).alias("word"))))


def word_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text that they decode to."""
    bound_batches(spark)
    ids = read_table(spark, base, "documents").select("doc_id", bpe.encoder()("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decoder()("ids"), 256).alias("decoded_sha256"),
    )


def source_divergences(spark: SparkSession, base: str) -> DataFrame:
    """How far the use of words in each source lies from that of the others and of its language."""
    return divergence.source_divergences(read_table(spark, base, "documents"))
