"""Stream sources over table folders and an append-only changelog sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream of its files.

    ``path`` is a folder of Parquet files, or a single file (then its folder
    is watched for that file name only). The schema is taken from the files
    present now, never inferred per batch.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than the JVM heap.

    Exact deduplication keeps every key seen; RocksDB lets that state exceed
    executor memory. Only changed when the session still has the default.
    """
    current = spark.conf.get(_PROVIDER_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def append_changes(batch: DataFrame, batch_id: int, sink: str, partition_by: Sequence[str] = ()) -> None:
    """Append one micro-batch of changed rows, tagged with its batch id."""
    writer = batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(sink)


def latest_changes(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key in a changelog written by :func:`append_changes`.

    Rows of a replayed batch are identical to the first attempt's, so
    picking any row of the newest batch is exact.
    """
    log = spark.read.parquet(sink)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
