"""Session and working-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "salespulse", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``; jobs that must cut lineage or keep
    streaming state refuse to run without it rather than fall back to a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/salespulse/{name}/{uuid.uuid4().hex}"


def bound_batches(spark: SparkSession, most: int = 4 << 20) -> None:
    """Send rows to Python functions in batches of about ``most`` bytes.

    Spark's own bound is 64 MB, and executor and Python worker hold each batch several times over. Results don't depend
    on it. Left alone where the session sets a bound.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(most))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a small intermediate result feeds several branches of a plan
    that would otherwise each recompute it from the inputs. The files live
    in ``spark.checkpoint.dir``, so they survive the loss of an executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
