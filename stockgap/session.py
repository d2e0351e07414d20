"""Spark session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution (partition
# coalescing and skew-join splitting), and no web UI for batch runs.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "stockgap",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with ``JOB_CONF`` applied; ``master`` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    ``fallback`` is used only when the session names none (local runs and
    tests); it is then registered with the context so ``checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; local sessions naming none get a temporary one."""
    import tempfile

    sc = spark.sparkContext
    fallback = None
    if sc.master.startswith("local") and not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        fallback = tempfile.mkdtemp(prefix="stockgap-checkpoints-")
    return checkpoint_dir(spark, fallback)


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    import uuid

    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
