"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "yardline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the analyses are written for.

    Adaptive execution re-plans joins from measured sizes (a join side is
    broadcast only after the runtime statistics show it is small) and splits
    skewed shuffle partitions, which matters for the placeholder player id
    that carries a large share of stat lines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Python workers run one task per core; keep numpy from adding threads
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Written tables and reliable checkpoints go there so that they survive
    the loss of an executor.  The setting is read, never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured checkpoint folder with the SparkContext if needed."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))


def pin(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    For tables read several times by one job (a cohort feeding posteriors
    and checks, a design table feeding the passes of an iterative fit): the
    reliable checkpoint keeps the scans and joins behind it from being
    repeated and cuts the lineage, so a lost executor re-reads the stored
    table instead of recomputing it.  Shuffle files written on the way are
    removed at once: nothing reads them again, and a job of many steps would
    fill the executors' disks with them.

    With ``rows_per_task`` a task reads about that many rows of the stored table, where
    they are spread over more partitions: many steps over a short table otherwise
    consist of empty tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:  # a plan keeps the setting it was made under, so ``df`` itself is left as it is
        stored = df.select("*").checkpoint(eager=True)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return stored.coalesce(stored.count() // rows_per_task + 1) if rows_per_task else stored


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{checkpoint_root(spark)}/yardline/{name}-{uuid.uuid4().hex}"
