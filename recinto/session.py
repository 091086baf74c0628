"""Session helpers: building a session for the command line and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "recinto", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs put checkpoints, stored tables and streaming state there, because
    every executor can reach it. When the setting is absent on a local
    session a fresh folder is made and set; on a cluster it must be given.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="recinto-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def work_dir(spark: SparkSession, label: str) -> str:
    """A new folder below the shared root for one run of one job.

    The checkpoint root may be a file URI; the returned path keeps its
    scheme so Spark readers and writers can use it directly.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/recinto-work/{label}-{uuid.uuid4().hex[:12]}"
    local = _strip_scheme(path)
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str:
    """A file URI or plain path as a POSIX path, for Python file I/O on executors; other stores raise."""
    p = _strip_scheme(path)
    if "://" in p:
        raise ValueError(f"Python can't write to {path}; give a folder that every executor has mounted")
    while p.startswith("//"):
        p = p[1:]
    return p


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives the loss of
    executors, and computes ``df`` only once (a checkpoint without a cached
    copy computes it a second time to write it).
    """
    spark = df.sparkSession
    path = work_dir(spark, label) + "/data"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
