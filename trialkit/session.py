"""Session helpers: a tuned local session for tools and tests, and the
shared folder used for checkpoints and intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC timestamps and adaptive execution
# (runtime coalescing of shuffle partitions and skew-join splitting).
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "trialkit") -> SparkSession:
    """A local session for command-line use and tests (UI off)."""
    builder = (SparkSession.builder.master(f"local[{cores}]")
               .appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in CORE_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application sub folder.
            root = os.path.dirname(root.rstrip("/"))
    return root or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make `DataFrame.checkpoint()` usable; fails when no shared folder is named."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = checkpoint_root(spark)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/trialkit/{name}-{uuid.uuid4().hex}"
