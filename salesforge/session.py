"""Session helpers: the shared work folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and checkpoints below it, so every
    executor can read them and lineage can be cut.  When the setting is
    missing, a local session gets a fresh temporary folder; a cluster session
    must name one, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="salesforge-")
    spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_root(spark)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, below the shared root."""
    return f"{shared_root(spark)}/salesforge-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts lineage, survives lost executors, and lets Spark plan later joins
    with the table's true size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
