"""Spark session settings and the shared lake location."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "claimlake.lake.root"


def build_session(master: str = "local[*]", app: str = "claimlake", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the pipeline relies on.

    UTC session time zone (timestamps are UTC), adaptive execution with skew
    join splitting and partition coalescing, and no web UI.
    """
    b = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlake-ckpt-"))
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root of the Raw/Bronze/Silver/Gold layers.

    ``claimlake.lake.root`` when set, else a folder beside the checkpoints.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root
    return checkpoint_dir(spark).rstrip("/") + "/claimlake-lake"


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the lake root."""
    return os.path.join(lake_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and
    read it back.

    Cuts the lineage like ``checkpoint()``, survives executor loss, and,
    being columnar, lets every later branch read only the columns it needs.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "claimlake-tables", f"{name}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
