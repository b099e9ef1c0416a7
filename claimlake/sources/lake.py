"""Batch-oriented storage of the lake layers.

Layout: ``<root>/<layer>/<table>/batch_id=<id>/run=<run_id>/part-*.parquet``.
Every write of a stage goes to a fresh ``run`` folder and never touches
existing files.  A stage finishes a batch by writing its audit record under
``<root>/_audit/<stage>/batch_id=<id>/run=<run_id>/``; readers trust only
(batch, run) pairs that have such a record.  So a run that stops half-way
leaves no partial or doubled batch visible, and a restart simply writes the
unfinished batches again under a new run id.

Batch ids are always strings (partition type inference is switched off), so
``001`` stays ``001``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT = "_audit"
#: Batches that a task writes side by side. Rows of further ones are sorted first.
OPEN_BATCHES = 16
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class BatchExistsError(FileExistsError):
    """A stage was asked to write a batch it has already finished."""


def layer_path(root: str, layer: str, table: str) -> str:
    return os.path.join(root, layer, table)


def audit_path(root: str, stage: str) -> str:
    return os.path.join(root, AUDIT, stage)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never a caller's path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    if not exists(spark, path):
        return None
    reader = spark.read.option("basePath", path)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_audit(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """All audit records of a stage (one or more rows per finished batch)."""
    return _read(spark, audit_path(root, stage), "json")


def _completed(spark: SparkSession, root: str, stage: str, table: str | None = None) -> DataFrame | None:
    """Audit records that complete a batch: not those of aborted batches, and
    only those of ``table`` where a stage finishes each table on its own."""
    audit = read_audit(spark, root, stage)
    if audit is not None and "published" in audit.columns:
        audit = audit.where("published")
    if audit is not None and table and "table_name" in audit.columns:
        audit = audit.where(F.col("table_name") == table)
    return audit


def latest_audit(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """Each batch's newest audit records, for documents that a rerun replaces."""
    audit = read_audit(spark, root, stage)
    if audit is None:
        return None
    newest = audit.groupBy("batch_id").agg(F.max("run").alias("run"))
    return audit.join(newest, ["batch_id", "run"], "left_semi")


def finished_batches(spark: SparkSession, root: str, stage: str, table: str | None = None) -> list[str]:
    """Batch ids the stage has finished.  Bounded by the number of batches."""
    audit = _completed(spark, root, stage, table)
    if audit is None:
        return []
    return sorted(r.batch_id for r in audit.select("batch_id").distinct().collect())


def committed_runs(spark: SparkSession, root: str, stage: str, table: str | None = None) -> DataFrame | None:
    """(batch_id, run) pairs whose audit record exists: the first per batch."""
    audit = _completed(spark, root, stage, table)
    return None if audit is None else audit.groupBy("batch_id").agg(F.min("run").alias("run"))


@contextmanager
def _open_files(spark: SparkSession) -> Iterator[None]:
    """Let tasks keep a file open for each batch. Otherwise they sort whole rows
    by batch before they write, and spill most of them to disk."""
    before = spark.conf.get(OPEN_FILES_CONF)
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_BATCHES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_CONF, before)


def lies_by_batch(df: DataFrame) -> bool:
    """Whether each task that reads ``df`` meets few batches, and so writes few files."""
    met = df.select(F.spark_partition_id().alias("task"), "batch_id").distinct().groupBy("task").count()
    return (met.agg(F.max("count")).first()[0] or 0) <= OPEN_BATCHES


def write_batches(df: DataFrame, root: str, layer: str, table: str, run_id: str, by_batch: bool = False) -> None:
    """Append the batches in ``df`` under a new run folder; nothing is replaced.

    Rows are first brought together by batch, so that a batch has few files.
    ``by_batch`` says that they lie so already, as when they come from a layer.
    """
    rows = df.withColumn("run", F.lit(run_id))
    with _open_files(df.sparkSession):
        ((rows if by_batch else rows.hint("rebalance", "batch_id"))
           .write.mode("append").partitionBy("batch_id", "run").parquet(layer_path(root, layer, table)))


def write_audit(df: DataFrame, root: str, stage: str, run_id: str) -> None:
    """Write the stage's per-batch audit records: the completion markers.

    The batch id and run are kept inside each record too, so a stream over
    the audit folder sees them without partition discovery.
    """
    (df.withColumns({"audit_batch_id": F.col("batch_id"), "run": F.lit(run_id), "audit_run": F.lit(run_id)})
       .coalesce(1)
       .write.mode("append").partitionBy("batch_id", "run").json(audit_path(root, stage)))


def read_committed(spark: SparkSession, root: str, layer: str, table: str, stage: str) -> DataFrame | None:
    """A layer table restricted to batches its stage has committed."""
    data = _read(spark, layer_path(root, layer, table))
    runs = committed_runs(spark, root, stage, table)
    if data is None or runs is None:
        return None
    return data.join(runs, ["batch_id", "run"], "left_semi").drop("run")


def read_batch(spark: SparkSession, root: str, layer: str, table: str, stage: str, batch_id: str) -> DataFrame:
    """One committed batch of a layer table; a missing batch is an error."""
    df = read_committed(spark, root, layer, table, stage)
    if df is None or batch_id not in finished_batches(spark, root, stage):
        raise FileNotFoundError(f"{layer}/{table}: batch {batch_id} is not published")
    return df.where(F.col("batch_id") == batch_id)


def list_batches(spark: SparkSession, root: str, stage: str) -> DataFrame:
    """Finished batch ids of a stage, newest first by string order."""
    audit = read_audit(spark, root, stage)
    if audit is None:
        return spark.createDataFrame([], "batch_id string")
    return audit.select("batch_id").distinct().orderBy(F.desc("batch_id"))


def refuse_finished(requested: list[str], finished: list[str], stage: str) -> None:
    clash = sorted(set(requested) & set(finished))
    if clash:
        raise BatchExistsError(f"{stage}: batches already written: {clash}")


def catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table published to the catalog (see ``plans.stages.publish_catalog``)."""
    return spark.table(f"{database}.{name}")
