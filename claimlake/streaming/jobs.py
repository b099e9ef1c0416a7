"""Continuous Silver cleaning and monthly cost totals with Structured Streaming.

The stream's source is the landing log: one audit record per landed batch,
written after all of the batch's rows (``claimlake.sources.lake``).  A file
stream over the claims rows themselves would see a batch's files spread
over several micro-batches with nothing saying when the batch is complete;
the landing record is that signal.  Each micro-batch then runs the Bronze
and Silver stages for exactly the batches it names.

Progress is saved twice over: Structured Streaming's checkpoint records
which landing records were consumed, and the stages' own audit markers make
every write idempotent, so a micro-batch replayed after a crash skips the
batches it had already finished.  Nothing is published twice or partly.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlake.plans import current_store, stages
from claimlake.sources import lake

MARKER_SCHEMA = "audit_batch_id string, audit_run string"
SILVER_MARKER_SCHEMA = "audit_batch_id string, audit_run string, published boolean"


def _marker_stream(spark: SparkSession, root: str, stage: str, schema: str) -> DataFrame:
    path = lake.audit_path(root, stage)
    lake.make_dirs(spark, path)
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").json(path)


def start_silver_stream(spark: SparkSession, root: str, checkpoint: str, now: dt.datetime,
                        patients: DataFrame, providers: DataFrame,
                        available_now: bool = True) -> StreamingQuery:
    """Clean each newly landed claims batch into Silver, once.

    References are checked against ``patients`` and ``providers``: the full
    directory tables, not only the deliveries landed so far.
    """

    def process(markers: DataFrame, epoch_id: int) -> None:
        batches = sorted({r.audit_batch_id for r in markers.select("audit_batch_id").distinct().collect()})
        if not batches:
            return
        run_id = stages.new_run_id()
        stages.to_bronze(spark, root, now, run_id, only=batches)
        stages.to_silver(spark, root, now, run_id, only=batches, dimensions=(patients, providers))

    w = _marker_stream(spark, root, "raw", MARKER_SCHEMA).writeStream.foreachBatch(process) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# Monthly totals kept current ------------------------------------------------

MONTH_KEYS = ["service_year", "service_month"]
STATE = "current_monthly_cost"


def _contrib(rows: DataFrame, sign: int) -> DataFrame:
    """Additive monthly measures of ``rows``, multiplied by ``sign``."""
    return rows.groupBy(*MONTH_KEYS).agg(
        (F.count(F.lit(1)) * sign).alias("claim_count"),
        (F.coalesce(F.sum("billed_amount"), F.lit(0)) * sign).cast("decimal(38,2)").alias("total_billed_amount"),
        (F.coalesce(F.sum("paid_amount"), F.lit(0)) * sign).cast("decimal(38,2)").alias("total_paid_amount"),
        (F.count_if(F.col("claim_type") == "inpatient") * sign).alias("inpatient_claim_count"),
    )


def read_state(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    """The newest monthly totals and the version of the current claims they add up."""
    log = lake.read_audit(spark, root, STATE)
    if log is None:
        return None, 0
    newest = log.agg(F.max(F.struct("version", "run")).alias("n")).select("n.*").first()
    return spark.read.parquet(os.path.join(root, "current", "monthly", f"run={newest.run}")), newest.version


def apply_batches(spark: SparkSession, root: str, batches: list[str]) -> None:
    """Fold newly published Silver batches into the current claims and the monthly totals."""
    silver = stages.silver_claims(spark, root).select("claim_id", "batch_id", *MONTH_KEYS, "billed_amount", "paid_amount", "claim_type")
    current_store.merge_batches(spark, root, silver, batches, stages.new_run_id())
    restate_months(spark, root)


def restate_months(spark: SparkSession, root: str) -> None:
    """Bring the monthly totals up to the newest version of the current claims.

    The totals change by what the buckets written since then hold now less what
    they held before. A late or re-sent claim therefore moves from
    its old month to its new one, and other claims are not read. A run that
    stopped after its merge catches up here.
    """
    state, since = read_state(spark, root)
    before, now = current_store.changed_buckets(spark, root, since)
    parts = [*([] if now is None else [_contrib(now, 1)]), *([] if before is None else [_contrib(before, -1)])]
    if not parts:
        return
    delta = reduce(DataFrame.unionByName, parts if state is None else [*parts, state])
    merged = delta.groupBy(*MONTH_KEYS).agg(
        F.sum("claim_count").cast("bigint").alias("claim_count"),
        F.sum("total_billed_amount").cast("decimal(38,2)").alias("total_billed_amount"),
        F.sum("total_paid_amount").cast("decimal(38,2)").alias("total_paid_amount"),
        F.sum("inpatient_claim_count").cast("bigint").alias("inpatient_claim_count"),
    ).where(F.col("claim_count") != 0)
    run_id = stages.new_run_id()
    merged.write.mode("errorifexists").parquet(os.path.join(root, "current", "monthly", f"run={run_id}"))
    version = current_store.read_log(spark, root).agg(F.max("version").alias("version"))
    lake.write_audit(version.withColumn("batch_id", F.lit("all")), root, STATE, run_id)


def start_monthly_stream(spark: SparkSession, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep monthly totals current as Silver batches are published."""

    def process(markers: DataFrame, epoch_id: int) -> None:
        pub = markers.where("published").select("audit_batch_id").distinct().collect()
        batches = sorted({r.audit_batch_id for r in pub})
        if batches:
            apply_batches(spark, root, batches)

    w = _marker_stream(spark, root, "silver", SILVER_MARKER_SCHEMA).writeStream.foreachBatch(process) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    state, _ = read_state(spark, root)
    if state is None:
        return spark.createDataFrame([], "service_year int, service_month int, claim_count bigint, "
                                     "total_billed_amount double, total_paid_amount double, inpatient_claim_count bigint")
    return state.select(*MONTH_KEYS, "claim_count",
                        F.col("total_billed_amount").cast("double"), F.col("total_paid_amount").cast("double"),
                        "inpatient_claim_count")
