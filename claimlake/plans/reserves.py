"""Estimate what is still to be paid for services already given.

Claims and corrections for a service keep arriving for months. How much the cost
of earlier periods grew with each later batch tells what to expect of recent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import sum_money


def unpaid_claims_estimate(silver: DataFrame, manifests: DataFrame) -> DataFrame:
    """Paid so far, expected in the end and still unpaid, for each published batch.

    A batch stands for its period: the services between the feed's earlier landings
    and its own. Claims that land later count for the period of their service date,
    and only a claim's latest version in its feed counts. Services after the feed's
    last landing, or without a date, have no period yet. Growth from one age, in
    batches, to the next is measured over all feeds together.

    Each version of a claim adds its amount when it lands and takes it back when the
    next version does, so sums of such changes give every period at every age.
    """
    feed = Window.partitionBy("source_system").orderBy("batch_id")
    landed = F.to_date("created_at_utc")
    batches = manifests.join(silver.select("batch_id").distinct(), "batch_id", "left_semi").select(
        "batch_id", "source_system", landed.alias("landed"), F.row_number().over(feed).alias("number"),
        (F.count("*").over(Window.partitionBy("source_system")) - F.row_number().over(feed)).cast("int").alias("age"),
        F.max(landed).over(feed.rowsBetween(Window.unboundedPreceding, -1)).alias("since"))

    versions = silver.where("batch_id is not null").select("batch_id", "claim_id", "service_date", "paid_amount").join(
        batches.select("batch_id", "source_system", "number"), "batch_id")
    replaced = F.lead("number").over(Window.partitionBy("source_system", "claim_id").orderBy("number"))
    by_day = versions.withColumn("replaced", replaced).groupBy("source_system", "service_date", "number", "replaced").agg(sum_money("paid_amount").alias("paid"))
    changes = by_day.select("source_system", "service_date", F.explode(F.array(
        F.struct(F.col("number").alias("at"), "paid"), F.struct(F.col("replaced").alias("at"), (-F.col("paid")).alias("paid")))).alias("c")).where("c.at is not null")
    periods = batches.withColumnRenamed("source_system", "feed")
    in_period = (F.col("source_system") == F.col("feed")) & (F.col("service_date") < F.col("landed")) & (
        F.col("since").isNull() | (F.col("service_date") >= F.col("since")))
    grown = changes.join(periods, in_period).groupBy("batch_id", "age", F.greatest(F.col("c.at") - F.col("number"), F.lit(0)).alias("after")).agg(
        F.sum("c.paid").cast("decimal(28,2)").alias("paid"))

    # A change counts from its own age on, and in the sums one batch later from the age before, up to the last age that has a next batch.
    none = F.lit(0).cast("decimal(28,2)")
    step = lambda age, earlier, later: F.struct(age.alias("age"), earlier.alias("earlier"), later.alias("later"))
    paid = F.col("paid")
    steps = grown.select(F.explode(F.array(
        step(F.col("after"), paid, none), step(F.greatest(F.col("after") - 1, F.lit(0)), none, paid), step(F.col("age"), -paid, -paid))).alias("s")).select("s.*")
    ages = steps.unionByName(batches.select("age", none.alias("earlier"), none.alias("later"))).groupBy("age").agg(
        F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    so_far = Window.partitionBy().orderBy("age")
    earlier, later = (F.sum(c).over(so_far).cast("double") for c in ("earlier", "later"))
    growth = ages.select("age", F.coalesce(F.try_divide(later, earlier), F.lit(1.0)).alias("growth")).select(
        "age", F.product("growth").over(Window.partitionBy().orderBy(F.desc("age"))).alias("still_to_grow"))

    to_date = grown.groupBy("batch_id").agg(F.sum("paid").cast("double").alias("paid"))
    now = F.coalesce("paid", F.lit(0.0))
    expected = now * F.col("still_to_grow")
    return batches.join(to_date, "batch_id", "left").join(growth, "age").select(
        "batch_id", "source_system", F.round(now, 2).alias("paid_to_date"), F.round(expected, 2).alias("expected_paid_amount"),
        F.round(expected - now, 2).alias("unpaid_amount"))
