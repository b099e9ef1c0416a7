"""Studies over the current claims: readmissions, cost per member, provider
cost by case mix and services billed twice.

``current`` is always one row per claim, as ``history.merge_current`` returns it.
Claims are summed by patient, provider or day before they are joined, so that
a very large patient or provider meets the join as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import sum_money
from claimlake.operators.dimensions import current_patients, current_providers


def inpatient_readmissions(current: DataFrame, within_days: int = 30) -> DataFrame:
    """Hospital stays and whether the patient was admitted again soon after.

    Inpatient claims with both dates in order count. Claims whose periods overlap
    or share a day, directly or through others, are one stay, whatever the
    provider: a transfer on the day of discharge continues it.
    """
    valid = current.where("claim_type = 'inpatient' and admission_date <= discharge_date")
    periods = valid.groupBy("patient_id", "admission_date", "discharge_date").agg(F.count("*").alias("n"), sum_money("paid_amount").alias("paid"))
    order = Window.partitionBy("patient_id").orderBy("admission_date", "discharge_date")
    # A stay begins where every earlier period of the patient has ended before.
    ended = F.max("discharge_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = periods.withColumn("_begins", F.coalesce(F.col("admission_date") > ended, F.lit(True)).cast("int"))
    stays = begins.withColumn("_stay", F.sum("_begins").over(order)).groupBy("patient_id", "_stay").agg(
        F.min("admission_date").alias("admission_date"), F.max("discharge_date").alias("discharge_date"),
        F.sum("n").alias("claim_count"), F.sum("paid").cast("double").alias("total_paid_amount"))
    following = F.lead("admission_date").over(Window.partitionBy("patient_id").orderBy("admission_date"))
    days = F.datediff(following, "discharge_date").cast("bigint")
    return stays.withColumn("days_to_next_admission", days).select(
        "patient_id", "admission_date", "discharge_date", "claim_count", "total_paid_amount", "days_to_next_admission",
        F.coalesce(F.col("days_to_next_admission") <= within_days, F.lit(False)).alias(f"readmitted_within_{within_days}_days"))


def member_month_cost(current: DataFrame, patients: DataFrame) -> DataFrame:
    """Paid per covered member for every month between the first and last service.

    A patient is a member from the month in which coverage starts; no end is
    delivered. Payments for services before that date are shown apart. Members
    are counted by the month they join and added up over the calendar.
    """
    members = current_patients(patients).select("patient_id", "enrollment_start_date")
    days = current.where("service_date is not null").groupBy("patient_id", "service_date").agg(sum_money("paid_amount").alias("paid"))
    covered = F.coalesce(F.col("service_date") >= F.col("enrollment_start_date"), F.lit(False))
    paid = days.join(members, "patient_id", "left").groupBy(F.trunc("service_date", "month").alias("month")).agg(
        F.sum(F.when(covered, F.col("paid"))).alias("_covered"), F.sum(F.when(~covered, F.col("paid"))).alias("_uncovered"))
    span = days.agg(F.min("service_date").alias("first"), F.max("service_date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.expr("sequence(trunc(first, 'month'), trunc(last, 'month'), interval 1 month)")).alias("month"))
    joined = members.where("enrollment_start_date is not null").groupBy(F.trunc("enrollment_start_date", "month").alias("month")).agg(F.count("*").alias("n"))
    steps = joined.withColumn("_shown", F.lit(False)).unionByName(calendar.select("month", F.lit(0).alias("n"), F.lit(True).alias("_shown")))
    # One row per month: members who joined in the month itself count too.
    so_far = Window.partitionBy().orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.withColumn("member_count", F.sum("n").over(so_far)).where("_shown")
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    return counts.join(paid, "month", "left").select(
        F.year("month").alias("service_year"), F.month("month").alias("service_month"), "member_count",
        money("_covered").alias("covered_paid_amount"), money("_uncovered").alias("uncovered_paid_amount"),
        F.try_divide(money("_covered"), F.col("member_count")).alias("paid_per_member"))


def provider_cost_index(current: DataFrame, providers: DataFrame) -> DataFrame:
    """What each provider was paid against what its mix of claims costs on average.

    A claim is expected to cost the mean paid amount of all claims of its type and
    diagnosis. Over all providers, paid and expected amounts have the same sum.
    """
    case = ["claim_type", "diagnosis_code"]
    mix = current.where("paid_amount is not null").groupBy("provider_id", *case).agg(F.count("*").alias("n"), F.sum("paid_amount").alias("paid"))
    usual = mix.groupBy(*case).agg((F.sum("paid").cast("double") / F.sum("n")).alias("_mean"))
    totals = mix.join(usual, case).groupBy("provider_id").agg(
        F.sum("n").alias("claim_count"), F.sum("paid").cast("double").alias("total_paid_amount"), F.sum(F.col("n") * F.col("_mean")).alias("expected_paid_amount"))
    names = current_providers(providers).select("provider_id", "provider_name", "specialty")
    return totals.join(names, "provider_id", "left").select(
        "provider_id", "provider_name", "specialty", "claim_count", "total_paid_amount", "expected_paid_amount",
        F.try_divide("total_paid_amount", "expected_paid_amount").alias("cost_index"))


def repeated_service_billing(current: DataFrame) -> DataFrame:
    """Services billed under two or more claim ids, with the amount at stake: all
    that was paid but for the largest single payment."""
    service = ["patient_id", "service_date", "procedure_code"]
    by_provider = current.where("service_date is not null").groupBy(*service, "provider_id").agg(
        F.count("*").alias("n"), sum_money("paid_amount").alias("paid"), F.max("paid_amount").alias("most"))
    found = by_provider.groupBy(*service).agg(
        F.sum("n").alias("claim_count"), F.count("provider_id").alias("provider_count"), F.sum("paid").alias("_paid"), F.max("most").alias("_most"))
    return found.where("claim_count >= 2").select(
        *service, "claim_count", "provider_count", F.col("_paid").cast("double").alias("total_paid_amount"),
        (F.col("_paid") - F.coalesce("_most", F.lit(0))).cast("double").alias("repeated_paid_amount"))
