"""A copy of the current claims for outside research, without what points to a person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.dates import age_calendar
from claimlake.functions.text import strip_ws
from claimlake.operators.dimensions import current_patients

TRAITS = ("age_group", "gender", "state")


def patient_key(secret: str) -> Column:
    """A keyed digest of patient_id: the same for one secret, and not to be guessed
    from the id without it."""
    inner = F.sha2(F.concat(F.lit(secret + "/inner/"), "patient_id"), 256)
    return F.sha2(F.concat(F.lit(secret + "/outer/"), inner), 256)


def _code(column: str) -> Column:
    text = F.upper(strip_ws(column))
    return F.when(text != "", text)


def shareable_claims(current: DataFrame, patients: DataFrame, secret: str, as_of: dt.date, least_patients: int = 11) -> DataFrame:
    """One row per current claim, without ids, exact dates and free text.

    Age group, gender and state are NULL for patients who share all three with
    fewer than ``least_patients`` patients with a claim, themselves included. No
    claim is left out, so paid totals stay equal.
    """
    age = age_calendar("date_of_birth", as_of)
    tens = F.floor(age / 10) * 10
    group = F.when(age >= 90, "90+").when(age >= 0, F.concat_ws("-", tens, tens + 9))
    people = current.select("patient_id").distinct().join(current_patients(patients), "patient_id", "left").select(
        "patient_id", group.alias("age_group"), _code("gender").alias("gender"), _code("state").alias("state"))
    # Few groups, whatever the number of patients.
    common = people.groupBy(*TRAITS).count().where(F.col("count") >= least_patients).select(*[F.col(t).alias(f"_{t}") for t in TRAITS], F.lit(True).alias("_common"))
    alike = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    shown = people.join(common, alike, "left").select("patient_id", *[F.when(F.col("_common"), F.col(t)).alias(t) for t in TRAITS])
    return current.join(shown, "patient_id", "left").select(
        patient_key(secret).alias("patient_key"), *TRAITS, F.year("service_date").alias("service_year"), "claim_type", "diagnosis_code", "paid_amount")
