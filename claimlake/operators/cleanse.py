"""Silver cleansing: coercion, normalization, rule tagging, imputation, derivations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.dates import length_of_stay
from claimlake.functions.money import to_money
from claimlake.functions.rules import Rule, any_failed, failed_reasons, missing_diagnosis, quarantine_rules
from claimlake.functions.text import normalize_lower

AMOUNTS = ("billed_amount", "allowed_amount", "paid_amount")
TEXT_CODES = ("claim_type", "claim_status")

UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_DESCRIPTION = "Unknown diagnosis"
UNAVAILABLE_DESCRIPTION = "Diagnosis unavailable in source"

#: What Silver adds to a claim.
DERIVED = ("service_year", "service_month", "length_of_stay_days")
QUARANTINED = "_quarantined"
REASON = "quarantine_reason"
IMPUTED = "_imputed"


def coerce_amounts(df: DataFrame, amounts=AMOUNTS) -> DataFrame:
    """NaN to NULL and exact cents (half-up) for each amount column that ``df`` has."""
    return df.withColumns({c: to_money(c) for c in amounts if c in df.columns})


def normalize_codes(df: DataFrame, cols=TEXT_CODES) -> DataFrame:
    """Strip white space of any kind and lower-case the coded text columns that ``df`` has."""
    return df.withColumns({c: normalize_lower(c) for c in cols if c in df.columns})


def coerce_and_normalize(df: DataFrame) -> DataFrame:
    return normalize_codes(coerce_amounts(df))


def tag_quarantine(df: DataFrame, rules: list[Rule] | None = None, sep: str = ";") -> DataFrame:
    """Flag each row once: quarantined or not, and the failed rule names.

    Rules read the delivered double amounts (NaN as NULL), so they must run
    before the amounts are coerced; every rule treats NULL as passing.
    """
    rules = rules or quarantine_rules()
    return df.withColumns({QUARANTINED: any_failed(rules), REASON: failed_reasons(rules, sep)})


def impute_diagnosis(df: DataFrame) -> DataFrame:
    """A NULL or blank code becomes UNKNOWN and overwrites the description, if ``df`` has one."""
    missing = missing_diagnosis(blank=True).flag()
    known = {"diagnosis_code": UNKNOWN_CODE, "diagnosis_description": UNKNOWN_DESCRIPTION}
    return df.withColumns({IMPUTED: missing} | {c: F.when(missing, v).otherwise(F.col(c)) for c, v in known.items() if c in df.columns})


def fill_missing_diagnosis(df: DataFrame) -> DataFrame:
    """Fill each diagnosis column on its own when NULL; blank codes stay."""
    return df.withColumns({
        "diagnosis_code": F.coalesce(F.col("diagnosis_code"), F.lit(UNKNOWN_CODE)),
        "diagnosis_description": F.coalesce(F.col("diagnosis_description"), F.lit(UNAVAILABLE_DESCRIPTION)),
    })


def derive_period(df: DataFrame, date_col: str = "service_date") -> DataFrame:
    return df.withColumns({
        "service_year": F.year(date_col).cast("int"),
        "service_month": F.month(date_col).cast("int"),
    })


def derive_stay(df: DataFrame, inpatient_only: bool = True) -> DataFrame:
    """Length of stay in days; negatives (discharge before admission) stay."""
    cond = F.col("claim_type").eqNullSafe("inpatient") if inpatient_only else F.lit(True)
    return df.withColumn("length_of_stay_days", length_of_stay("admission_date", "discharge_date", cond))


def stamp(df: DataFrame, column: str, now: dt.datetime) -> DataFrame:
    """Add a processing-time column with one value for the whole run."""
    return df.withColumn(column, F.lit(now).cast("timestamp"))


def stamp_lineage(df: DataFrame, now: dt.datetime, batch_col: str = "batch_id") -> DataFrame:
    """Bronze lineage: the source batch and the load time; values unchanged."""
    return df.withColumns({"source_batch_id": F.col(batch_col), "bronze_loaded_at_utc": F.lit(now).cast("timestamp")})
