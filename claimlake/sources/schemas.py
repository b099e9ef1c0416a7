"""Declared schemas of the delivered tables.

Only the listed columns are required; extra columns pass through every layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, D, DB, TS, L = T.StringType(), T.DateType(), T.DoubleType(), T.TimestampType(), T.LongType()

CLAIMS = T.StructType([
    T.StructField("claim_id", S), T.StructField("patient_id", S), T.StructField("provider_id", S),
    T.StructField("payer", S), T.StructField("claim_type", S), T.StructField("service_date", D),
    T.StructField("admission_date", D), T.StructField("discharge_date", D),
    T.StructField("diagnosis_code", S), T.StructField("diagnosis_description", S),
    T.StructField("procedure_code", S), T.StructField("billed_amount", DB),
    T.StructField("allowed_amount", DB), T.StructField("paid_amount", DB),
    T.StructField("claim_status", S), T.StructField("place_of_service", S),
    T.StructField("source_file_name", S), T.StructField("ingestion_timestamp_utc", TS),
    T.StructField("batch_id", S),
])

PATIENTS = T.StructType([
    T.StructField("patient_id", S), T.StructField("date_of_birth", D), T.StructField("gender", S),
    T.StructField("state", S), T.StructField("enrollment_start_date", D),
    T.StructField("risk_score", DB), T.StructField("ingestion_timestamp_utc", TS),
    T.StructField("batch_id", S),
])

PROVIDERS = T.StructType([
    T.StructField("provider_id", S), T.StructField("provider_name", S),
    T.StructField("specialty", S), T.StructField("state", S), T.StructField("synthetic_npi", S),
    T.StructField("ingestion_timestamp_utc", TS), T.StructField("batch_id", S),
])

BATCH_MANIFESTS = T.StructType([
    T.StructField("batch_id", S), T.StructField("created_at_utc", TS),
    T.StructField("source_system", S), T.StructField("patients_rows", L),
    T.StructField("providers_rows", L), T.StructField("claims_rows_including_duplicates", L),
    T.StructField("expected_missing_diagnosis_code", L),
    T.StructField("expected_negative_paid_amount", L),
    T.StructField("expected_invalid_discharge_date", L),
    T.StructField("expected_duplicate_claim_rows", L),
])

SCHEMAS = {
    "claims": CLAIMS,
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "batch_manifests": BATCH_MANIFESTS,
}

# The declared defect figures of a manifest and the quality check each one
# declares, in manifest column order.
EXPECTED_ISSUES = [
    ("expected_missing_diagnosis_code", "missing_diagnosis_code"),
    ("expected_negative_paid_amount", "negative_paid_amount"),
    ("expected_invalid_discharge_date", "invalid_discharge_date"),
    ("expected_duplicate_claim_rows", "duplicate_claim_rows"),
]


class SchemaError(ValueError):
    """A delivered table lacks a required column or has the wrong type."""


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Raise SchemaError unless ``df`` has every declared column and type."""
    declared = SCHEMAS[table]
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise SchemaError(f"{table}: missing required columns {missing}")
    wrong = [
        f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in declared.fields
        if have[f.name] != f.dataType
        and not (isinstance(f.dataType, T.TimestampType) and isinstance(have[f.name], T.TimestampNTZType))
    ]
    if wrong:
        raise SchemaError(f"{table}: " + "; ".join(wrong))
    return df
