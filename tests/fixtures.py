"""Small hand-built claims deliveries for edge-case tests.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from claimlake.sources.schemas import CLAIMS, PATIENTS, PROVIDERS
from claimlake.sources.tables import Delivery, read_claims

TS = dt.datetime(2024, 4, 1, 2, 0)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


def claim(claim_id, patient, provider, ctype, service, admit=None, discharge=None, code="I10", billed=100.0,
          paid=50.0, status="paid", batch="20240401_f000", description="auto", allowed=None, ts=TS):
    if description == "auto":
        description = None if code is None else f"Description of {code.strip() or 'blank'}"
    return (claim_id, patient, provider, "Medicare", ctype, d(service), d(admit), d(discharge), code, description,
            "99213", billed, billed * 0.8 if allowed is None and billed == billed else allowed, paid, status,
            "office", "claims_file.csv", ts, batch)


def patient(pid, dob="1950-01-01", gender="F", state="CA", risk=1.0, batch="20240401_f000", ts=TS):
    return (pid, d(dob), gender, state, d("2020-01-01"), risk, ts, batch)


def provider(pid, specialty="Cardiology", state="CA", batch="20240401_f000", ts=TS):
    return (pid, f"Dr. Test {pid}", specialty, state, "9980000001", ts, batch)


def write_delivery(spark, root: str, claims, patients, providers) -> Delivery:
    """Write the rows to Parquet (claims as one file, in list order) and read back."""
    path = os.path.join(root, "claims.parquet")
    spark.createDataFrame(claims, CLAIMS).coalesce(1).write.parquet(path)
    pat = spark.createDataFrame(patients, PATIENTS)
    prov = spark.createDataFrame(providers, PROVIDERS)
    return Delivery(read_claims(spark, path), pat, prov)


def edge_claims():
    """Twelve claims in file order with known outcomes (see the tests)."""
    return [
        claim("C01", "PT1", "PR1", "inpatient", "2024-01-10", "2024-01-10", "2024-01-13", "I10", 10000.0, 7000.0),
        claim("C01", "PT1", "PR1", "inpatient", "2024-01-10", "2024-01-10", "2024-01-13", "I10", 10000.0, 7000.0),
        claim("C02", "PT1", "PR1", " Outpatient ", "2024-01-20", None, None, "I10", 1000.0, 600.0),
        claim("C02", "PT1", "PR1", " Outpatient ", "2024-01-20", None, None, "I10", 1000.0, 650.0),
        claim("C03", "PT2", "PR2", "professional", "2024-02-01", None, None, None, 200.0, 100.0),
        claim("C04", "PT2", "PR2", "professional", "2024-02-02", None, None, "  ", 200.0, 0.0),
        claim("C05", "PT2", "PR1", "pharmacy", "2024-02-03", None, None, None, 100.0, -50.0),
        claim("C06", "PT3", "PR2", "inpatient", "2024-02-05", "2024-02-05", "2024-02-04", "I10", 9000.0, 5000.0),
        claim("C07", "PT3", "PR2", "inpatient", "2024-02-06", "2024-02-06", "2024-02-05", "I10", 9000.0, -50.0),
        claim("C08", "PT3", "PR1", "pharmacy", "2024-03-01", None, None, "I10", 0.0, None),
        claim("C09", "PT3", "PR2", "inpatient", "2024-02-10", "2024-02-10", "2024-02-10", "I10", 9000.0, 6000.0),
        claim("C10", "PT1", "PR1", "professional", None, None, None, "I10", 300.0, 200.0),
    ]


def edge_patients():
    return [patient("PT1"), patient("PT2", gender="M"), patient("PT3"), patient("PT4")]


def edge_providers():
    return [provider("PR1"), provider("PR2", specialty="Orthopedics")]
