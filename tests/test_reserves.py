"""The estimate of unpaid claims, on small made-up feeds with known results."""

import datetime as dt

from claimlake.plans.reserves import unpaid_claims_estimate


def estimate(spark, claims, landings):
    day = dt.date.fromisoformat
    silver = spark.createDataFrame([(b, c, s and day(s), paid) for b, c, s, paid in claims], "batch_id string, claim_id string, service_date date, paid_amount double")
    manifests = spark.createDataFrame([(b, feed, dt.datetime.fromisoformat(f"{at}T12:00:00")) for b, feed, at in landings],
                                      "batch_id string, source_system string, created_at_utc timestamp")
    rows = unpaid_claims_estimate(silver.withColumn("paid_amount", silver.paid_amount.cast("decimal(18,2)")), manifests).collect()
    return {r.batch_id: tuple(r)[2:] for r in rows}


def test_recent_periods_grow_as_earlier_ones_did(spark):
    landings = [("b1", "f", "2024-02-01"), ("b2", "f", "2024-03-01"), ("b3", "f", "2024-04-01"), ("b9", "f", "2024-09-01"), ("c1", "g", "2024-02-01")]
    claims = [
        ("b1", "1", "2024-01-05", 100.0), ("b1", "2", "2024-01-31", None), ("b1", "3", None, 999.0),
        ("b2", "2", "2024-01-31", 50.0), ("b2", "4", "2024-02-01", 200.0),  # the first period grows from 100 to 150, then to 180
        ("b3", "1", "2024-01-05", 130.0), ("b3", "5", "2024-02-29", 100.0), ("b3", "6", "2024-03-02", 40.0), ("b3", "7", "2024-04-01", 999.0),
        ("c1", "1", "2024-01-05", 10.0), ("unlisted", "8", "2024-01-05", 999.0),
    ]
    # From age 0: (150 + 300) / (100 + 200), from age 1: 180 / 150. The batch b9 has no published claims.
    assert estimate(spark, claims, landings) == {
        "b1": (180.0, 180.0, 0.0), "b2": (300.0, 360.0, 60.0), "b3": (40.0, 72.0, 32.0), "c1": (10.0, 18.0, 8.0)}


def test_claims_may_move_between_periods_and_leave_nothing(spark):
    landings = [("b1", "f", "2024-02-01"), ("b2", "f", "2024-03-01")]
    moved = [("b1", "1", "2024-01-05", 100.0), ("b2", "1", "2024-02-05", 70.0)]
    assert estimate(spark, moved, landings) == {"b1": (0.0, 0.0, 0.0), "b2": (70.0, 0.0, -70.0)}
    assert estimate(spark, [("b1", "1", None, 5.0)], landings) == {"b1": (0.0, 0.0, 0.0)}
    assert estimate(spark, [], landings) == {}
