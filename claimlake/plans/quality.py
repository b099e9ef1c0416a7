"""Raw-layer quality profile, reconciliation with the sender's manifest, gate.

The profile is one fused aggregate per batch (rule counts as ``count_if``)
plus two pre-aggregated reference counts and one duplicate count, so the
claims are scanned a handful of times whatever the number of checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.money import MONEY, sum_money, to_money
from claimlake.functions.rules import invalid_discharge, missing_diagnosis, negative_paid
from claimlake.functions.text import normalize_lower, title_label
from claimlake.operators.cleanse import AMOUNTS
from claimlake.operators.duplicates import exact_duplicate_rows
from claimlake.operators.key_filter import mark_possible
from claimlake.operators.references import unknown_counts
from claimlake.session import materialize
from claimlake.sources.schemas import EXPECTED_ISSUES

CHECKS = [
    "missing_diagnosis_code",
    "negative_paid_amount",
    "invalid_discharge_date",
    "duplicate_claim_rows",
    "unknown_patient_id",
    "unknown_provider_id",
]


def profile_wide(claims: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per batch of claims with the six observed defect counts."""
    rules = [missing_diagnosis(), negative_paid(), invalid_discharge()]
    base = claims.groupBy("batch_id").agg(*[F.count_if(r.flag()).alias(r.name) for r in rules])
    dup = exact_duplicate_rows(claims).select("batch_id", "duplicate_claim_rows")
    up = unknown_counts(claims, "patient_id", patients, "unknown_patient_id")
    uv = unknown_counts(claims, "provider_id", providers, "unknown_provider_id")
    j = base.join(dup, "batch_id", "left").join(up, "batch_id", "left").join(uv, "batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("batch_id", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in CHECKS])


def quality_profile(claims: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """Long form: (batch_id, quality_check, observed_count)."""
    return profile_wide(claims, patients, providers).unpivot(
        ["batch_id"], CHECKS, "quality_check", "observed_count")


def expected_issues(manifests: DataFrame) -> DataFrame:
    """The manifest's four declared defect counts in long form."""
    cols = [F.col(src).cast("bigint").alias(check) for src, check in EXPECTED_ISSUES]
    return manifests.select("batch_id", *cols).unpivot(
        ["batch_id"], [c for _, c in EXPECTED_ISSUES], "quality_check", "expected_count")


def reconcile_expected_issues(profile: DataFrame, manifests: DataFrame) -> DataFrame:
    e = expected_issues(manifests)
    j = e.join(profile, ["batch_id", "quality_check"], "left")
    observed = F.coalesce(F.col("observed_count"), F.lit(0).cast("bigint"))
    return j.select("batch_id", "quality_check", "expected_count", observed.alias("observed_count"),
                    (F.col("expected_count") == observed).alias("matches_expected"))


def quality_gate(profile: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Passes when declared counts reconcile and no reference is unknown.

    Defects that were declared and found do not fail the gate; a batch
    without a manifest does.
    """
    wide = profile.groupBy("batch_id").agg(
        F.max(F.when(F.col("quality_check") == "unknown_patient_id", F.col("observed_count"))).alias("unknown_patient_rows"),
        F.max(F.when(F.col("quality_check") == "unknown_provider_id", F.col("observed_count"))).alias("unknown_provider_rows"),
    )
    rec = reconciliation.groupBy("batch_id").agg(F.bool_and("matches_expected").alias("_all"))
    j = wide.join(rec, "batch_id", "left")
    all_match = F.coalesce(F.col("_all"), F.lit(False))
    return j.select(
        "batch_id", all_match.alias("all_expected_match"), "unknown_patient_rows", "unknown_provider_rows",
        (all_match & (F.col("unknown_patient_rows") == 0) & (F.col("unknown_provider_rows") == 0)).alias("quality_gate_passed"),
    )


def quality_report(profile: DataFrame, gate: DataFrame) -> DataFrame:
    return profile.join(gate.select("batch_id", "quality_gate_passed"), "batch_id", "left").select(
        "batch_id", title_label("quality_check").alias("quality_check_label"), "observed_count", "quality_gate_passed")


def profile_batches(claims: DataFrame, patients: DataFrame, providers: DataFrame, manifests: DataFrame) -> DataFrame:
    """Wide profile per batch with the gate decision."""
    wide = profile_wide(claims, patients, providers)
    long = wide.unpivot(["batch_id"], CHECKS, "quality_check", "observed_count")
    gate = quality_gate(long, reconcile_expected_issues(long, manifests))
    return wide.join(gate.select("batch_id", "quality_gate_passed"), "batch_id", "left")


TABLES = ("claims", "patients", "providers")


def layer_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (batch_id, table_name), repeats included."""
    parts = [df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(name))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("batch_id", "table_name", "row_count")


def manifest_count_reconciliation(tables: dict[str, DataFrame], manifests: DataFrame) -> DataFrame:
    counts = layer_row_counts(tables)
    declared_cols = {"claims": "claims_rows_including_duplicates", "patients": "patients_rows",
                     "providers": "providers_rows"}
    declared = manifests.select(
        "batch_id", *[F.col(c).cast("bigint").alias(t) for t, c in declared_cols.items()]
    ).unpivot(["batch_id"], list(declared_cols), "table_name", "declared_rows")
    ids = manifests.select("batch_id")
    for df in tables.values():
        ids = ids.unionByName(df.select("batch_id"))
    ids = ids.distinct()
    grid = ids.select("batch_id", F.explode(F.array(*[F.lit(t) for t in declared_cols])).alias("table_name"))
    j = grid.join(declared, ["batch_id", "table_name"], "left").join(counts, ["batch_id", "table_name"], "left")
    delivered = F.coalesce(F.col("row_count"), F.lit(0).cast("bigint"))
    return j.select("batch_id", "table_name", "declared_rows", delivered.alias("delivered_rows"),
                    F.coalesce(F.col("declared_rows") == delivered, F.lit(False)).alias("matches"))


MAKE_UP = ("claim_type", "claim_status", "payer", "place_of_service", "procedure_code", "diagnosis_code")


def batch_drift(claims: DataFrame, manifests: DataFrame, columns=MAKE_UP) -> DataFrame:
    """How far each batch's make-up departs from its feed's previous batch.

    One row per batch and column: half the sum of differences between the shares
    of its values, from 0 (equal make-up) to 1 (no value in common). Values are
    compared without outer white space and case; NULL and blank are one value.

    All columns are counted in one pass. Each count then goes to its own batch and,
    as a negative share, to the next one, so that no two batches are joined.
    """
    values = claims.select("batch_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(normalize_lower(c), F.lit("")).alias("value")) for c in columns])).alias("v"))
    counts = values.groupBy("batch_id", "v.column_name", "v.value").agg(F.count("*").alias("n"))
    batches = manifests.select("batch_id", "source_system").join(counts.select("batch_id").distinct(), "batch_id")
    feed = Window.partitionBy("source_system").orderBy("batch_id")
    order = batches.select("batch_id", F.lag("batch_id").over(feed).alias("previous"), F.lead("batch_id").over(feed).alias("next"))
    counts = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("batch_id", "column_name")))
    own = F.struct(F.col("batch_id"), F.col("previous").alias("previous_batch_id"), F.col("share"))
    earlier = F.struct(F.col("next").alias("batch_id"), F.col("batch_id").alias("previous_batch_id"), (-F.col("share")).alias("share"))
    shares = counts.join(order, "batch_id").select("column_name", "value", F.explode(F.array(own, earlier)).alias("s")).select("column_name", "value", "s.*")
    keys = ["batch_id", "column_name", "previous_batch_id"]
    apart = shares.where("batch_id is not null and previous_batch_id is not null").groupBy(*keys, "value").agg(F.abs(F.sum("share")).alias("_apart"))
    return apart.groupBy(*keys).agg((F.sum("_apart") / 2).alias("drift"))


def _amounts_as_cents(df: DataFrame) -> DataFrame:
    return df.withColumns({c: to_money(F.col(c).cast("double")) if kind == "double" else F.col(c).cast(MONEY)
                           for c, kind in df.dtypes if c in AMOUNTS})


def _without_equal_rows(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables without most of the rows that the other one holds too.

    Rows are matched by 128 bits of hash, so that different ones aren't taken for
    equal. NULLs, which the hash skips, are hashed as flags.
    """
    parts = [p for c in first.columns for p in (F.col(c), F.col(c).isNull())]
    hashes = F.xxhash64(*parts), F.xxhash64(F.lit(1), *parts)
    rows = [df.select(hashes[0].alias("_a"), hashes[1].alias("_b"), F.lit(side).alias("_side")) for df, side in ((first, 1), (second, -1))]
    single = rows[0].unionByName(rows[1]).groupBy("_a", "_b").agg(F.sum("_side").alias("_sides")).where("_sides <> 0")
    single = materialize(single.select("_a"), "differing-claims")
    return tuple(mark_possible(df, hashes[0], single, "_differs").where("_differs").drop("_differs") for df in (first, second))


def compare_versions(first: DataFrame, second: DataFrame, keys: tuple[str, ...] = ("batch_id", "claim_id")) -> DataFrame:
    """Claims that only one of two Silver tables holds, or whose rows differ.

    Both tables are unique by ``keys``. ``changed_columns`` names what differs, in
    the first table's order; NULL equals NULL, and amounts are compared in cents
    with NaN as NULL. Claims not listed are equal, so the listed amounts explain
    the whole difference between the paid totals.

    Only claims that differ, usually few, are joined with all their columns.
    """
    values = [c for c in first.columns if c not in keys]
    one, two = _without_equal_rows(*[_amounts_as_cents(df).select(*keys, *values) for df in (first, second)])
    sides = [df.select(*keys, F.struct(*values).alias(name)) for df, name in ((one, "_1"), (two, "_2"))]
    both = sides[0].join(sides[1], list(keys), "full_outer")
    found = F.when(F.col("_2").isNull(), "first").when(F.col("_1").isNull(), "second").otherwise("both")
    changed = F.concat_ws(";", *[F.when(~F.col(f"_1.{c}").eqNullSafe(F.col(f"_2.{c}")), F.lit(c)) for c in values])
    rows = both.withColumns({"found_in": found, "changed_columns": F.when(found == "both", changed)})
    return rows.where("found_in <> 'both' or changed_columns <> ''").select(
        *keys, "found_in", "changed_columns", F.col("_1.paid_amount").alias("first_paid_amount"), F.col("_2.paid_amount").alias("second_paid_amount"))


def version_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Claims and paid total of two Silver tables per batch."""
    parts = [_amounts_as_cents(df).groupBy("batch_id").agg(F.count(F.lit(1)).alias(f"{name}_claim_count"), sum_money("paid_amount").alias(f"{name}_paid_amount"))
             for df, name in ((first, "first"), (second, "second"))]
    return parts[0].join(parts[1], "batch_id", "full_outer").fillna(0)
