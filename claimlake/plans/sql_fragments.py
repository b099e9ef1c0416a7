"""DuckDB SQL fragments used by the reference SQL of the queries.

Each fragment states in SQL what a Spark expression of the library computes,
with the same exact-decimal arithmetic, so that both engines give the same
values bit for bit.
"""

from __future__ import annotations

from claimlake.functions.text import WHITESPACE_CLASS

AS_OF_SQL = "DATE '2025-01-01'"
NOW_SQL = "TIMESTAMP '2025-01-01 00:00:00'"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def blank(col: str) -> str:
    return f"({col} IS NULL OR {strip(col)} = '')"


def money(col: str) -> str:
    """NaN to NULL, then half-up cents of the shortest decimal form."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE TRY_CAST(CAST({col} AS VARCHAR) AS DECIMAL(18,2)) END)"


def mean(total: str, count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN CAST({total} AS DOUBLE) / {count} END)"


def ratio(num: str, den: str, places: int) -> str:
    """num / den rounded half-up with exact integer arithmetic, as a double."""
    scale = 10 ** places
    n = f"CAST(abs({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(abs({den}) * 1000000 AS HUGEINT)"
    sign = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1.0 ELSE 1.0 END)"
    return (f"(CASE WHEN {den} <> 0 THEN {sign} * CAST(({2 * scale} * {n} + {d}) // (2 * {d}) AS DOUBLE)"
            f" / {float(scale)} END)")


def round2(col: str) -> str:
    return f"CAST(round({col}, 2) AS DOUBLE)"


# Claims in delivery order: a plain scan of the view keeps file order.
ORDERED = "_ordered AS (SELECT *, row_number() OVER () AS _pos FROM claims)"

KEPT = ("_kept AS (SELECT * FROM _ordered "
        "QUALIFY row_number() OVER (PARTITION BY batch_id, claim_id ORDER BY _pos) = 1)")

TAGGED = f"""_tagged AS (
  SELECT * REPLACE (
      lower({strip('claim_type')}) AS claim_type,
      lower({strip('claim_status')}) AS claim_status,
      {money('billed_amount')} AS billed_amount,
      {money('allowed_amount')} AS allowed_amount,
      {money('paid_amount')} AS paid_amount),
    coalesce(paid_amount < 0, false) AS _neg,
    coalesce(discharge_date < service_date, false) AS _inv,
    CASE WHEN coalesce(paid_amount < 0, false) AND coalesce(discharge_date < service_date, false)
           THEN 'negative_paid_amount;invalid_discharge_date'
         WHEN coalesce(paid_amount < 0, false) THEN 'negative_paid_amount'
         WHEN coalesce(discharge_date < service_date, false) THEN 'invalid_discharge_date' END AS _reason
  FROM _kept)"""

CHECKS = """_valid AS (SELECT * FROM _tagged WHERE NOT (_neg OR _inv)),
_batches AS (SELECT DISTINCT batch_id FROM _tagged),
_upat AS (SELECT batch_id, count(*) AS n FROM _valid
          WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
          GROUP BY batch_id),
_uprov AS (SELECT batch_id, count(*) AS n FROM _valid
           WHERE provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
           GROUP BY batch_id),
_checks AS (SELECT b.batch_id, coalesce(p.n, 0) AS unknown_patient_count, coalesce(v.n, 0) AS unknown_provider_count,
                   coalesce(p.n, 0) = 0 AND coalesce(v.n, 0) = 0 AS passed
            FROM _batches b LEFT JOIN _upat p USING (batch_id) LEFT JOIN _uprov v USING (batch_id))"""

SILVER = f"""_silver AS (
  SELECT * EXCLUDE (_pos, _neg, _inv, _reason) REPLACE (
      CASE WHEN {blank('diagnosis_code')} THEN 'UNKNOWN' ELSE diagnosis_code END AS diagnosis_code,
      CASE WHEN {blank('diagnosis_code')} THEN 'Unknown diagnosis' ELSE diagnosis_description END AS diagnosis_description),
    CAST(year(service_date) AS INTEGER) AS service_year,
    CAST(month(service_date) AS INTEGER) AS service_month,
    CASE WHEN claim_type = 'inpatient' AND admission_date IS NOT NULL AND discharge_date IS NOT NULL
         THEN CAST(discharge_date - admission_date AS BIGINT) END AS length_of_stay_days
  FROM _valid WHERE batch_id IN (SELECT batch_id FROM _checks WHERE passed))"""

SILVER_CTES = ",\n".join([ORDERED, KEPT, TAGGED, CHECKS, SILVER])

CURRENT_PATIENTS = ("_cur_pat AS (SELECT * FROM patients QUALIFY row_number() OVER "
                    "(PARTITION BY patient_id ORDER BY ingestion_timestamp_utc DESC, batch_id DESC) = 1)")
CURRENT_PROVIDERS = ("_cur_prov AS (SELECT * FROM providers QUALIFY row_number() OVER "
                     "(PARTITION BY provider_id ORDER BY ingestion_timestamp_utc DESC, batch_id DESC) = 1)")

MONTHLY = f"""_monthly AS (
  SELECT batch_id, service_year, service_month,
    count(DISTINCT claim_id) AS claim_count,
    count(DISTINCT patient_id) AS unique_patient_count,
    count(DISTINCT provider_id) AS unique_provider_count,
    CAST(coalesce(sum(billed_amount), 0) AS DOUBLE) AS total_billed_amount,
    CAST(coalesce(sum(allowed_amount), 0) AS DOUBLE) AS total_allowed_amount,
    CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid_amount,
    {mean('sum(paid_amount)', 'count(paid_amount)')} AS average_paid_amount,
    count(*) FILTER (WHERE claim_type = 'inpatient') AS inpatient_claim_count,
    {mean('sum(length_of_stay_days)', 'count(length_of_stay_days)')} AS average_length_of_stay_days,
    {ratio('coalesce(sum(paid_amount), 0)', 'coalesce(sum(billed_amount), 0)', 4)} AS paid_to_billed_ratio
  FROM _silver GROUP BY batch_id, service_year, service_month)"""

PROVIDER = f"""_provider AS (
  SELECT g.batch_id, g.provider_id, g.claim_count, g.unique_patient_count,
    CAST(g._paid AS DOUBLE) AS total_paid_amount, {mean('g._paid', 'g._paid_n')} AS average_paid_amount,
    g.inpatient_claim_count, c.provider_name, c.specialty, c.state,
    {ratio('g._paid', 'g.claim_count', 2)} AS paid_amount_per_claim
  FROM (SELECT batch_id, provider_id, count(DISTINCT claim_id) AS claim_count,
               count(DISTINCT patient_id) AS unique_patient_count,
               coalesce(sum(paid_amount), 0) AS _paid, count(paid_amount) AS _paid_n,
               count(*) FILTER (WHERE claim_type = 'inpatient') AS inpatient_claim_count
        FROM _silver WHERE provider_id IS NOT NULL GROUP BY batch_id, provider_id) g
  LEFT JOIN _cur_prov c USING (provider_id))"""

DIAGNOSIS = f"""_diagnosis AS (
  SELECT batch_id, diagnosis_code, diagnosis_description,
    count(DISTINCT claim_id) AS claim_count, count(DISTINCT patient_id) AS unique_patient_count,
    CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid_amount,
    {mean('sum(paid_amount)', 'count(paid_amount)')} AS average_paid_amount,
    count(*) FILTER (WHERE claim_type = 'inpatient') AS inpatient_claim_count
  FROM _silver GROUP BY batch_id, diagnosis_code, diagnosis_description)"""

TOTALS = """_totals AS (
  SELECT batch_id, patient_id, count(DISTINCT claim_id) AS claim_count, coalesce(sum(paid_amount), 0) AS _paid,
    count(paid_amount) AS _paid_n, count(*) FILTER (WHERE claim_type = 'inpatient') AS inpatient_claim_count,
    max(service_date) AS latest_service_date
  FROM _silver WHERE patient_id IS NOT NULL GROUP BY batch_id, patient_id),
_ranked AS (
  SELECT batch_id, CAST(_paid AS DOUBLE) AS v, row_number() OVER (PARTITION BY batch_id ORDER BY _paid) - 1 AS i,
         count(*) OVER (PARTITION BY batch_id) AS n
  FROM _totals),
_hpos AS (SELECT DISTINCT batch_id, n, 0.9 * (n - 1) AS h FROM _ranked),
_thr AS (
  SELECT p.batch_id, p.n AS patient_count,
    max(CASE WHEN r.i = floor(p.h) THEN r.v END)
      + CAST(p.h - floor(p.h) AS DOUBLE)
        * (max(CASE WHEN r.i = least(floor(p.h) + 1, p.n - 1) THEN r.v END) - max(CASE WHEN r.i = floor(p.h) THEN r.v END))
      AS high_cost_threshold
  FROM _hpos p JOIN _ranked r USING (batch_id) GROUP BY p.batch_id, p.n, p.h)"""

PATIENT = f"""_patient AS (
  SELECT t.batch_id, t.patient_id, t.claim_count, CAST(t._paid AS DOUBLE) AS total_paid_amount,
    {mean('t._paid', 't._paid_n')} AS average_paid_amount, t.inpatient_claim_count, t.latest_service_date,
    c.date_of_birth, c.gender, c.state, c.risk_score,
    CAST(floor(({AS_OF_SQL} - c.date_of_birth) / 365) AS BIGINT) AS age_years,
    CAST(t._paid AS DOUBLE) >= h.high_cost_threshold AS high_cost_flag
  FROM _totals t JOIN _thr h USING (batch_id) LEFT JOIN _cur_pat c USING (patient_id))"""

GOLD_CTES = ",\n".join([SILVER_CTES, CURRENT_PATIENTS, CURRENT_PROVIDERS, MONTHLY, PROVIDER, DIAGNOSIS, TOTALS, PATIENT])


def with_gold(select: str) -> str:
    """A full statement: the Silver and Gold CTEs, then ``select``."""
    return f"WITH {GOLD_CTES}\n{select}"


def with_silver(select: str) -> str:
    return f"WITH {SILVER_CTES}\n{select}"
