"""Reference SQL (DuckDB dialect) for the queries whose result is fixed.

Each constant computes, over views named ``claims``, ``patients``,
``providers`` and ``batch_manifests``, what the query of the same name
returns.  The tests run both and compare; the SQL states the semantics in a
second engine, independent of Spark's planning.
"""

from __future__ import annotations

from claimlake.plans.quality import MAKE_UP
from claimlake.plans.sql_fragments import (
    AS_OF_SQL, CURRENT_PATIENTS, CURRENT_PROVIDERS, KEPT, NOW_SQL, ORDERED, SILVER_CTES, blank, mean, money, ratio, round2,
    strip, with_gold, with_silver,
)

MONTHLY_COST_UTILIZATION_SQL = with_gold("SELECT * FROM _monthly")
PROVIDER_PERFORMANCE_SQL = with_gold("SELECT * FROM _provider")
DIAGNOSIS_COST_UTILIZATION_SQL = with_gold("SELECT * FROM _diagnosis")
PATIENT_UTILIZATION_SQL = with_gold("SELECT * FROM _patient")

HIGH_COST_THRESHOLD_SQL = with_gold("""
SELECT h.batch_id, h.patient_count, h.high_cost_threshold,
       (SELECT count(*) FROM _patient p WHERE p.batch_id = h.batch_id AND p.high_cost_flag) AS high_cost_patient_count
FROM _thr h""")

HIGH_COST_STUDY_SQL = with_gold(f"""
, _g AS (
  SELECT batch_id, high_cost_flag, count(*) AS patient_count,
         coalesce(sum(CAST(total_paid_amount AS DECIMAL(18,2))), 0) AS _paid,
         sum(claim_count) AS _claims, sum(inpatient_claim_count) AS _inp,
         sum(CAST(risk_score AS DECIMAL(18,2))) AS _risk, count(risk_score) AS _risk_n
  FROM _patient GROUP BY batch_id, high_cost_flag),
_g2 AS (SELECT *, round(_paid, 2) AS _paid2, sum(round(_paid, 2)) OVER (PARTITION BY batch_id) AS _bt FROM _g)
SELECT batch_id, high_cost_flag, patient_count, CAST(_paid2 AS DOUBLE) AS total_paid_amount,
  {ratio('_paid', 'patient_count', 2)} AS average_paid_amount,
  {ratio('_claims', 'patient_count', 2)} AS average_claim_count,
  {ratio('_inp', 'patient_count', 2)} AS average_inpatient_claim_count,
  {ratio('_risk', '_risk_n', 2)} AS average_risk_score,
  {ratio('_paid2 * 100', '_bt', 2)} AS share_of_total_paid_amount_pct,
  {NOW_SQL} AS study_published_at_utc
FROM _g2""").replace(",\n\n, _g AS", ",\n_g AS").replace("\n, _g AS", ",\n_g AS")

HIGH_COST_COHORT_CLAIMS_SQL = with_gold("""
SELECT s.batch_id, s.claim_id, s.patient_id, s.diagnosis_code, s.diagnosis_description, s.paid_amount, s.claim_type
FROM _silver s WHERE (s.batch_id, s.patient_id) IN (SELECT (batch_id, patient_id) FROM _patient WHERE high_cost_flag)""")

HIGH_COST_DIAGNOSIS_DRIVERS_SQL = with_gold(f"""
SELECT s.batch_id, s.diagnosis_code, s.diagnosis_description, count(DISTINCT s.claim_id) AS claim_count,
  count(DISTINCT s.patient_id) AS high_cost_patient_count,
  {round2('coalesce(sum(s.paid_amount), 0)')} AS total_paid_amount,
  {ratio('sum(s.paid_amount)', 'count(s.paid_amount)', 2)} AS average_paid_amount,
  count(*) FILTER (WHERE s.claim_type = 'inpatient') AS inpatient_claim_count,
  {NOW_SQL} AS study_published_at_utc
FROM _silver s JOIN _patient p ON s.batch_id = p.batch_id AND s.patient_id = p.patient_id AND p.high_cost_flag
GROUP BY s.batch_id, s.diagnosis_code, s.diagnosis_description""")

_TOTAL = "coalesce(sum(CAST(total_paid_amount AS DECIMAL(18,2))), 0)"

GOLD_VERIFICATION_SQL = with_gold(f"""
SELECT s.batch_id, s.n AS silver_claim_count, {round2('m.t')} AS total_paid_amount,
  'P90 — top 10% by total paid amount' AS high_cost_definition,
  CAST(round(CAST(CAST(h.high_cost_threshold AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS high_cost_threshold,
  (SELECT count(*) FROM _patient p WHERE p.batch_id = s.batch_id AND p.high_cost_flag) AS high_cost_patient_count,
  coalesce(m.t = s.t AND v.t = s.t AND d.t = s.t AND u.t = s.t, false) AS totals_agree
FROM (SELECT batch_id, count(*) AS n, coalesce(sum(paid_amount), 0) AS t FROM _silver GROUP BY batch_id) s
LEFT JOIN (SELECT batch_id, {_TOTAL} AS t FROM _monthly GROUP BY batch_id) m USING (batch_id)
LEFT JOIN (SELECT batch_id, {_TOTAL} AS t FROM _provider GROUP BY batch_id) v USING (batch_id)
LEFT JOIN (SELECT batch_id, {_TOTAL} AS t FROM _diagnosis GROUP BY batch_id) d USING (batch_id)
LEFT JOIN (SELECT batch_id, {_TOTAL} AS t FROM _patient GROUP BY batch_id) u USING (batch_id)
LEFT JOIN _thr h USING (batch_id)""")

EXECUTIVE_SUMMARY_SQL = with_gold(f"""
SELECT m.batch_id, m.paid AS total_paid_amount, m.billed AS total_billed_amount, m.claims AS total_claims,
  coalesce(p.n, 0) AS patient_count, coalesce(v.n, 0) AS provider_count, coalesce(p.hc, 0) AS high_cost_patient_count,
  CASE WHEN m.billed = 0 THEN 0.0 ELSE m.paid / m.billed END AS paid_to_billed_ratio,
  CASE WHEN m.claims > 0 THEN m.paid / m.claims END AS average_paid_per_claim
FROM (SELECT batch_id, CAST({_TOTAL} AS DOUBLE) AS paid,
             CAST(coalesce(sum(CAST(total_billed_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS billed,
             CAST(sum(claim_count) AS BIGINT) AS claims FROM _monthly GROUP BY batch_id) m
LEFT JOIN (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE high_cost_flag) AS hc FROM _patient GROUP BY batch_id) p USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM _provider GROUP BY batch_id) v USING (batch_id)""")

STATE_SUMMARY_SQL = with_gold(f"""
SELECT batch_id, state, count(*) AS patient_count, count(*) FILTER (WHERE high_cost_flag) AS high_cost_patient_count,
  CAST({_TOTAL} AS DOUBLE) AS total_paid_amount
FROM _patient WHERE state IS NOT NULL GROUP BY batch_id, state""")

AGE_HISTOGRAM_SQL = with_gold("""
, _a AS (SELECT p.batch_id, p.gender, p.age_years, r.lo, r.hi,
                CASE WHEN r.hi > r.lo THEN (r.hi - r.lo) / 12.0 ELSE 0.0 END AS w
         FROM _patient p JOIN (SELECT batch_id, CAST(min(age_years) AS DOUBLE) AS lo, CAST(max(age_years) AS DOUBLE) AS hi
                               FROM _patient WHERE age_years IS NOT NULL GROUP BY batch_id) r USING (batch_id)
         WHERE p.age_years IS NOT NULL),
_b AS (SELECT batch_id, gender, lo, w,
              CAST(CASE WHEN hi <= lo THEN 0 WHEN age_years = hi THEN 11 ELSE floor((age_years - lo) / w) END AS INTEGER) AS bin_index
       FROM _a)
SELECT batch_id, bin_index, lo + bin_index * w AS bin_start, lo + bin_index * w + w AS bin_end, gender, count(*) AS patient_count
FROM _b GROUP BY batch_id, bin_index, gender, lo, w""").replace("\n, _a AS", ",\n_a AS")

DISTINCT_SPECIALTIES_SQL = with_gold(
    "SELECT DISTINCT batch_id, specialty FROM _provider WHERE specialty IS NOT NULL ORDER BY batch_id, specialty")

MONTHLY_CLAIM_VOLUME_SQL = with_gold("""
SELECT batch_id, make_date(service_year, service_month, 1) AS period, claim_count FROM _monthly
WHERE service_year IS NOT NULL AND service_month IS NOT NULL ORDER BY batch_id, period""")

MONTHLY_COST_TREND_SQL = with_gold("""
SELECT batch_id, make_date(service_year, service_month, 1) AS period, 'Billed Amount' AS metric, total_billed_amount AS amount
FROM _monthly WHERE service_year IS NOT NULL AND service_month IS NOT NULL
UNION ALL
SELECT batch_id, make_date(service_year, service_month, 1), 'Paid Amount', total_paid_amount
FROM _monthly WHERE service_year IS NOT NULL AND service_month IS NOT NULL""")

TOP_PROVIDERS_SQL = with_gold("""
SELECT batch_id, CAST(rank AS INTEGER) AS rank, provider_id, provider_name, specialty, total_paid_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total_paid_amount DESC, provider_id ASC) AS rank
  FROM _provider) WHERE rank <= 10""")

_DIAG_ORDER = "total_paid_amount DESC, diagnosis_code ASC NULLS LAST, diagnosis_description ASC NULLS LAST"

TOP_DIAGNOSES_SQL = with_gold(f"""
SELECT batch_id, CAST(rank AS INTEGER) AS rank, diagnosis_code, diagnosis_description, claim_count, total_paid_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY {_DIAG_ORDER}) AS rank FROM _diagnosis) WHERE rank <= 10""")

HIGHEST_COST_DIAGNOSIS_SQL = with_gold(f"""
SELECT batch_id, diagnosis_code, diagnosis_description, total_paid_amount FROM _diagnosis
QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY {_DIAG_ORDER}) = 1""")

TOP_HIGH_COST_PATIENTS_SQL = with_gold("""
SELECT batch_id, CAST(rank AS INTEGER) AS rank, patient_id, state, gender, age_years, risk_score, claim_count,
       inpatient_claim_count, total_paid_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total_paid_amount DESC, patient_id ASC) AS rank
  FROM _patient WHERE high_cost_flag) WHERE rank <= 20""")

PROVIDER_TABLE_SQL = with_gold("""
SELECT batch_id, provider_id, provider_name, specialty, state, claim_count, unique_patient_count, total_paid_amount,
       average_paid_amount FROM _provider ORDER BY batch_id, total_paid_amount DESC, provider_id""")

LIST_PUBLISHED_BATCHES_SQL = with_gold("""
SELECT batch_id, CAST(row_number() OVER (ORDER BY batch_id DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT batch_id FROM _silver)""")

BRONZE_TO_SILVER_SQL = with_silver("SELECT * FROM _silver")

SILVER_AUDIT_SQL = with_silver(f"""
SELECT r.batch_id, r.n AS input_claim_rows, r.n - coalesce(k.n, 0) AS duplicate_claim_rows_removed,
  coalesce(k.q, 0) AS invalid_claim_rows_quarantined, coalesce(k.imp, 0) AS missing_diagnosis_imputed,
  CASE WHEN c.passed THEN coalesce(k.n, 0) - coalesce(k.q, 0) ELSE 0 END AS silver_claim_rows_published,
  coalesce(c.unknown_patient_count, 0) AS unknown_patient_count, coalesce(c.unknown_provider_count, 0) AS unknown_provider_count
FROM (SELECT batch_id, count(*) AS n FROM claims GROUP BY batch_id) r
LEFT JOIN (SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE _neg OR _inv) AS q,
                  count(*) FILTER (WHERE NOT (_neg OR _inv) AND {blank('diagnosis_code')}) AS imp
           FROM _tagged GROUP BY batch_id) k USING (batch_id)
LEFT JOIN _checks c USING (batch_id)""")

QUARANTINE_CLAIMS_SQL = with_silver(f"""
SELECT batch_id, claim_id, paid_amount, service_date, discharge_date, diagnosis_code, _reason AS quarantine_reason,
       {NOW_SQL} AS quarantined_at_utc
FROM _tagged WHERE _neg OR _inv""")

QUARANTINE_REASON_COUNTS_SQL = with_silver("""
SELECT batch_id, _reason AS quarantine_reason, count(*) AS claim_count,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid_amount
FROM _tagged WHERE _neg OR _inv GROUP BY batch_id, _reason""")

IMPUTE_MISSING_DIAGNOSIS_SQL = with_silver(f"""
SELECT batch_id, count(*) AS valid_rows, count(*) FILTER (WHERE {blank('diagnosis_code')}) AS imputed_rows
FROM _valid GROUP BY batch_id""")

REFERENCE_INTEGRITY_CHECK_SQL = with_silver("SELECT * FROM _checks")

_VIEW_COLS = ("claim_id, batch_id, patient_id, provider_id, claim_type, service_date, diagnosis_code, billed_amount, "
              "paid_amount, claim_status")

DEDUP_CLAIMS_KEEP_FIRST_SQL = f"WITH {ORDERED},\n{KEPT}\nSELECT {_VIEW_COLS} FROM _kept"

DEDUP_CLAIMS_EARLIEST_SQL = f"""WITH {ORDERED}
SELECT {_VIEW_COLS}, ingestion_timestamp_utc FROM _ordered
QUALIFY row_number() OVER (PARTITION BY batch_id, claim_id ORDER BY ingestion_timestamp_utc ASC NULLS LAST, _pos) = 1"""

COERCE_AND_NORMALIZE_CLAIMS_SQL = f"""
SELECT claim_id, batch_id, lower({strip('claim_type')}) AS claim_type, lower({strip('claim_status')}) AS claim_status,
  {money('billed_amount')} AS billed_amount, {money('allowed_amount')} AS allowed_amount, {money('paid_amount')} AS paid_amount
FROM claims"""

CLAIM_RULE_FLAGS_SQL = f"""
SELECT claim_id, batch_id, coalesce(paid_amount < 0, false) AS negative_paid,
  coalesce(discharge_date < service_date, false) AS invalid_discharge,
  diagnosis_code IS NULL AS missing_diagnosis_null, {blank('diagnosis_code')} AS missing_diagnosis_blank
FROM claims"""

_PROFILE = """_wide AS (
  SELECT batch_id,
    count(*) FILTER (WHERE diagnosis_code IS NULL) AS missing_diagnosis_code,
    count(*) FILTER (WHERE paid_amount < 0) AS negative_paid_amount,
    count(*) FILTER (WHERE discharge_date < service_date) AS invalid_discharge_date,
    count(*) FILTER (WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)) AS unknown_patient_id,
    count(*) FILTER (WHERE provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)) AS unknown_provider_id
  FROM claims GROUP BY batch_id),
_dups AS (SELECT batch_id, sum(n - 1) AS duplicate_claim_rows
          FROM (SELECT batch_id, count(*) AS n FROM (SELECT batch_id, claims AS _row FROM claims) GROUP BY batch_id, _row)
          GROUP BY batch_id),
_profile AS (
  SELECT batch_id, quality_check, CAST(observed_count AS BIGINT) AS observed_count FROM (
    SELECT w.*, coalesce(d.duplicate_claim_rows, 0) AS duplicate_claim_rows FROM _wide w LEFT JOIN _dups d USING (batch_id))
  UNPIVOT (observed_count FOR quality_check IN (missing_diagnosis_code, negative_paid_amount, invalid_discharge_date,
           duplicate_claim_rows, unknown_patient_id, unknown_provider_id)))"""

_RECONCILE = """_expected AS (
  SELECT batch_id, quality_check, CAST(expected_count AS BIGINT) AS expected_count FROM (
    SELECT batch_id, expected_missing_diagnosis_code AS missing_diagnosis_code,
           expected_negative_paid_amount AS negative_paid_amount,
           expected_invalid_discharge_date AS invalid_discharge_date,
           expected_duplicate_claim_rows AS duplicate_claim_rows FROM batch_manifests)
  UNPIVOT (expected_count FOR quality_check IN (missing_diagnosis_code, negative_paid_amount, invalid_discharge_date,
           duplicate_claim_rows))),
_reconcile AS (
  SELECT e.batch_id, e.quality_check, e.expected_count, coalesce(p.observed_count, 0) AS observed_count,
         e.expected_count = coalesce(p.observed_count, 0) AS matches_expected
  FROM _expected e LEFT JOIN _profile p USING (batch_id, quality_check)),
_gate AS (
  SELECT w.batch_id, coalesce(r.ok, false) AS all_expected_match,
         CAST(w.unknown_patient_id AS BIGINT) AS unknown_patient_rows, CAST(w.unknown_provider_id AS BIGINT) AS unknown_provider_rows,
         coalesce(r.ok, false) AND w.unknown_patient_id = 0 AND w.unknown_provider_id = 0 AS quality_gate_passed
  FROM _wide w LEFT JOIN (SELECT batch_id, bool_and(matches_expected) AS ok FROM _reconcile GROUP BY batch_id) r USING (batch_id))"""

QUALITY_PROFILE_SQL = f"WITH {_PROFILE}\nSELECT * FROM _profile"
RECONCILE_EXPECTED_ISSUES_SQL = f"WITH {_PROFILE},\n{_RECONCILE}\nSELECT * FROM _reconcile"
QUALITY_GATE_SQL = f"WITH {_PROFILE},\n{_RECONCILE}\nSELECT * FROM _gate"
QUALITY_REPORT_SQL = f"""WITH {_PROFILE},\n{_RECONCILE}
SELECT p.batch_id,
  list_aggr(list_transform(string_split(p.quality_check, '_'), lambda x: upper(x[1]) || lower(x[2:])), 'string_agg', ' ') AS quality_check_label,
  p.observed_count, g.quality_gate_passed
FROM _profile p LEFT JOIN _gate g USING (batch_id)"""

PROFILE_RAW_BATCHES_SQL = f"""WITH {_PROFILE},\n{_RECONCILE}
SELECT w.batch_id, CAST(w.missing_diagnosis_code AS BIGINT) AS missing_diagnosis_code,
  CAST(w.negative_paid_amount AS BIGINT) AS negative_paid_amount, CAST(w.invalid_discharge_date AS BIGINT) AS invalid_discharge_date,
  CAST(coalesce(d.duplicate_claim_rows, 0) AS BIGINT) AS duplicate_claim_rows,
  CAST(w.unknown_patient_id AS BIGINT) AS unknown_patient_id, CAST(w.unknown_provider_id AS BIGINT) AS unknown_provider_id,
  g.quality_gate_passed
FROM _wide w LEFT JOIN _dups d USING (batch_id) LEFT JOIN _gate g USING (batch_id)"""

_COUNTS = """_counts AS (
  SELECT batch_id, 'claims' AS table_name, count(*) AS row_count FROM claims GROUP BY batch_id
  UNION ALL SELECT batch_id, 'patients', count(*) FROM patients GROUP BY batch_id
  UNION ALL SELECT batch_id, 'providers', count(*) FROM providers GROUP BY batch_id)"""

LAYER_ROW_COUNTS_SQL = f"WITH {_COUNTS}\nSELECT * FROM _counts"

MANIFEST_COUNT_RECONCILIATION_SQL = f"""WITH {_COUNTS},
_ids AS (SELECT batch_id FROM batch_manifests UNION SELECT batch_id FROM claims UNION SELECT batch_id FROM patients
         UNION SELECT batch_id FROM providers),
_grid AS (SELECT batch_id, unnest(['claims', 'patients', 'providers']) AS table_name FROM _ids),
_declared AS (
  SELECT batch_id, 'claims' AS table_name, claims_rows_including_duplicates AS declared_rows FROM batch_manifests
  UNION ALL SELECT batch_id, 'patients', patients_rows FROM batch_manifests
  UNION ALL SELECT batch_id, 'providers', providers_rows FROM batch_manifests)
SELECT g.batch_id, g.table_name, CAST(d.declared_rows AS BIGINT) AS declared_rows,
       CAST(coalesce(c.row_count, 0) AS BIGINT) AS delivered_rows,
       coalesce(d.declared_rows = coalesce(c.row_count, 0), false) AS matches
FROM _grid g LEFT JOIN _declared d USING (batch_id, table_name) LEFT JOIN _counts c USING (batch_id, table_name)"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT batch_id, CAST(sum(n) AS BIGINT) AS total_rows, CAST(sum(n - 1) AS BIGINT) AS duplicate_claim_rows
FROM (SELECT batch_id, count(*) AS n FROM (SELECT batch_id, claims AS _row FROM claims) GROUP BY batch_id, _row)
GROUP BY batch_id"""

DUPLICATE_CLAIM_KEYS_SQL = """
SELECT batch_id, CAST(sum(n - 1) AS BIGINT) AS duplicate_key_rows, count(*) FILTER (WHERE n > 1) AS repeated_claim_ids
FROM (SELECT batch_id, claim_id, count(*) AS n FROM claims GROUP BY batch_id, claim_id) GROUP BY batch_id"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'patients' AS table_name, patient_id AS id, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM patients q WHERE q.patient_id = p.patient_id)) AS distinct_versions,
       count(DISTINCT batch_id) AS batch_count
FROM patients p GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'providers', provider_id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM providers q WHERE q.provider_id = p.provider_id)),
       count(DISTINCT batch_id)
FROM providers p GROUP BY provider_id HAVING count(*) > 1"""

ORPHAN_CLAIMS_SQL = """
SELECT claim_id, batch_id, patient_id, provider_id, unknown_patient, unknown_provider FROM (
  SELECT *, patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS unknown_patient,
         provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL) AS unknown_provider
  FROM claims) WHERE unknown_patient OR unknown_provider"""

CURRENT_PATIENTS_SQL = f"""WITH {CURRENT_PATIENTS}
SELECT c.patient_id, c.date_of_birth, c.gender, c.state, c.enrollment_start_date, c.risk_score, c.batch_id, v.versions
FROM _cur_pat c JOIN (SELECT patient_id, count(DISTINCT batch_id) AS versions FROM patients GROUP BY patient_id) v USING (patient_id)"""

CURRENT_PROVIDERS_SQL = f"""WITH {CURRENT_PROVIDERS}
SELECT c.provider_id, c.provider_name, c.specialty, c.state, c.synthetic_npi, c.batch_id, v.versions
FROM _cur_prov c JOIN (SELECT provider_id, count(DISTINCT batch_id) AS versions FROM providers GROUP BY provider_id) v USING (provider_id)"""

AGE_CALENDAR = f"""CAST(date_diff('year', date_of_birth, {AS_OF_SQL})
       - CASE WHEN (month({AS_OF_SQL}), day({AS_OF_SQL})) < (month(date_of_birth), day(date_of_birth))
                   AND NOT (day({AS_OF_SQL}) = day(last_day({AS_OF_SQL})) AND day(date_of_birth) = day(last_day(date_of_birth))
                            AND month({AS_OF_SQL}) = month(date_of_birth))
              THEN 1 ELSE 0 END AS BIGINT)"""

PATIENT_AGE_YEARS_SQL = f"""WITH {CURRENT_PATIENTS}
SELECT patient_id, date_of_birth, CAST(floor(({AS_OF_SQL} - date_of_birth) / 365) AS BIGINT) AS age_days365,
  {AGE_CALENDAR} AS age_calendar
FROM _cur_pat"""

_CURRENT = """_current AS (SELECT * FROM _silver QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_id DESC) = 1)"""

CUMULATIVE_SILVER_CLAIMS_SQL = with_silver(f""", {_CURRENT}
SELECT claim_id, batch_id, patient_id, provider_id, claim_type, service_date, diagnosis_code, billed_amount, paid_amount,
       claim_status, length_of_stay_days FROM _current""").replace("\n, _current", ",\n_current")

CUMULATIVE_MONTHLY_COST_UTILIZATION_SQL = with_silver(f""", {_CURRENT}
SELECT service_year, service_month,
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
FROM _current GROUP BY service_year, service_month""").replace("\n, _current", ",\n_current")

CROSS_BATCH_RESUBMISSIONS_SQL = f"""WITH {ORDERED},\n{KEPT}
SELECT claim_id, count(DISTINCT batch_id) AS batch_count, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
  arg_min_null(lower({strip('claim_status')}), batch_id) AS first_status, arg_max_null(lower({strip('claim_status')}), batch_id) AS last_status,
  arg_min_null(CASE WHEN isnan(paid_amount) THEN NULL ELSE paid_amount END, batch_id) AS first_paid_amount,
  arg_max_null(CASE WHEN isnan(paid_amount) THEN NULL ELSE paid_amount END, batch_id) AS last_paid_amount
FROM _kept GROUP BY claim_id HAVING count(DISTINCT batch_id) >= 2"""

LATE_CLAIM_RESTATEMENTS_SQL = with_silver("""
, _prev AS (
  SELECT m.batch_id, CAST(max(o.created_at_utc) AS DATE) AS prev_date
  FROM batch_manifests m JOIN batch_manifests o ON o.source_system = m.source_system AND o.created_at_utc < m.created_at_utc
  GROUP BY m.batch_id)
SELECT s.batch_id, s.service_year, s.service_month, count(*) AS late_claim_count, CAST(sum(s.paid_amount) AS DOUBLE) AS late_paid_amount
FROM _silver s JOIN _prev p USING (batch_id) WHERE s.service_date < p.prev_date
GROUP BY s.batch_id, s.service_year, s.service_month""").replace("\n, _prev", ",\n_prev")

CLEAN_CLAIM_ROWS_SQL = """
SELECT batch_id, claim_id FROM claims GROUP BY batch_id, claim_id
HAVING count(*) = 1 AND bool_and(diagnosis_code IS NOT NULL) AND bool_and(coalesce(paid_amount >= 0 OR isnan(paid_amount), true))
   AND bool_and(coalesce(discharge_date >= service_date, true))"""

LENIENT_BRONZE_TO_SILVER_SQL = f"""WITH {ORDERED},
_early AS (SELECT * FROM _ordered QUALIFY row_number() OVER (PARTITION BY batch_id, claim_id
           ORDER BY ingestion_timestamp_utc ASC NULLS LAST, _pos) = 1)
SELECT * EXCLUDE (_pos) REPLACE (
    coalesce(diagnosis_code, 'UNKNOWN') AS diagnosis_code,
    coalesce(diagnosis_description, 'Diagnosis unavailable in source') AS diagnosis_description),
  CAST(year(service_date) AS INTEGER) AS service_year, CAST(month(service_date) AS INTEGER) AS service_month,
  CASE WHEN admission_date IS NOT NULL AND discharge_date IS NOT NULL THEN CAST(discharge_date - admission_date AS BIGINT) END
    AS length_of_stay_days
FROM _early WHERE NOT (coalesce(paid_amount < 0, false) OR coalesce(discharge_date < service_date, false))"""

PROVIDER_CONCENTRATION_SQL = with_gold(f"""
, _r AS (SELECT batch_id, provider_id, CAST(total_paid_amount AS DECIMAL(18,2)) AS paid,
                row_number() OVER (PARTITION BY batch_id ORDER BY total_paid_amount DESC, provider_id) AS rk
         FROM _provider),
_t AS (SELECT batch_id, count(*) AS provider_count, coalesce(sum(paid), 0) AS total_paid,
              sum(paid) FILTER (WHERE rk = 1) AS top1, sum(paid) FILTER (WHERE rk <= 10) AS topk,
              max(provider_id) FILTER (WHERE rk = 1) AS largest_provider_id
       FROM _r GROUP BY batch_id)
SELECT batch_id, provider_count, largest_provider_id,
       {ratio('top1 * 100', 'total_paid', 2)} AS largest_provider_share_pct,
       {ratio('topk * 100', 'total_paid', 2)} AS top10_share_pct
FROM _t""").replace("\n, _r AS", ",\n_r AS")


def with_current(select: str) -> str:
    """A full statement over ``_current``: one row per claim, from its latest batch.
    ``select`` may begin with a comma and further named parts."""
    return f"WITH {SILVER_CTES},\n{_CURRENT},\n{CURRENT_PATIENTS},\n{CURRENT_PROVIDERS}{select}"


CURRENT_CLAIMS_STORE_SQL = with_current(""",
_batch AS (SELECT DISTINCT batch_id FROM _silver),
_asof AS (SELECT b.batch_id AS merged, s.* FROM _batch b JOIN _silver s ON s.batch_id <= b.batch_id
          QUALIFY row_number() OVER (PARTITION BY b.batch_id, s.claim_id ORDER BY s.batch_id DESC) = 1),
_first AS (SELECT claim_id, min(batch_id) AS batch_id FROM _silver GROUP BY claim_id)
SELECT b.batch_id, row_number() OVER (ORDER BY b.batch_id) AS version,
  (SELECT count(*) FROM _first f WHERE f.batch_id = b.batch_id) AS inserted_claims,
  (SELECT count(*) FROM _silver s WHERE s.batch_id = b.batch_id)
    - (SELECT count(*) FROM _first f WHERE f.batch_id = b.batch_id) AS replaced_claims,
  (SELECT count(*) FROM _asof a WHERE a.merged = b.batch_id) AS current_claims,
  (SELECT CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) FROM _asof a WHERE a.merged = b.batch_id) AS current_paid_amount
FROM _batch b""")

INPATIENT_READMISSIONS_SQL = with_current(""",
_period AS (SELECT *, max(discharge_date) OVER (PARTITION BY patient_id ORDER BY admission_date, discharge_date, claim_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _ended
             FROM _current WHERE claim_type = 'inpatient' AND discharge_date >= admission_date),
_numbered AS (SELECT *, sum(CASE WHEN _ended >= admission_date THEN 0 ELSE 1 END) OVER (
                     PARTITION BY patient_id ORDER BY admission_date, discharge_date, claim_id) AS _stay FROM _period),
_stays AS (SELECT patient_id, min(admission_date) AS admission_date, max(discharge_date) AS discharge_date, count(*) AS claim_count,
                  CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid_amount
           FROM _numbered GROUP BY patient_id, _stay),
_next AS (SELECT *, CAST(lead(admission_date) OVER (PARTITION BY patient_id ORDER BY admission_date) - discharge_date AS BIGINT)
                 AS days_to_next_admission FROM _stays)
SELECT *, coalesce(days_to_next_admission <= 30, false) AS readmitted_within_30_days FROM _next""")

MEMBER_MONTH_COST_SQL = with_current(""",
_month AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(service_date)), date_trunc('month', max(service_date)),
                                               INTERVAL 1 MONTH)) AS DATE) AS m FROM _current),
_paid AS (SELECT CAST(date_trunc('month', c.service_date) AS DATE) AS m,
                 sum(paid_amount) FILTER (WHERE c.service_date >= p.enrollment_start_date) AS covered,
                 sum(paid_amount) FILTER (WHERE coalesce(c.service_date < p.enrollment_start_date, true)) AS uncovered
          FROM _current c LEFT JOIN _cur_pat p USING (patient_id) WHERE c.service_date IS NOT NULL GROUP BY 1),
_cost AS (SELECT m, (SELECT count(*) FROM _cur_pat p WHERE p.enrollment_start_date <= last_day(m)) AS member_count,
                 CAST(coalesce(covered, 0) AS DOUBLE) AS covered_paid_amount, CAST(coalesce(uncovered, 0) AS DOUBLE) AS uncovered_paid_amount
          FROM _month LEFT JOIN _paid USING (m))
SELECT CAST(year(m) AS INTEGER) AS service_year, CAST(month(m) AS INTEGER) AS service_month, member_count, covered_paid_amount,
       uncovered_paid_amount, CASE WHEN member_count > 0 THEN covered_paid_amount / member_count END AS paid_per_member
FROM _cost""")

PROVIDER_COST_INDEX_SQL = with_current(""",
_claim AS (SELECT *, CAST(sum(paid_amount) OVER (PARTITION BY claim_type, diagnosis_code) AS DOUBLE)
                      / count(*) OVER (PARTITION BY claim_type, diagnosis_code) AS _usual
            FROM _current WHERE paid_amount IS NOT NULL),
_total AS (SELECT provider_id, count(*) AS claim_count, CAST(sum(paid_amount) AS DOUBLE) AS total_paid_amount, sum(_usual) AS expected_paid_amount
           FROM _claim GROUP BY provider_id)
SELECT provider_id, provider_name, specialty, claim_count, total_paid_amount, expected_paid_amount,
       CASE WHEN expected_paid_amount <> 0 THEN total_paid_amount / expected_paid_amount END AS cost_index
FROM _total LEFT JOIN _cur_prov USING (provider_id)""")

REPEATED_SERVICE_BILLING_SQL = with_current("""
SELECT patient_id, service_date, procedure_code, count(*) AS claim_count, count(DISTINCT provider_id) AS provider_count,
       CAST(coalesce(sum(paid_amount), 0) AS DOUBLE) AS total_paid_amount,
       CAST(coalesce(sum(paid_amount) - max(paid_amount), 0) AS DOUBLE) AS repeated_paid_amount
FROM _current WHERE service_date IS NOT NULL GROUP BY patient_id, service_date, procedure_code HAVING count(*) >= 2""")

BATCH_DRIFT_SQL = f"""WITH _value AS (
{" UNION ALL ".join(f"SELECT batch_id, '{c}' AS column_name, coalesce(lower({strip(c)}), '') AS v FROM claims" for c in MAKE_UP)}),
_share AS (SELECT batch_id, column_name, v, count(*) / sum(count(*)) OVER (PARTITION BY batch_id, column_name) AS share
           FROM _value GROUP BY batch_id, column_name, v),
_pair AS (SELECT * FROM (SELECT batch_id, lag(batch_id) OVER (PARTITION BY source_system ORDER BY batch_id) AS previous_batch_id
                         FROM batch_manifests WHERE batch_id IN (SELECT batch_id FROM claims)) WHERE previous_batch_id IS NOT NULL),
_both AS (SELECT p.batch_id, column_name, previous_batch_id, v, share FROM _pair p JOIN _share USING (batch_id)
          UNION ALL SELECT p.batch_id, column_name, previous_batch_id, v, -share FROM _pair p JOIN _share s ON s.batch_id = previous_batch_id),
_apart AS (SELECT batch_id, column_name, previous_batch_id, v, abs(sum(share)) AS apart FROM _both GROUP BY ALL)
SELECT batch_id, column_name, previous_batch_id, sum(apart) / 2 AS drift FROM _apart GROUP BY ALL"""

RELEASE_HELD_BATCHES_SQL = f"""WITH {SILVER_CTES},
_held AS (SELECT *, nullif(concat_ws(';',
      CASE WHEN patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'unknown_patient_id' END,
      CASE WHEN provider_id IS NULL OR provider_id NOT IN (SELECT provider_id FROM providers WHERE provider_id IS NOT NULL)
           THEN 'unknown_provider_id' END), '') AS hold_reason
  FROM _valid WHERE batch_id IN (SELECT batch_id FROM _checks WHERE NOT passed))
SELECT batch_id, claim_id, patient_id, provider_id, claim_type, service_date,
       CASE WHEN {blank('diagnosis_code')} THEN 'UNKNOWN' ELSE diagnosis_code END AS diagnosis_code,
       paid_amount, claim_status, hold_reason, hold_reason IS NULL AS released
FROM _held"""

#: All columns but patient_key, which depends on a secret.
SHAREABLE_CLAIMS_SQL = with_current(f""",
_person AS (SELECT patient_id, {AGE_CALENDAR} AS age, nullif(upper({strip('gender')}), '') AS gender, nullif(upper({strip('state')}), '') AS state
            FROM _cur_pat WHERE patient_id IN (SELECT patient_id FROM _current)),
_group AS (SELECT patient_id, gender, state, CASE WHEN age >= 90 THEN '90+' WHEN age >= 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_group
           FROM _person),
_sized AS (SELECT *, count(*) OVER (PARTITION BY age_group, gender, state) >= 11 AS _shown FROM _group)
SELECT CASE WHEN _shown THEN age_group END AS age_group, CASE WHEN _shown THEN gender END AS gender, CASE WHEN _shown THEN state END AS state,
       CAST(year(service_date) AS INTEGER) AS service_year, claim_type, diagnosis_code, paid_amount
FROM _current LEFT JOIN _sized USING (patient_id)""")

_COMPARED = ("patient_id", "provider_id", "payer", "claim_type", "service_date", "admission_date", "discharge_date", "diagnosis_code",
             "diagnosis_description", "procedure_code", "billed_amount", "allowed_amount", "paid_amount", "claim_status", "place_of_service",
             "source_file_name", "ingestion_timestamp_utc", "service_year", "service_month", "length_of_stay_days")

COMPARE_SILVER_VERSIONS_SQL = f"""WITH _lenient AS (
  SELECT * REPLACE ({money('billed_amount')} AS billed_amount, {money('allowed_amount')} AS allowed_amount, {money('paid_amount')} AS paid_amount)
  FROM ({LENIENT_BRONZE_TO_SILVER_SQL})),
_strict AS ({BRONZE_TO_SILVER_SQL}),
_rows AS (SELECT coalesce(a.batch_id, b.batch_id) AS batch_id, coalesce(a.claim_id, b.claim_id) AS claim_id,
  CASE WHEN b.claim_id IS NULL THEN 'first' WHEN a.claim_id IS NULL THEN 'second' ELSE 'both' END AS found_in,
  concat_ws(';', {", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}) AS changed,
  a.paid_amount AS first_paid_amount, b.paid_amount AS second_paid_amount
  FROM _strict a FULL JOIN _lenient b ON a.batch_id = b.batch_id AND a.claim_id = b.claim_id)
SELECT batch_id, claim_id, found_in, CASE WHEN found_in = 'both' THEN changed END AS changed_columns, first_paid_amount, second_paid_amount
FROM _rows WHERE found_in <> 'both' OR changed <> ''"""

WITHDRAW_FAILED_BATCHES_SQL = with_current(f""",
_failed AS (SELECT batch_id FROM ({QUALITY_GATE_SQL}) WHERE NOT quality_gate_passed),
_stay AS (SELECT * FROM _silver WHERE batch_id NOT IN (SELECT batch_id FROM _failed)
          QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_id DESC) = 1)
SELECT c.claim_id, c.batch_id AS withdrawn_batch_id, c.paid_amount AS withdrawn_paid_amount, s.batch_id AS restored_batch_id,
       s.paid_amount AS restored_paid_amount
FROM _current c LEFT JOIN _stay s USING (claim_id) WHERE c.batch_id IN (SELECT batch_id FROM _failed)""")

UNPAID_CLAIMS_ESTIMATE_SQL = f"""WITH {SILVER_CTES},
_batch AS (SELECT batch_id, source_system, CAST(created_at_utc AS DATE) AS landed, row_number() OVER (PARTITION BY source_system ORDER BY batch_id) AS n
           FROM batch_manifests WHERE batch_id IN (SELECT batch_id FROM _silver)),
_version AS (SELECT source_system, n, claim_id, coalesce(paid_amount, 0) AS paid,
                    (SELECT min(b.n) FROM _batch b WHERE b.source_system = v.source_system AND b.landed > s.service_date) AS period
             FROM _silver s JOIN _batch v USING (batch_id)),
_stood AS (SELECT v.source_system, v.period, b.n, v.paid FROM _version v JOIN _batch b ON b.source_system = v.source_system AND b.n >= v.n
           QUALIFY row_number() OVER (PARTITION BY v.source_system, v.claim_id, b.n ORDER BY v.n DESC) = 1),
_paid AS (SELECT p.batch_id, p.source_system, p.n AS p, b.n, coalesce(sum(s.paid), 0) AS paid
          FROM _batch p JOIN _batch b ON b.source_system = p.source_system AND b.n >= p.n
          LEFT JOIN _stood s ON s.source_system = p.source_system AND s.period = p.n AND s.n = b.n GROUP BY ALL),
_growth AS (SELECT x.n - x.p AS a, CASE WHEN sum(x.paid) = 0 THEN 1 ELSE CAST(sum(y.paid) AS DOUBLE) / CAST(sum(x.paid) AS DOUBLE) END AS growth
            FROM _paid x JOIN _paid y ON y.batch_id = x.batch_id AND y.n = x.n + 1 GROUP BY ALL),
_last AS (SELECT batch_id, source_system, n - p AS age, CAST(paid AS DOUBLE) AS paid FROM _paid
          QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY n DESC) = 1),
_expected AS (SELECT *, paid * coalesce((SELECT product(growth) FROM _growth WHERE a >= age), 1) AS expected FROM _last)
SELECT batch_id, source_system, round(paid, 2) AS paid_to_date, round(expected, 2) AS expected_paid_amount, round(expected - paid, 2) AS unpaid_amount
FROM _expected"""
