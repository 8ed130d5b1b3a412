"""Runnable jobs: each takes a session and a folder of raw extracts.

Every function reads the four extracts (``<folder>/src_*.parquet``), loads
them and returns the requested table as a lazy DataFrame; nothing is
collected.  These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import accruals as AC
from carelake.operators import approx as A
from carelake.operators import change_points as CP
from carelake.operators import communities as CM
from carelake.operators import forecast as FC
from carelake.operators import integrity as I
from carelake.operators import mart as M
from carelake.operators import matching as MT
from carelake.operators import models as ML
from carelake.operators import pathway_mining as PM
from carelake.operators import pathways as P
from carelake.operators import periods as PD
from carelake.operators import quality as Q
from carelake.operators import utilization as U
from carelake.operators import registry as RG
from carelake.operators import reports as R
from carelake.operators import survival as SV
from carelake.operators import training as TR
from carelake.plans import build as B
from carelake.plans import context as C
from carelake.plans import deidentify as D
from carelake.plans import load as LD
from carelake.plans import refresh as RF
from carelake.plans import relink as RL
from carelake.plans import sql_steps as SQ
from carelake.session import scratch_path, stored
from carelake.sources import loading, storage


# ---- loading -------------------------------------------------------------

def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Store the loaded tables and the rejected rows; per source table, the rows read, superseded, rejected and loaded."""
    return LD.store_sources(C.raw_sources(spark, folder), scratch_path(spark, "sources"))


# ---- mart tables -----------------------------------------------------------

def dim_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Patient dimension with age on the as-of date."""
    return M.dim_patient(C.loaded(spark, folder).patients)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar from the first admission to the last discharge."""
    return M.dim_date(C.loaded(spark, folder).encounters)


def encounter_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest admission date and latest discharge date."""
    return M.encounter_date_bounds(C.loaded(spark, folder).encounters)


def fact_encounter(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter fact joined to claims."""
    src = C.loaded(spark, folder)
    return M.fact_encounter(src.encounters, src.claims)


def fact_lab_order(spark: SparkSession, folder: str) -> DataFrame:
    """Lab order fact with the abnormal flag."""
    return M.fact_lab_order(C.loaded(spark, folder).lab_orders)


def mart_readmission_30d(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmission flag per fact row."""
    return C.mart(spark, folder).mart_readmission_30d


def mart_patient_journey(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient journey summary."""
    return C.mart(spark, folder).mart_patient_journey


def encounter_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient encounter totals."""
    return M.encounter_rollup(C.mart(spark, folder).fact_encounter)


def lab_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient lab order counts."""
    return M.lab_rollup(C.mart(spark, folder).fact_lab_order)


def readmission_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-patient readmission summary."""
    return M.readmission_rollup(C.mart(spark, folder).mart_readmission_30d)


# ---- reports -----------------------------------------------------------------

def readmission_by_service_line(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmission rate by service line, highest first."""
    return R.readmission_by_service_line(C.mart(spark, folder).mart_readmission_30d)


def readmission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters and readmissions per service line."""
    return R.readmission_summary(C.mart(spark, folder).mart_readmission_30d)


def monthly_volume_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters and allowed amount per admission month and service line."""
    m = C.mart(spark, folder)
    return R.monthly_volume_cost(m.fact_encounter, m.dim_date)


def high_utilizers(spark: SparkSession, folder: str) -> DataFrame:
    """All high-utilizer patients, costliest first."""
    return R.high_utilizers(C.mart(spark, folder).mart_patient_journey)


def top_high_utilizers(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 costliest high utilizers."""
    return R.top_high_utilizers(C.mart(spark, folder).mart_patient_journey)


def top_readmitted_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 costliest patients with a 30-day readmission."""
    return R.top_readmitted_by_cost(C.mart(spark, folder).mart_patient_journey)


# ---- quality -----------------------------------------------------------------

def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the four loaded sources and the six mart tables."""
    return Q.table_counts(*C.stored_mart(C.raw_sources(spark, folder)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every quality rule with its violation count, in build order."""
    return Q.quality_report(*C.stored_mart(C.raw_sources(spark, folder)))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Keys appearing in more than one raw row."""
    return I.key_violations(C.raw_sources(spark, folder))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per source column among current rows."""
    return I.null_violations(C.current(spark, folder))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows pointing at a patient or encounter that is not loaded."""
    raw = C.raw_sources(spark, folder)
    return I.orphan_references(loading.current_sources(raw), loading.loaded_sources(raw))


def lab_patient_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Lab orders whose patient differs from their encounter's."""
    return I.lab_patient_mismatch(C.loaded(spark, folder))


def claim_patient_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose patient differs from the billed encounter's."""
    return I.claim_patient_mismatch(C.loaded(spark, folder))


def negative_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters discharged before admission."""
    return I.negative_stays(C.loaded(spark, folder).encounters)


def encounters_without_claim(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded encounters with no loaded claim."""
    return I.encounters_without_claim(C.loaded(spark, folder))


def overlapping_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a patient's encounters with overlapping intervals."""
    raw = C.raw_sources(spark, folder)
    return I.overlapping_encounters(loading.loaded_sources(raw).encounters, C.hot_patients(raw))


def visits_after_death(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters admitted after the patient's recorded death."""
    return I.visits_after_death(C.loaded(spark, folder).encounters)


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters billed by more than one claim."""
    return I.duplicate_claims(C.loaded(spark, folder).claims)


def registration_after_first_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Patients registered after their first encounter."""
    return I.registration_after_first_visit(C.loaded(spark, folder))


def category_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored spellings of the categorical columns."""
    return I.category_value_profile(C.current(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arriving rows per table and extraction month."""
    raw = C.raw_sources(spark, folder)
    return I.late_arrivals(raw, loading.current_sources(raw))


def in_care_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters whose latest row has no discharge yet."""
    return I.in_care_encounters(C.current(spark, folder))


# ---- readmission and utilization analytics ----------------------------------------

def readmission_by_risk_segment(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmission rate by risk segment."""
    m = C.mart(spark, folder)
    return U.readmission_by_risk_segment(m.mart_readmission_30d, m.dim_patient)


def readmission_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmission rate by diagnosis code of the index encounter."""
    raw = C.raw_sources(spark, folder)
    src = loading.loaded_sources(raw)
    return U.readmission_by_diagnosis(C.mart_from_raw(raw).mart_readmission_30d, src.encounters)


def readmission_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmission rate by month of discharge."""
    return U.readmission_rate_by_month(C.mart(spark, folder).mart_readmission_30d)


def readmission_windows(spark: SparkSession, folder: str) -> DataFrame:
    """7, 30 and 90-day readmission counts per service line."""
    return U.readmission_windows(C.mart(spark, folder).mart_readmission_30d)


def gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Discharge-to-next-admission gaps in fixed buckets."""
    return U.gap_distribution(C.mart(spark, folder).mart_readmission_30d)


def claim_denial_by_payer(spark: SparkSession, folder: str) -> DataFrame:
    """Claim volume, denial rate and amounts per payer."""
    return U.claim_denial_by_payer(C.loaded(spark, folder).claims)


def cost_by_payer_month(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed amount per payer and admission month."""
    return U.cost_by_payer_month(C.loaded(spark, folder))


def abnormal_lab_rate_by_test(spark: SparkSession, folder: str) -> DataFrame:
    """Abnormal and critical results per lab test."""
    return U.abnormal_lab_rate_by_test(C.mart(spark, folder).fact_lab_order)


def lab_result_trends(spark: SparkSession, folder: str) -> DataFrame:
    """First and last result per patient and lab test."""
    return U.lab_result_trends(C.loaded(spark, folder).lab_orders)


def los_stats_by_service_line(spark: SparkSession, folder: str) -> DataFrame:
    """Stay statistics per service line and encounter type."""
    return U.los_stats_by_service_line(C.loaded(spark, folder).encounters)


def los_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Stays over three standard deviations above their type's mean."""
    return U.los_outliers(C.loaded(spark, folder).encounters)


def daily_inpatient_census(spark: SparkSession, folder: str) -> DataFrame:
    """Daily inpatient admissions, discharges and midnight census."""
    src = C.loaded(spark, folder)
    return U.daily_inpatient_census(M.dim_date(src.encounters), src.encounters)


def bed_days_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Inpatient bed days per month and service line."""
    return U.bed_days_by_month(C.loaded(spark, folder).encounters)


def monthly_active_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Active and new patients per admission month."""
    return U.monthly_active_patients(C.loaded(spark, folder).encounters)


def first_encounter_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return-visit retention by first-admission month."""
    return U.first_encounter_cohorts(C.loaded(spark, folder).encounters)


def weekly_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per calendar week by encounter type."""
    m = C.mart(spark, folder)
    return U.weekly_admissions(m.fact_encounter, m.dim_date)


def admissions_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions per weekday and hour by encounter type."""
    return U.admissions_by_weekday_hour(C.loaded(spark, folder).encounters)


def age_band_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization and cost by age band and risk segment."""
    return U.age_band_utilization(C.mart(spark, folder).mart_patient_journey)


def city_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Utilization per city with spellings unified."""
    return U.city_utilization(C.mart(spark, folder).mart_patient_journey)


def mortality_by_risk_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mortality rate per risk segment."""
    return U.mortality_by_risk_segment(C.mart(spark, folder).mart_patient_journey)


def lab_abnormality_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Share of abnormal lab results per patient."""
    return U.lab_abnormality_burden(C.mart(spark, folder).mart_patient_journey)


def service_line_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, cost, stay, denials, deaths and readmissions per service line."""
    m = C.mart(spark, folder)
    return U.service_line_outcomes(m.fact_encounter, m.mart_readmission_30d)


def patient_cost_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Cost rank and decile of every journey patient."""
    return U.patient_cost_deciles(C.mart(spark, folder).mart_patient_journey)


def cost_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cost held by the costliest patients."""
    return U.cost_concentration(C.mart(spark, folder).mart_patient_journey)


def payer_mix_by_service_line(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and amounts per payer within each service line."""
    src = C.loaded(spark, folder)
    return U.payer_mix_by_service_line(src.encounters, src.claims)


def readmission_by_discharge_disposition(spark: SparkSession, folder: str) -> DataFrame:
    """30-day readmission rate by how the index encounter ended."""
    return U.readmission_by_discharge_disposition(C.mart(spark, folder).mart_readmission_30d,
                                                  C.loaded(spark, folder).encounters)


def placeholder_patient_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw rows that name the placeholder patient, per table and month."""
    return I.placeholder_patient_share(C.raw_sources(spark, folder))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each patient's registry attributes with their validity."""
    return RG.patient_history(C.raw_sources(spark, folder).patients)


# ---- pathways ------------------------------------------------------------------------

def _encounters_and_hot(spark: SparkSession, folder: str):
    raw = C.raw_sources(spark, folder)
    return loading.loaded_sources(raw), C.hot_patients(raw)


def encounter_type_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between consecutive encounter types."""
    src, hot = _encounters_and_hot(spark, folder)
    return P.encounter_type_transitions(src.encounters, hot)


def encounter_type_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    """Long-run share of each encounter type."""
    src, hot = _encounters_and_hot(spark, folder)
    return P.encounter_type_steady_state(P.encounter_type_transitions(src.encounters, hot))


def care_pathway_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Most common first-three encounter type sequences."""
    return P.care_pathway_patterns(C.loaded(spark, folder).encounters)


def care_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters grouped into care episodes."""
    src, hot = _encounters_and_hot(spark, folder)
    return P.care_episodes(src.encounters, hot)


def emergency_revisit_72h(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency visits with another emergency visit within 72 hours."""
    src, hot = _encounters_and_hot(spark, folder)
    return P.emergency_revisit_72h(src.encounters, hot)


def emergency_to_inpatient(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency visits followed directly by an inpatient admission."""
    src, hot = _encounters_and_hot(spark, folder)
    return P.emergency_to_inpatient(src.encounters, hot=hot)


def time_to_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the first outpatient visit to the target diagnosis."""
    return P.time_to_diagnosis(C.loaded(spark, folder).encounters)


def patient_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered admissions, lab orders and discharges per patient."""
    raw = C.raw_sources(spark, folder)
    src = loading.loaded_sources(raw)
    hot = C.hot_patients(raw, lab_orders=True)
    return P.patient_timeline(src.encounters, src.lab_orders, hot)


# ---- approximate summaries ------------------------------------------------------------

def los_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate stay percentiles per encounter type."""
    return A.los_quantiles_approx(C.loaded(spark, folder).encounters)


def distinct_patients_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per month and service line."""
    return A.distinct_patients_approx(C.loaded(spark, folder).encounters)


def diagnosis_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnosis codes on at least 1% of encounters."""
    return A.diagnosis_heavy_hitters(C.loaded(spark, folder).encounters)


# ---- accruals and training rows -------------------------------------------------------------

def unreported_claims_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Reported and expected claim amounts per admission month."""
    raw = C.raw_sources(spark, folder)
    return AC.unreported_claims_estimate(raw.encounters, raw.claims)


def readmission_observed_expected(spark: SparkSession, folder: str) -> DataFrame:
    """Observed against expected 30-day readmissions per service line."""
    m = C.mart(spark, folder)
    return U.readmission_observed_expected(m.mart_readmission_30d, m.dim_patient)


def readmission_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each encounter's patient at discharge, and whether a readmission followed."""
    raw = C.raw_sources(spark, folder)
    return TR.readmission_training_table(raw, loading.loaded_sources(raw).encounters,
                                         C.mart_from_raw(raw).mart_readmission_30d, C.hot_patients(raw, lab_orders=True))


def readmission_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of discharged patients not yet readmitted, per service line and day."""
    return SV.readmission_survival(C.mart(spark, folder).mart_readmission_30d)


def readmission_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """How much each patient and visit trait speeds up readmission."""
    m = C.mart(spark, folder)
    return SV.readmission_hazards(m.mart_readmission_30d, m.dim_patient)


def matched_readmission_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Patients sent home with home health care, each with a comparable one; the groups' balance and rates are stored."""
    m = C.mart(spark, folder)
    stays = stored(MT.first_stays(C.loaded(spark, folder).encounters, m.dim_patient, m.mart_readmission_30d))
    root = scratch_path(spark, "matched-readmissions")
    pairs = storage.materialize(MT.matched_controls(stays), f"{root}/pairs")
    storage.materialize(MT.balance(stays, pairs), f"{root}/balance")
    return pairs


def distinct_patients_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patients of every quarter and year, answered from stored monthly summaries."""
    path = scratch_path(spark, "patient-sketches")
    return PD.quarters_and_years(storage.materialize(PD.patient_sketches(C.loaded(spark, folder).encounters), path))


def volume_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Levels of each service line's daily admissions and the days on which they changed."""
    return CP.volume_change_points(C.loaded(spark, folder).encounters)


def gapped_care_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of visits that at least 1 % of patients share, other visits allowed in between."""
    return PM.gapped_care_pathways(C.loaded(spark, folder).encounters)


def diagnosis_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of diagnoses that the same patients tend to have."""
    return CM.diagnosis_communities(stored(C.loaded(spark, folder).encounters.select("patient_id", "primary_diagnosis_code")))


def admission_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily admissions of each service line for four weeks, from what the extracts showed by then."""
    return FC.admission_forecast(C.raw_sources(spark, folder).encounters, RF.DEFAULT_CUTOFF)


def relink_lab_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lab orders filed under a wrong encounter, with the stay that fits; the repaired orders are stored."""
    raw = C.raw_sources(spark, folder)
    return RL.relink_lab_orders(raw.encounters, raw.lab_orders, scratch_path(spark, "relinked"),
                                C.hot_patients(raw, lab_orders=True))


# ---- models --------------------------------------------------------------------------------

def patient_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """K-means utilization segment of every journey patient."""
    return ML.patient_segments_kmeans(C.mart(spark, folder).mart_patient_journey)


def _readmission_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the readmission model, stored because fitting reads them many times."""
    raw = C.raw_sources(spark, folder)
    mart, encounters = C.mart_from_raw(raw), loading.loaded_sources(raw).encounters
    history = TR.readmission_training_table(raw, encounters, mart.mart_readmission_30d,
                                            C.hot_patients(raw, lab_orders=True))
    return stored(ML.readmission_features(mart, encounters, history))


def readmission_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Readmission probability of every encounter row."""
    return ML.readmission_risk_model(_readmission_features(spark, folder))


def readmission_risk_by_segment_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out calibration of the readmission model per risk segment."""
    return ML.readmission_risk_by_segment_calibration(_readmission_features(spark, folder))


def claim_denial_model(spark: SparkSession, folder: str) -> DataFrame:
    """Denial probability of every loaded claim."""
    return ML.claim_denial_model(C.loaded(spark, folder))


def length_of_stay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Stay length predicted at admission for every encounter."""
    raw = C.raw_sources(spark, folder)
    return ML.length_of_stay_model(loading.loaded_sources(raw), C.mart_from_raw(raw))


def high_utilizer_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of becoming a high utilizer in the next period."""
    return ML.high_utilizer_forecast(C.loaded(spark, folder))


# ---- end-to-end jobs ------------------------------------------------------------------------
# Each writes under a fresh folder below the session's shared checkpoint
# directory (``spark.checkpoint.dir``); production callers pass their own roots
# to the functions in ``carelake.plans``.

def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Full build; fails naming the first failing quality rule."""
    return B.build_mart(spark, folder, scratch_path(spark, "mart"))


def publish_repaired_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside the rows that break the quality rules, then build and publish the rest."""
    return B.publish_repaired_mart(spark, folder, scratch_path(spark, "mart"))


def run_sql_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency use per risk segment, as stored SQL steps over the latest build."""
    return SQ.run_sql_steps(spark, folder, scratch_path(spark, "mart"))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three CSV reports, building the mart first if needed."""
    return B.export_reports(spark, folder, scratch_path(spark, "mart"),
                            scratch_path(spark, "reports"))


def mart_sql_session(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ten mart tables as views and answer an ad-hoc question."""
    root = scratch_path(spark, "mart")
    B.mart_sql_session(spark, root, B.usable_build(spark, folder, root))
    return spark.sql(B.EXAMPLE_SESSION_SQL)


def journey_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Journey as it stood at the default past extraction time."""
    return RF.journey_as_of(spark, folder)


def journey_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the journey report that changed between two extraction times."""
    return RF.journey_changes(spark, folder)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Journey after merging rows extracted after the cutoff into the mart."""
    return RF.incremental_refresh(spark, folder, scratch_path(spark, "refresh"))


def merge_source_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter extract upserted batch by batch into a keyed table."""
    return RF.merge_source_batches(spark, folder, scratch_path(spark, "encounters_current"))


def deidentified_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write de-identified copies of the four loaded tables; returns their row counts and folders.

    The secret behind the pseudonyms is drawn anew and forgotten, so nobody can reverse them;
    callers that need stable pseudonyms pass their own to :func:`carelake.plans.deidentify.deidentified_extract`.
    """
    root = scratch_path(spark, "deidentified")
    copies = D.deidentified_extract(C.stored_loaded(C.raw_sources(spark, folder)), secret=secrets.token_hex(32))
    rows = [(name, storage.materialize(df, f"{root}/{name}").count(), f"{root}/{name}") for name, df in copies.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, folder string")
