"""A shareable stand-in of the loaded sources: pseudonymous ids, shifted dates.

Every id is replaced by a keyed hash with the same prefix, so joins between
the tables still match.  Each patient gets one date shift (in whole days,
from a keyed hash), applied to all of that patient's dates and times; rows
of one encounter (its labs and claims) follow the encounter's patient, so
stay lengths, order offsets and gaps between visits are unchanged.  Free
text that could identify a person is replaced: cities by keyed hashes, and
diagnoses by their category, or by ``other`` where they name none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.extracts import SourceTables

MAX_SHIFT_DAYS = 180


def _pseudonym(col: str, prefix: str, secret: str):
    digest = F.sha2(F.concat_ws("|", F.lit(secret), F.col(col)), 256)
    return F.concat(F.lit(prefix), F.upper(digest))


def _diagnosis(code: str):
    category = F.regexp_extract(F.upper(F.trim(code)), r"^([A-Z][0-9][0-9A-Z])(?![0-9A-Z])", 1)
    return F.when(F.col(code).isNotNull(), F.when(category != "", category).otherwise("other"))


def _shift(secret: str, patient_col: str = "patient_id"):
    h = F.xxhash64(F.lit(secret), F.col(patient_col))
    return (F.abs(h) % (2 * MAX_SHIFT_DAYS + 1) - MAX_SHIFT_DAYS).cast("int")


def _ts(col: str):
    return F.timestamp_add("DAY", F.col("_shift"), F.col(col))


def deidentified_extract(loaded: SourceTables, secret: str) -> SourceTables:
    """Pseudonymized, date-shifted copies of the four loaded tables.

    Whoever knows ``secret`` can recompute the pseudonyms, so it must be long, random and kept apart
    from the copies.
    """
    patients = (loaded.patients.withColumn("_shift", _shift(secret))
                .select(_pseudonym("patient_id", "PAT-", secret).alias("patient_id"),
                        F.date_add("birth_date", F.col("_shift")).alias("birth_date"), "sex",
                        F.sha2(F.concat_ws("|", F.lit(secret), F.lower(F.trim("city"))), 256).alias("city"),
                        "risk_segment",
                        F.date_add("registered_date", F.col("_shift")).alias("registered_date")))
    enc_shift = loaded.encounters.select("encounter_id", _shift(secret).alias("_shift"))
    encounters = (loaded.encounters.withColumn("_shift", _shift(secret))
                  .select(_pseudonym("encounter_id", "ENC-", secret).alias("encounter_id"),
                          _pseudonym("patient_id", "PAT-", secret).alias("patient_id"),
                          "encounter_type", "service_line",
                          _ts("admit_datetime").alias("admit_datetime"),
                          _ts("discharge_datetime").alias("discharge_datetime"),
                          _diagnosis("primary_diagnosis_code").alias("primary_diagnosis_code"), "discharge_disposition"))

    def by_encounter(df: DataFrame) -> DataFrame:
        # Encounter-scoped rows shift with their encounter's patient.
        return (df.join(enc_shift, "encounter_id", "left")
                .withColumn("_shift", F.coalesce("_shift", _shift(secret))))

    labs = (by_encounter(loaded.lab_orders)
            .select(_pseudonym("lab_order_id", "LAB-", secret).alias("lab_order_id"),
                    _pseudonym("encounter_id", "ENC-", secret).alias("encounter_id"),
                    _pseudonym("patient_id", "PAT-", secret).alias("patient_id"),
                    _ts("order_datetime").alias("order_datetime"), "lab_test", "result_value",
                    "result_status"))
    claims = (loaded.claims
              .select(_pseudonym("claim_id", "CLM-", secret).alias("claim_id"),
                      _pseudonym("encounter_id", "ENC-", secret).alias("encounter_id"),
                      _pseudonym("patient_id", "PAT-", secret).alias("patient_id"),
                      "payer", "allowed_amount", "denied_flag"))
    return SourceTables(patients, encounters, labs, claims)
