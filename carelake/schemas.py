"""Fixed schemas of the four raw extracts and their loaded tables.

Every extract carries ``extracted_at``; the loaded tables drop it and keep the
source column order.  Reads always apply these schemas and select columns by
name, so a reordered or widened extract file still loads the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

PATIENTS = "src_patients"
ENCOUNTERS = "src_encounters"
LAB_ORDERS = "src_lab_orders"
CLAIMS = "src_claims"
SOURCE_TABLES = (PATIENTS, ENCOUNTERS, LAB_ORDERS, CLAIMS)

EXTRACTED_AT = "extracted_at"

_S, _D, _TS, _DBL, _INT = (T.StringType(), T.DateType(), T.TimestampNTZType(),
                           T.DoubleType(), T.IntegerType())


def _struct(cols):
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SOURCE_COLUMNS = {
    PATIENTS: [("patient_id", _S), ("birth_date", _D), ("sex", _S), ("city", _S),
               ("risk_segment", _S), ("registered_date", _D)],
    ENCOUNTERS: [("encounter_id", _S), ("patient_id", _S), ("encounter_type", _S),
                 ("service_line", _S), ("admit_datetime", _TS), ("discharge_datetime", _TS),
                 ("primary_diagnosis_code", _S), ("discharge_disposition", _S)],
    LAB_ORDERS: [("lab_order_id", _S), ("encounter_id", _S), ("patient_id", _S),
                 ("order_datetime", _TS), ("lab_test", _S), ("result_value", _DBL),
                 ("result_status", _S)],
    CLAIMS: [("claim_id", _S), ("encounter_id", _S), ("patient_id", _S), ("payer", _S),
             ("allowed_amount", _DBL), ("denied_flag", _INT)],
}

# The primary key of each table is its first column.
KEYS = {name: cols[0][0] for name, cols in SOURCE_COLUMNS.items()}

LOADED_SCHEMAS = {name: _struct(cols) for name, cols in SOURCE_COLUMNS.items()}
RAW_SCHEMAS = {name: _struct(cols + [(EXTRACTED_AT, _TS)]) for name, cols in SOURCE_COLUMNS.items()}


def source_columns(table: str) -> list[str]:
    """Source columns of a table in order, without ``extracted_at``."""
    return [name for name, _ in SOURCE_COLUMNS[table]]


# Foreign keys checked at load time: child table -> [(column, parent table)].
FOREIGN_KEYS = {
    ENCOUNTERS: [("patient_id", PATIENTS)],
    LAB_ORDERS: [("encounter_id", ENCOUNTERS), ("patient_id", PATIENTS)],
    CLAIMS: [("encounter_id", ENCOUNTERS), ("patient_id", PATIENTS)],
}
