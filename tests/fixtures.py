"""Small hand-made source tables with known results (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from carelake import schemas as S
from carelake.sources.extracts import SourceTables

T0 = dt.datetime(2026, 6, 1)


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def d(text):
    return dt.date.fromisoformat(text)


PATIENTS = [
    ("P1", d("1970-01-01"), "F", "Santos", "low", d("2024-01-01")),
    ("P2", d("2025-01-01"), "M", "Osasco", "high", d("2025-01-01")),
    ("P3", d("1950-03-01"), "F", "Campinas", "complex", d("2024-06-01")),
    ("P4", d("1990-07-04"), "M", "Santos", "moderate", d("2024-02-01")),
]

ENCOUNTERS = [
    ("E01", "P1", "outpatient", "primary_care", "2025-01-01 08:00:00", "2025-01-01 09:30:00", "I10", "home"),
    ("E02", "P1", "outpatient", "cardiology", "2025-01-31 20:00:00", "2025-01-31 21:00:00", "I50", "home"),
    ("E03", "P1", "emergency", "emergency", "2025-03-03 10:00:00", "2025-03-03 16:00:00", "R07", "transfer"),
    ("E04", "P1", "inpatient", "cardiology", "2025-03-03 17:00:00", "2025-03-05 17:00:00", "I50", "home"),
    ("E05", "P1", "outpatient", "primary_care", "2025-03-06 09:00:00", "2025-03-06 10:00:00", "I10", "home"),
    ("E06", "P1", "outpatient", "primary_care", "2025-06-01 09:00:00", "2025-06-01 09:30:00", "I10", "home"),
    ("E07", "P2", "inpatient", "surgery", "2025-02-01 12:00:00", "2025-02-11 12:00:00", "K35", "home"),
    ("E08", "P2", "outpatient", "surgery", "2025-02-05 09:00:00", "2025-02-05 10:00:00", "K35", "home"),
    ("E09", "P3", "inpatient", "oncology", "2025-04-01 20:00:00", "2025-04-03 08:00:00.500000", "C80", "death"),
    ("E10", "P3", "outpatient", "oncology", "2025-04-10 09:00:00", "2025-04-10 10:00:00", "C80", "home"),
    ("E11", "P4", "emergency", "emergency", "2025-05-01 20:00:00", "2025-05-01 22:00:00", "R07", "home"),
    ("E12", "P4", "outpatient", "emergency", "2025-05-01 08:00:00", "2025-05-01 09:00:00", "R07", "home"),
]

LABS = [
    ("L1", "E01", "P1", "2025-01-01 08:00:00", "glucose", 100.0, "normal"),
    ("L2", "E03", "P1", "2025-03-03 10:00:00", "troponin", 0.12, "critical"),
    ("L3", "E04", "P1", "2025-03-03 17:00:00", "troponin", 0.0, "low"),
    ("L4", "E07", "P2", "2025-02-01 12:00:00", "crp", 8.0, "high"),
    ("L5", "E07", "P2", "2025-02-01 12:00:00", "crp", 9.0, "HIGH"),
]

CLAIMS = [
    ("C01", "E01", "P1", "commercial", 200.00, 0), ("C02", "E02", "P1", "commercial", 250.50, 1),
    ("C03", "E03", "P1", "commercial", 1500.00, 0), ("C04", "E04", "P1", "commercial", 12000.00, 0),
    ("C05", "E05", "P1", "commercial", 180.25, 0), ("C07", "E07", "P2", "medicaid", 44800.00, 0),
    ("C08", "E08", "P2", "medicaid", 200.00, 0), ("C09", "E09", "P3", "medicare", 44799.99, 0),
    ("C10", "E10", "P3", "medicare", 200.00, 0),
]


def raw_tables(spark, patients=PATIENTS, encounters=ENCOUNTERS, labs=LABS, claims=CLAIMS,
               extracted_at=T0) -> SourceTables:
    """Raw extract frames; every row extracted once at ``extracted_at``."""
    enc = [(e[0], e[1], e[2], e[3], ts(e[4]), ts(e[5]), e[6], e[7]) for e in encounters]
    lab = [(x[0], x[1], x[2], ts(x[3]), x[4], x[5], x[6]) for x in labs]
    rows = [patients, enc, lab, claims]
    return SourceTables(*[
        spark.createDataFrame([tuple(r) + (extracted_at,) for r in data], S.RAW_SCHEMAS[t])
        for t, data in zip(S.SOURCE_TABLES, rows)])
