"""Patient history, payer mix, placeholder share and readmission by disposition, on rows with known results."""

import datetime as dt
from decimal import Decimal as D

from carelake import schemas as S
from carelake.operators import integrity, registry, utilization
from carelake.operators.models import diagnosis_group
from pyspark.sql import functions as F

from fixtures import CLAIMS, raw_tables

from carelake.sources.loading import loaded_sources


def test_history_starts_a_version_where_a_value_changes(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    born, joined = dt.date(1970, 1, 1), dt.date(2024, 1, 1)
    rows = [("P1", born, "F", "Santos", "low", joined, day(1)), ("P1", born, "F", "Santos", "low", joined, day(1)),
            ("P1", born, "F", "Santos", "low", joined, day(2)), ("P1", born, "F", None, "low", joined, day(3)),
            ("P1", born, "F", None, "low", joined, day(4)), ("P1", born, "F", "Santos", "low", joined, day(5))]
    out = registry.patient_history(spark.createDataFrame(rows, S.RAW_SCHEMAS[S.PATIENTS]))
    found = [(r.version_number, r.city, r.valid_from, r.valid_to) for r in out.orderBy("version_number").collect()]
    assert found == [(1, "Santos", day(1), day(3)), (2, None, day(3), day(5)), (3, "Santos", day(5), None)]


def test_payer_mix_counts_each_claim_once(spark):
    claims = CLAIMS + [("C99", "E07", "P2", "self_pay", 200.00, 0)]
    src = loaded_sources(raw_tables(spark, claims=claims))
    rows = {(r.service_line, r.payer): r for r in
            utilization.payer_mix_by_service_line(src.encounters, src.claims).collect()}
    assert rows["surgery", "medicaid"][2:] == (2, D("45000.00"), D("0.6667"), D("0.9956"))
    assert rows["surgery", "self_pay"][2:] == (1, D("200.00"), D("0.3333"), D("0.0044"))


def test_placeholder_share_counts_raw_rows(spark):
    rows = integrity.placeholder_patient_share(raw_tables(spark, claims=[
        ("C1", "E1", "PAT-0000000000", "medicare", 1.0, 0), ("C1", "E1", "PAT-0000000000", "medicare", 1.0, 0),
        ("C2", "E2", "P1", "medicare", 1.0, 0)])).where("table_name = 'src_claims'").collect()
    assert [tuple(r) for r in rows] == [("src_claims", "2026-06", 3, 2, D("0.6667"))]


def test_diagnosis_category_keeps_long_free_text_whole(spark):
    codes = ["I50.9", " i50 ", "I50 heart failure", "chest pain, left", "chest wound", None]
    got = spark.createDataFrame([(c,) for c in codes], "code string").select(diagnosis_group(F.col("code"))).collect()
    assert [r[0] for r in got] == ["I50", "I50", "I50", "CHEST PAIN, LEFT", "CHEST WOUND", None]
