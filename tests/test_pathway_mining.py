"""Frequent pathways against a search through every sequence, on visits made up for the tests."""

import datetime as dt
import random

import pytest

from carelake.operators.pathway_mining import gapped_care_pathways

COLUMNS = "patient_id string, encounter_id string, admit_datetime timestamp_ntz, encounter_type string, service_line string"


def _pathways(visits, max_gap):
    """Every pathway of one patient's ordered visits ``(time, id, step)``."""
    ending = []
    for i, (at, _, step) in enumerate(visits):
        longer = {p + (step,) for j in range(i) if at - visits[j][0] <= max_gap for p in ending[j]}
        ending.append({(step,)} | longer)
    return {p for ends in ending for p in ends if len(p) > 1}


@pytest.mark.parametrize("hot_rows", [1_000_000, 5])
def test_pathways_equal_trying_every_sequence(spark, hot_rows):
    rng = random.Random(6)
    start = dt.datetime(2025, 1, 1)
    rows = [(f"P{p}", f"E{p}-{i}", start + dt.timedelta(days=rng.choice([0, 30, 90, 120, 180, rng.randrange(400)])),
             rng.choice(["inpatient", "emergency"]), rng.choice(["surgery", "surgery", "cardiology"]))
            for p in range(40) for i in range(12 if p == 0 else rng.randrange(1, 6))]
    counts = {}
    for p in {r[0] for r in rows}:
        for found in _pathways(sorted((r[2], r[1], f"{r[3]}/{r[4]}") for r in rows if r[0] == p), dt.timedelta(days=90)):
            counts[found] = counts.get(found, 0) + 1
    expected = {(" > ".join(p), len(p), n, n / 40) for p, n in counts.items() if n / 40 >= 0.05}
    got = gapped_care_pathways(spark.createDataFrame(rows, COLUMNS), min_share=0.05, hot_rows=hot_rows).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert max(r.steps for r in got) > 2


def test_no_visits_have_no_pathways(spark):
    assert gapped_care_pathways(spark.createDataFrame([], COLUMNS)).count() == 0
