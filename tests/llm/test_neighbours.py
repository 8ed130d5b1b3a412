"""Nearest neighbours against exact search over made-up vectors."""

import numpy as np

from carelake.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, score string"


def exact(rows, k):
    out = {}
    for q, x in rows.items():
        if q % 20 == 0:
            scores = {i: float((np.array(v) * np.array(x)).sum()) for i, v in rows.items() if i != q and len(v) == len(x)}
            out[q] = sorted(scores, key=lambda i: (-scores[i], i))[:k]
    return out


def found(spark, rows, k=20):
    table = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    out = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_with_unequal_lengths(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 500)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 40)
    random = np.random.default_rng(1)
    centres = random.normal(size=(30, 24))
    vectors = (centres[random.integers(30, size=3000)] + random.normal(size=(3000, 24))) * random.lognormal(0, 1, (3000, 1))
    rows = dict(enumerate(vectors.tolist()))
    expected, got = exact(rows, 20), found(spark, rows.items())
    assert {q: len(x) for q, x in got.items()} == dict.fromkeys(expected, 20)
    assert np.mean([len(set(got[q]) & set(x)) / 20 for q, x in expected.items()]) >= 0.95


def test_ties_and_copies_go_to_smaller_ids(spark):
    rows = {i: [1.0, 0.5, 0.25] if i % 3 else [0.5, float(i), -1.0] for i in range(300)}
    assert found(spark, rows.items(), 5) == exact(rows, 5)


def test_odd_rows_take_no_part(spark):
    rows = {0: [1.0, 2.0], 1: [0.5, 0.5], 2: [-1.0, 0.0], 20: [3.0], 40: [1.0, 2.0]}
    odd = [(3, None), (4, []), (5, [0.0, 0.0]), (6, [None, 1.0]), (7, [float("nan"), 1.0]), (8, [float("inf"), 1.0]),
           (None, [1.0, 1.0]), (0, [1.0, 2.0]), (1, [0.5, 0.75])]
    assert found(spark, [*rows.items(), *odd]) == {q: x for q, x in exact(rows, 20).items() if x}
    assert found(spark, odd[:6]) == {}
