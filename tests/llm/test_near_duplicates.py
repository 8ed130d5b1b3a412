import random

import pytest
import xxhash

from carelake.llm import near_duplicates as N


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(None) if text else []
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits):
    group = {d: d for d, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    out = [None, "", " \n\t", "one", "One two", "one TWO three", "one two three", "é É", "tie tie tie tie"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(150)]
        for edits in range(5):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("unit_keys", [20_000, 10])
def test_groups_equal_comparing_every_pair(spark, monkeypatch, unit_keys):
    monkeypatch.setattr(N, "UNIT_KEYS", unit_keys)
    rows = [(i, t, "x") for i, t in enumerate(texts(), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in N.near_duplicate_groups(docs).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t, _ in rows]
    assert {i: got[i].fingerprint % 2 ** 64 for i, _ in prints} == dict(prints)
    assert {i: got[i].component_id for i, _ in prints} == plain_groups(prints, 3)
    assert got[1].component_id == got[2].component_id == got[3].component_id == 1


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (5, "q r s t"), (None, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in N.drop_near_duplicates(docs).collect()) == [0, 2, 5]
    assert N.drop_near_duplicates(docs.limit(0)).count() == 0
