"""Spelling variants against plain Python over made-up words."""

import random

import pytest

from carelake.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def plain(words):
    out, form = [], {}
    close = {w: [x for x in words if near(w, x)] for w in words}
    for word, others in close.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= spelling.FORM_RATIO * words[word] else None
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, words[word], len(close[word]), words.get(form[word])))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def words():
    random.seed(5)
    made = {"".join(random.choices("aabé", k=random.randrange(1, 7))): 5 ** random.randrange(1, 7) for _ in range(400)}
    long = "ab" * 3000
    return made | {long: 5, long + "b": 50, long[:-1]: 25, "x": 5, "\U0001F600y": 9, "\U0001F600": 900}


def test_equals_plain_comparison(spark, words, monkeypatch):
    rows = spark.createDataFrame(list(words.items()), "word string, n long").selectExpr("*", "word as form", "n as other_n")
    expected = plain(words)
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect()), key=str) == expected
    monkeypatch.setattr(spelling, "FILTER_WORDS", 100)  # several passes
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect()), key=str) == expected


def test_vocabulary_counts_whole_runs(spark):
    docs = spark.createDataFrame([(1, "Straßen STRAßEN straßen2 abcde ÀBCDEF", 0), (1, None, 0), (2, "", 0),
                                  (3, "straßen " * 50_000, 0)], "doc_id long, text string, word int")
    found = {r["word"]: r["n"] for r in spelling.vocabulary(spelling.word_occurrences(docs), min_count=1).collect()}
    assert found == {"straßen": 50_003, "Àbcdef": 1}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
