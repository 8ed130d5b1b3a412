"""Phrase counts and scores against plain Python over made-up texts."""

import random
import re
from collections import Counter

import pytest

from carelake.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string"


def plain(rows, min_count, top):
    counts = {}
    for _, text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for k in (1, 2, 3):
                own.update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inner = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= own[q]}
        scored = []
        for p, a in found.items():
            score, k = min((10 ** 6 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), a, own[p[:k]], own[p[k:]]))
        total = sum(a for p, a in own.items() if len(p) == 1)
        out += [(lang, i, name.decode(), a, left, right, total, -score)
                for i, (score, _, name, a, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random.seed(3)
    words = ["New", "york", "über", "café", "a", "\x85", "日本", "x.y", "b\tc", "CITY,", "hall\n", "of", "the"]
    texts = [" ".join(random.choices(words, range(1, 14), k=random.randrange(60))) for _ in range(120)]
    rows = [(i, text, random.choice(["en", "de", None])) for i, text in enumerate(texts)]
    # Late words: they reach the threshold only in the last shard, so their phrases start a cycle later.
    rows += [(200 + i, "rare pair here" * (i % 4 == 3) + " rare pair here" * 12 * (i == 3), "en") for i in range(8)]
    return rows + [(7, "New york " * 3000, "en"), (8, "", "en"), (9, None, "de"), (8, "same text again", None)] * 2


def test_equals_plain_counts(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    for top in (3, 2000):
        found = phrases.collocations(docs.withColumn("phrase", docs["lang"]), min_count=4, top=top)
        assert sorted(tuple(r) for r in found.collect()) == plain(rows, 4, top)


def test_bounded_tasks_and_tiny_filters_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "RUN_WORDS", 50)
    monkeypatch.setattr(phrases, "MAX_FILTER_CELLS", 2)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r) for r in phrases.collocations(docs, min_count=4).collect()) == plain(rows, 4, 2000)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
