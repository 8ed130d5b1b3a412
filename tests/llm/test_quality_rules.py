import re
from collections import Counter

import numpy as np

from carelake.llm import quality_rules as Q

TEXTS = [None, "", " \n ", "one", "a b c a b c", "a a a a a", "x # y\nx # y\n\nx # y", "  is a word", "A!! B!!",
         "long " * 3000 + "end", "p q r s p q r t p q r"]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered))


def test_statistics_equal_plain_counting(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, words string")
    for r in Q.text_statistics(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(TEXTS[r.doc_id] or "")


def test_covering_finds_the_rules_behind_the_labels(spark):
    rng = np.random.default_rng(0)
    values = rng.random((3000, 3))
    low = (values[:, 0] > 0.8) | ((values[:, 1] <= 0.2) & (values[:, 2] > 0.5))
    rules = Q.cover(values, low, ["a", "b", "c"])
    met = np.any([Q._covers(rule, values, ["a", "b", "c"]) for rule in rules], axis=0)
    assert (met == low).mean() > 0.97
    assert Q.cover(values[:0], low[:0], ["a", "b", "c"]) == []


def test_verdict_names_the_first_rule(spark):
    docs = spark.createDataFrame([(1, "# # #"), (2, "a b c d"), (3, None), (4, "a b")], "doc_id int, text string")
    rules = [[("symbol_share", ">", 0.5)], [("n_words", "<=", 3.0)]]
    got = {r.doc_id: r[1] for r in Q.text_statistics(docs).select("doc_id", Q.verdict(rules)).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: 2}
