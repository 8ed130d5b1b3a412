"""Preferences, URL lists and licences on small tables made up for the tests."""

import datetime as dt

from carelake.llm.licenses import file_licenses
from carelake.llm.preferences import preference_examples
from carelake.llm.url_filter import judge_captures


def test_shared_turns_are_rendered_once(spark):
    shared = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", None)]
    rows = [(1, v, *t) for v in ("chosen", "rejected") for t in shared] + [(1, "chosen", 0, "user", "Hi")]
    rows += [(1, "chosen", 3, "assistant", "Good"), (1, "rejected", 3, "assistant", "Bad"), (1, "rejected", 4, "user", "?")]
    rows += [(2, "chosen", 0, "user", "alone")]
    rows += [(3, v, 0, "assistant", "same") for v in ("chosen", "rejected")]
    got = {r.pair_id: r for r in preference_examples(
        spark.createDataFrame(rows, "pair_id int, version string, turn int, role string, text string")).collect()}
    assert set(got) == {1, 3}
    one = got[1]
    assert one.shared_turns == 3 and one.prompt.count("Hi") == 1 and one.prompt.endswith("<|user|>\n\n<|end|>\n")
    trained = lambda text, spans: [text[s.start:s.end] for s in spans]
    assert trained(one.chosen, one.chosen_trained) == ["Good\n<|end|>\n"]
    assert trained(one.rejected, one.rejected_trained) == ["Bad\n<|end|>\n"]
    assert got[3].shared_turns == 0 and got[3].chosen == got[3].rejected != ""


def test_pages_are_judged_by_the_entry_of_their_time(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    entries = [("bad.example", "block", day(5)), ("bad.example", "block", day(5)), ("bad.example", "remove", day(10)),
               ("ok.bad.example", "allow", day(6)), (None, "block", day(1)), ("x", "odd", day(1))]
    pages = [(1, "http://bad.example/a", day(4)), (2, "http://BAD.example:80/a", day(5)), (3, "https://u@a.bad.example", day(9)),
             (4, "http://bad.example/", day(10)), (5, "http://ok.bad.example/", day(7)), (6, "http://ok.bad.example/", day(5)),
             (7, None, day(7)), (8, "no url", day(7)), (9, "http://bad.example", None), (9, "http://bad.example", None)]
    rows = judge_captures(spark.createDataFrame(pages, "page_id int, url string, fetched_at timestamp"),
                          spark.createDataFrame(entries, "host string, action string, listed_at timestamp")).collect()
    assert len(rows) == len(pages)
    assert sorted(r.page_id for r in rows if r.blocked) == [2, 3, 6]


def test_licences_come_from_notices_or_the_nearest_licence_file(spark):
    mit, apache = "Released under the MIT License.", "x\nLicensed under the Apache License, Version 2.0.\ny"
    files = [(1, "r/LICENSE", mit), (2, "r/a/b/f.txt", "text"), (3, "r/a/LICENSE.md", apache), (4, "r/a/g.txt", mit),
             (5, "r/c/f.txt", None), (6, "s/f.txt", "the license of this is unclear to all of us"), (7, None, apache),
             (8, "f.txt", ""), (5, "r/c/f.txt", None)]
    rows = file_licenses(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()
    assert len(rows) == len(files)
    got = {r.doc_id: (r.license, r.inherited_from) for r in rows}
    assert got == {1: ("MIT", None), 2: ("Apache-2.0", "r/a"), 3: ("Apache-2.0", None), 4: ("MIT", None), 5: ("MIT", "r"),
                   6: (None, None), 7: ("Apache-2.0", None), 8: (None, None)}
