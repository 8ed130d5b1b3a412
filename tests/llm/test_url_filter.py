"""URL lists over time against a plain lookup, on entries and captures made up for the tests."""

import datetime as dt
import random
from collections import Counter

from carelake.llm.url_filter import ACTIONS, host_of, judge_captures

START = dt.datetime(2025, 1, 1)
CAPTURES = "page_id int, url string, fetched_at timestamp, `listed.host` string, Blocked string"
ENTRIES = "host string, action string, listed_at timestamp, note string"


def plain(host, at, entries):
    """The entry of the most specific listed host that holds at a moment: ``(action, host, since)``."""
    while host:
        earlier = [(when, action) for h, action, when in entries if h == host and when <= at]
        if earlier:
            since = max(when for when, _ in earlier)
            action = min(action for when, action in earlier if when == since)
            if action != "remove":
                return action, host, since
        host = host.partition(".")[2]
    return None


def test_every_capture_gets_the_entry_a_plain_lookup_finds(spark):
    rng = random.Random(3)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "x.test", "example", "never.test"]
    moment = lambda: START + dt.timedelta(minutes=rng.choice([0, 30, 60, 90, rng.randrange(20000)]))
    entries = [(rng.choice(hosts[:1] * 4 + hosts[:5]), rng.choice(ACTIONS), moment()) for _ in range(300)]
    captures = [(i, f"https://{rng.choice(hosts)}/p", moment(), "x", "y") for i in range(600)]
    got = judge_captures(spark.createDataFrame(captures + captures[:50], CAPTURES),
                         spark.createDataFrame([(*e, "n") for e in entries + entries[:20]], ENTRIES)).collect()
    assert len(got) == 650 and got[0]["listed.host"] == "x"
    assert Counter(r.page_id for r in got) == Counter(c[0] for c in captures + captures[:50])
    for r in got:
        found = plain(r.url[8:-2], r.fetched_at, entries)
        assert (r.blocked, r.listed_host, r.listed_since) == (
            (found[0] == "block", *found[1:]) if found else (False, None, None))


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example", START, None, None)], CAPTURES)
    entries = spark.createDataFrame([], ENTRIES)
    assert [r.blocked for r in judge_captures(captures, entries).collect()] == [False]
    assert judge_captures(captures.limit(0), entries).count() == 0


def test_hosts_of_odd_urls(spark):
    urls = {"http://A.example.:80/x": "a.example", "https://u:p@b.example?q": "b.example", "http:///x": None, "": None,
            "mailto:a@b": None, None: None, "http://" + "a" * 100_000 + ".example/": "a" * 100_000 + ".example"}
    got = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of()).collect()
    assert {r[0]: r[1] for r in got} == urls
