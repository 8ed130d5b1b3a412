import itertools
import os
import random
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm import packing as P

ODD = [None, "", " ", "a  b \n c\n\n d\t e", " x", "x ", "it's  <|endoftext|> '  ok", "<|endoftext|>", "x<|endoftext|><|endoftext|>\n", "12 ab3 's x\r\n\r\ny",
       " wide spaces", "x" * 5000, "word " * 9000]


def test_pieces_restore_the_ids_of_every_document(spark, data_dir):
    small = spark.read.parquet(os.path.join(data_dir, "sf0.001/documents.parquet")).select("doc_id", "text").collect()
    texts = {i: t for i, t in enumerate(ODD, 10 ** 6)} | {r.doc_id: r.text for r in small}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = P.pack(docs, P.read_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.start)), key=lambda r: r.doc_id):
        own = list(own)
        joined = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert joined == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in own] == [0, *itertools.accumulate(len(r.ids) // 4 for r in own)][:-1]
        assert {r.doc_tokens for r in own} == {len(joined)}
    assert {r.doc_id for r in rows} == set(texts)
    padding = total = 0
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        own = list(own)
        assert [r.offset for r in own] == [0, *itertools.accumulate(len(r.ids) // 4 for r in own)][:-1]
        size = sum(len(r.ids) // 4 for r in own)
        assert size <= 1024
        padding, total = padding + (0 if size & (size - 1) == 0 else 1024 - size), total + size
    assert padding < 0.02 * total


def test_a_partition_with_one_short_document_is_packed(spark):
    docs = spark.createDataFrame([(1, "a short text")], "doc_id long, text string").coalesce(1)
    rows = P.pack(docs, P.read_vocabulary()).collect()
    assert sum(len(r.ids) // 4 for r in rows) == rows[0].doc_tokens < 1023


@pytest.mark.parametrize("run", [" ", "\n", "\t ", "x", "1", "."])
@pytest.mark.parametrize("end", ["", "y z", "\n", "!", "<|endoftext|>"])
def test_very_long_runs_keep_their_ids(run, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text = "a" + run * (1_000_000 // len(run)) + end
    assert np.frombuffer(encoder().encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder():
    return P.TokenEncoder(P.read_vocabulary())


@pytest.mark.parametrize("seed", range(5))
def test_cuts_cost_no_more_than_any_other_choice(seed):
    rng = random.Random(seed)
    places = np.array([0, *sorted(rng.sample(range(1, 40), 11)), 40])
    costs = np.array([0, *(rng.choice([0, 4, 16]) for _ in range(11)), 0])
    price = dict(zip(places.tolist(), costs.tolist()))

    def total(ends):
        sizes = np.diff([0, *ends])
        if (sizes > 16).any():
            return float("inf")
        return sum(0 if s & (s - 1) == 0 else 16 - s for s in sizes.tolist()) + sum(
            price[e] + P.SEQUENCE_COST for e in ends)

    if np.diff(places).max() > 16:
        return
    best = min(total([*inner, 40]) for n in range(12) for inner in itertools.combinations(places[1:-1].tolist(), n))
    assert total(P.choose_cuts(places, costs, 16).tolist()) == best
