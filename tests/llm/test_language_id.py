import os

from pyspark.sql import functions as F

from carelake.llm import language_id as L


def test_held_out_accuracy_and_odd_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01/documents.parquet")).withColumn("language", F.lit(1))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = L.train(docs.where(~held_out))
    found = L.identify(docs.where(held_out), model)
    right, accepted, n = found.agg(F.avg((F.col("language.lang") == F.col("lang")).cast("int")),
                                   F.avg(F.col("language.accepted").cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.99 and accepted == 1.0
    # Made-up texts: nothing to tell, one letter, and letters in an order that no language has.
    odd = [(1, None), (2, ""), (3, "12 !? \n"), (4, "a"), (5, "xqzjkw vvqxz jjqkx wzxqv " * 50)]
    got = {r.doc_id: r.language for r in L.identify(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [got[k].lang for k in (1, 2, 3)] == ["und"] * 3 and [got[k].score for k in (1, 2, 3)] == [0.0] * 3
    assert got[4].lang in model.languages and got[4].accepted
    assert not got[5].accepted and 0 <= got[5].score <= 1


def test_probabilities_of_a_model_sum_to_one():
    import numpy as np
    import pandas as pd

    text = L.letters("the cat sat on the mat, the hat and that")
    grams, n = np.unique(L._grams(np.concatenate([np.full(3, 32, np.uint16), text]), 4), return_counts=True)
    model = L._kneser_ney(pd.DataFrame({"lang": "en", "gram": grams.view(np.int64), "n": n}))
    seen = np.unique(text)
    for context in ("the", "hat", "zzz"):
        bits = [model.letter_bits(np.array([*map(ord, context), c], np.uint16))[0, 0] for c in seen]
        unseen = model.letter_bits(np.array([*map(ord, context), 0x3B1], np.uint16))[0, 0]
        assert abs(sum(2.0 ** -b for b in bits) + 2.0 ** -unseen - 1) < 1e-4


def test_without_labels_all_rows_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert L.drop_unknown_languages(docs).count() == 2
    assert L.drop_unknown_languages(docs.limit(0)).columns == docs.columns


def test_repeating_a_corpus_changes_nothing(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001/documents.parquet")).select("doc_id", "text", "lang")
    few, many = (L.train(d, per_language=40) for d in (docs, docs.unionByName(docs).unionByName(docs)))
    texts = [r["text"] for r in docs.collect()] + ["", None, "word " * 300_000]
    assert (few.bits(texts)[0] == many.bits(texts)[0]).all() and (few.max_bits == many.max_bits).all()


def test_columns_with_dots_survive(spark):
    docs = spark.createDataFrame([(1, "some text", "en", 5)], ["doc_id", "text", "lang", "a.b"])
    assert L.drop_unknown_languages(docs).columns == docs.columns
