import os

from pyspark.sql import functions as F

from carelake.llm import toxicity as T


def test_held_out_texts_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = T.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("score", "toxic").toPandas()
    found = rows[rows["toxic"] == 1]["score"] >= 0.3
    wrong = rows[rows["toxic"] == 0]["score"] >= 0.3
    assert found.mean() > 0.9 and wrong.mean() < 0.03


def test_odd_texts_and_an_untrained_model(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "xx"), (3, "word " * 200_000, "en")],
                                 "doc_id long, text string, lang string").withColumn("toxicity", F.lit("old"))
    model = T.train(docs, spark.createDataFrame([(None, 1), (9, None)], "doc_id long, toxic int"))
    got = T.score_texts(docs, model).select("toxicity", T.language_threshold(model).alias("limit")).collect()
    assert len(got) == 3 and all(0 <= r.toxicity <= 1 and r.limit == 0.5 for r in got)


def test_thresholds_come_from_all_labelled_texts(spark):
    # Made-up scores.  The third language has no toxic text and takes the threshold of all.
    rows = [("a", 1, 0.75), ("a", 0, 0.5), ("a", 0, 0.1), ("b", 1, 0.25), ("b", 0, 0.05), ("b", 1, 0.3), ("c", 0, 0.02)] * 4
    found = T._thresholds(spark.createDataFrame(rows, "lang string, toxic int, toxicity double"))
    assert {k: round(v, 2) for k, v in found.items()} == {"a": 0.63, "b": 0.15, "c": 0.18}


def test_texts_are_scored_before_they_meet_their_labels(spark):
    docs = spark.createDataFrame([(1, "a word", "en"), (1, None, None), (2, "more", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, toxic int")
    found = T.labelled_scores(docs, labels.hint("merge"), T.fit([], []))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("SortMergeJoin") < plan.index("ArrowEvalPython")  # inputs are printed below what reads them
    assert sorted((r.doc_id, r.lang or "", r.toxic) for r in found.collect()) == [(1, "", 0), (1, "", 1), (1, "en", 0), (1, "en", 1)]
