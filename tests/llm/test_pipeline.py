import os

import corpus_pipeline


def test_stages_accept_odd_rows_and_end_in_sequences(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10 ** 9, "", None, None, None)], docs.schema)
    rows = docs.unionByName(odd).unionByName(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = rows, stage(spark, rows, folder)
        assert rows.columns == docs.columns, name
        assert 0 < rows.count() <= before.count()
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs.limit(0), folder).collect()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 150
