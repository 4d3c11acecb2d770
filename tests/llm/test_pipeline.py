"""The whole corpus pipeline over a table with nulls, repeated rows and repeated ids."""

import os

import corpus_pipeline


def test_all_stages_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = corpus_pipeline.run(spark, folder).cache()
    assert mixed.columns == [*docs.columns, "copy"]
    assert 0 < mixed.count() < 2 * docs.count()
    assert mixed.where("text IS NULL OR NOT text RLIKE '[^0-9 ]'").isEmpty()
    assert mixed.select(docs.columns).subtract(docs).isEmpty()
