import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*documents.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < documents.count()
    assert result.join(documents, documents.columns, "left_anti").count() == 0


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_documents(spark, small_dir, name, stage):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    odd = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "some words here", None, "a", 1), (3, "some words here", None, "a", 1)], schema
    )
    assert {r["doc_id"] for r in stage(spark, odd, small_dir).collect()} <= {1, 2, 3}
    assert stage(spark, odd.filter(F.lit(False)), small_dir).collect() == []
