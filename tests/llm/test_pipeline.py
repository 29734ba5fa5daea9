import random

import corpus_pipeline
from tests.llm.made import SCHEMA, words


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    item = words(rng, 20)
    good = [" ".join(words(rng, 80)) for _ in range(60)]
    texts = good + [good[0], good[1].upper(), "too short", None, " ".join(words(rng, 60) + item)]
    rows = [(i, t, "ab"[i % 2], "xx") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "doc_id AS copies", "'mine' AS kept", "'x' AS shard_bytes_before")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = docs
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path))
        kept.append({r["doc_id"] for r in left.select("doc_id").collect()})
        assert left.columns[: len(docs.columns)] == docs.columns
    everything = set(range(len(texts)))
    assert kept[0] == everything - {62, 63}
    assert kept[1] == kept[0] - {60, 61}
    assert kept[2] == kept[1] - {64} == set(range(60))
    assert kept[4] == kept[3] <= kept[2]
    assert all(r["copies"] == r["doc_id"] and r["kept"] == "mine" for r in left.collect())
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept[4]


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
