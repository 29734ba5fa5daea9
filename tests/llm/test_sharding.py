import random
from collections import defaultdict

from storewarden.llm import sharding
from tests.llm.made import SCHEMA, docs, odd_texts


def test_only_shards_over_the_limit_are_split(spark):
    rng = random.Random(9)
    texts = ["é" * rng.randint(0, 200) for _ in range(3000)] + ["x" * 9000]
    limit = 4000
    rows = sharding.shard(docs(spark, texts), limit=limit).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, members, below = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["bytes"] == len(texts[r["doc_id"]].encode())
        sizes[r["shard"]] += r["bytes"]
        members[r["shard"]] += 1
        for bits in range(len(r["shard"])):
            below[r["shard"][:bits]] += r["bytes"]
    assert all(r["shard_bytes"] == sizes[r["shard"]] for r in rows)
    assert all(size <= limit or members[s] == 1 for s, size in sizes.items())
    assert all(size > limit for size in below.values())


def test_odd_texts_empty_table_and_clashing_columns(spark):
    some = docs(spark, odd_texts()).selectExpr("*", "'mine' AS hash", "'x' AS shard")
    rows = sharding.shard(some.union(some)).collect()
    assert len(rows) == 2 * len(odd_texts()) and {(r["hash"], r["shard"]) for r in rows} == {("mine", "")}
    assert sharding.shard(spark.createDataFrame([], SCHEMA)).count() == 0
    # Equal rows can't be parted by a hash and keep a shard of their own.
    same = docs(spark, ["long enough"])
    assert {r["shard_bytes"] for r in sharding.shard(same.union(same), limit=5).collect()} == {22}


def test_written_shards_hold_all_rows(spark, tmp_path):
    sharded = sharding.shard(docs(spark, ["some text"] * 50), limit=100)
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    back = spark.read.schema(sharded.schema).parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, back.select("doc_id", "shard").collect())) == sorted(map(tuple, sharded.select("doc_id", "shard").collect()))
