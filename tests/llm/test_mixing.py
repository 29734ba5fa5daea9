import random
from collections import defaultdict

from storewarden.llm import mixing
from tests.llm.made import SCHEMA, docs, odd_texts


def shared_out(sizes):
    """Raise every source's level together, capping those that are full, until all words are given out."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, float(sum(sizes.values()))
    open_sources = set(order)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if 3 * sizes[s] < level * weight[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        open_sources -= full
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(8)
    sources = ["tiny", "hot", "é", "b", None]
    rows = [(i, "w " * rng.randint(0, 120), rng.choices(sources, [1, 40, 10, 5, 10])[0], None) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(df).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        assert r["size"] == len(rows[r["doc_id"]][1].split())
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    expected = shared_out(sizes)
    for r in mixed:
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - expected[r["source"]]) < 1e-6 * max(1, expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= 0.02 * expected[s] + 60 for s in sizes)
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(df.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in mixed}


def test_odd_texts_repeated_rows_and_clashing_columns(spark):
    some = docs(spark, odd_texts()).selectExpr("*", "'mine' AS number", "'x' AS copies", "'k' AS key")
    rows = mixing.mix(some.union(some)).collect()
    assert len(rows) == 2 * len(odd_texts())
    assert {(r["number"], r["key"]) for r in rows} == {("mine", "k")}
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mixing.mix(docs(spark, [None, ""])).collect()
    assert [(r["size"], r["target"], r["copies"]) for r in blank] == [(0, 0.0, 0)] * 2
