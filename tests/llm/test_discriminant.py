import random

import numpy as np

from storewarden.llm import discriminant as D
from tests.llm.made import SCHEMA, docs, odd_texts, words


def made_texts(rng, n):
    """Prose and three kinds of junk: one word repeated, capitals, symbols."""
    rows = []
    for i in range(n):
        text = words(rng, rng.randint(5, 200))
        kind = rng.choice([0, 0, 0, 0, 1, 2, 3])
        text = [text, text[:1] * len(text), [w.upper() for w in text], [w + "###" for w in text]][kind]
        rows.append((i, " ".join(text), int(kind == 0)))
    return rows


def test_quality_of_unseen_texts_with_and_without_copies(spark):
    rows = made_texts(random.Random(30), 1500)
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = df.where("doc_id < 1000")
    copies = spark.range(2000, 12_000).selectExpr("id AS doc_id", "'one short text' AS text", "1 AS quality")
    for training in (known, known.union(copies)):
        model = D.train(training, training)
        scored = D.rate(df.where("doc_id >= 1000"), model).collect()
        assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.97 * len(scored)


def test_scores_are_ratios_of_normal_densities():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(20, D.STATISTICS))
    means = rng.normal(size=(2, D.STATISTICS))
    covariances = [np.cov(rng.normal(size=(D.STATISTICS, 50))) for _ in range(2)]
    factors = np.stack([np.linalg.inv(np.linalg.cholesky(c)) for c in covariances])
    model = D.Discriminant(0.7, means, factors, np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))
    density = lambda v, m, c: np.exp(-0.5 * (v - m) @ np.linalg.inv(c) @ (v - m)) / np.sqrt(np.linalg.det(c))
    odds = [np.exp(0.7) * density(v, means[1], covariances[1]) / density(v, means[0], covariances[0]) for v in x]
    assert np.allclose(model.scores(x), np.array(odds) / (1 + np.array(odds)))


def test_odd_texts_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    some = docs(spark, odd_texts()).selectExpr("*", "'mine' AS x")
    for labels, score in ((none, 0.5), (spark.createDataFrame([(5, 1), (6, None)], "doc_id long, quality int"), 1.0)):
        rows = D.rate(some, D.train(some, labels)).collect()
        assert len(rows) == len(odd_texts()) and {r["x"] for r in rows} == {"mine"}
        assert all(abs(r["score"] - score) < 1e-9 for r in rows)
    empty = spark.createDataFrame([], SCHEMA)
    assert D.rate(empty, D.train(empty, none)).count() == 0
