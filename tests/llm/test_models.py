"""Language and toxicity models: accuracy on texts they have not seen, and odd texts."""

import random

import pytest

from storewarden.llm import language, toxicity
from tests.llm.made import SCHEMA, docs, odd_texts, words

ALPHABETS = {"aa": "abcdefghi", "bb": "efghijklm", "cc": "ijklmnopq"}


def in_language(rng, name, n):
    """An invented language: syllables in an order of its own."""
    letters = ALPHABETS[name]
    return " ".join("".join(letters[(rng.randrange(3) * 3 + k) % len(letters)] for k in range(rng.randint(3, 8))) for _ in range(n))


def test_language_of_unseen_texts(spark):
    rng = random.Random(10)
    rows = [(i, in_language(rng, name := rng.choice(list(ALPHABETS)), rng.randint(5, 60)), None, name) for i in range(900)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = language.train(df.where("doc_id < 600"))
    answers = language.identify(df.where("doc_id >= 600"), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in answers) >= 0.98 * len(answers)
    assert all(0 <= r["score"] <= 1 for r in answers)

    odd = language.identify(docs(spark, odd_texts() + ["12 34 !?", "😀 12!", "𐐷𐐲𐑌"]), model).collect()
    undecided = {r["doc_id"] for r in odd if r["lang_pred"] == "und"}
    assert undecided == {0, 1, 2, 12, len(odd_texts()), len(odd_texts()) + 1}


def test_a_rare_language_is_learned_next_to_a_common_one(spark):
    rng = random.Random(13)
    rows = [(i, in_language(rng, "aa" if i < 20 else "cc", 40), None, "aa" if i < 20 else "cc") for i in range(4000)]
    df = spark.createDataFrame(rows, SCHEMA)
    model = language.train(df.where("doc_id >= 10"), limit=20)
    assert model.languages == ("cc", "aa")
    assert {r["lang_pred"] for r in language.identify(df.where("doc_id < 10"), model).collect()} == {"aa"}


def test_language_without_training_texts(spark):
    model = language.train(spark.createDataFrame([], SCHEMA))
    assert [r["lang_pred"] for r in language.identify(docs(spark, ["some text"]), model).collect()] == ["und"]
    assert language.identify(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_more_languages_than_one_mask_holds():
    import numpy as np

    names = tuple(f"l{i}" for i in range(70))
    runs = np.concatenate([np.unique(language.letter_runs(chr(0x4E00 + i) * 3 + "ab")) for i in range(70)])
    holders = np.repeat(np.arange(70), len(runs) // 70)
    model = language.LanguageFilter.build(names, runs, holders)
    assert model.predict(chr(0x4E00 + 69) * 3 + "ab", model.chance())[0] == "l69"


@pytest.fixture(scope="module")
def toxic_rows():
    """Invented prose; toxic texts hold words that nothing but the labels gives away."""
    rng = random.Random(11)
    insults = ["grumblat", "snorvik", "plodwen", "skrentz"]
    rows = []
    for i in range(1500):
        text, toxic = words(rng, rng.randint(10, 60), "abcdefgh"), int(rng.random() < 0.2)
        for _ in range(toxic * rng.randint(2, 4)):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_toxicity_of_unseen_texts(spark, toxic_rows):
    df = spark.createDataFrame(toxic_rows, "doc_id long, text string, toxic int")
    labels = df.where("doc_id < 1000").select("doc_id", "toxic")
    model = toxicity.train(toxicity.labelled_texts(df, labels), df)
    scored = toxicity.score(df.where("doc_id >= 1000"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.97 * len(scored)

    odd = toxicity.score(docs(spark, odd_texts() + ["you pathetic stupid idiot"]).selectExpr("*", "'mine' AS s"), model).collect()
    assert [r["doc_id"] for r in odd if r["predicted"]] == [len(odd_texts())]
    assert len({r["score"] for r in odd if r["doc_id"] < 3}) == 1 and odd[0]["s"] == "mine"


def test_toxicity_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    some = docs(spark, ["some text", "you idiot", None])
    for df in (none.select("text"), some):
        model = toxicity.train(toxicity.labelled_texts(some, none.select("doc_id", "toxic")), df)
        assert all(0 <= r["score"] <= 1 for r in toxicity.score(some, model).collect())
    assert toxicity.score(none, model).count() == 0


def test_copies_of_one_text_spoil_no_model(spark, toxic_rows):
    rng = random.Random(14)
    rows = [(i, in_language(rng, name := ("aa", "bb")[i % 2], 40), None, name) for i in range(280)]
    df = spark.createDataFrame(rows, SCHEMA)
    copies = spark.range(20_000).selectExpr("id AS doc_id", "'ab cd ef' AS text", "cast(null AS string) AS source", "'aa' AS lang")
    model = language.train(df.where("doc_id < 80").union(copies))
    assert all(r["lang"] == r["lang_pred"] for r in language.identify(df.where("doc_id >= 80"), model).collect())

    known = spark.createDataFrame(toxic_rows, "doc_id long, text string, toxic int")
    flood = spark.range(2000, 22_000).selectExpr("id AS doc_id", f"'{toxic_rows[0][1]}' AS text", f"{toxic_rows[0][2]} AS toxic")
    every = known.where("doc_id < 1000").union(flood)
    labelled = toxicity.labelled_texts(every, every.select("doc_id", "toxic"))
    assert labelled.count() <= 1001
    scored = toxicity.score(known.where("doc_id >= 1000"), toxicity.train(labelled, every)).collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.97 * len(scored)
