import random
import re
from collections import Counter

from storewarden.llm import quality
from tests.llm.made import SCHEMA, docs, odd_texts, words

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    """The measures, word by word."""
    text = text or ""
    found, lines, seen, covered = re.findall(WORD, text), 0, set(), set()
    for line in text.split("\n"):
        if re.search(WORD, line):
            lines += line in seen
            seen.add(line)
    windows = Counter(zip(found, found[1:], found[2:]))
    for i in range(len(found) - 2):
        if windows[tuple(found[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(covered)


def test_measures_match_a_count_word_by_word(spark):
    rng = random.Random(1)
    texts = odd_texts() + [rng.choice([" ", "\n", " # "]).join(words(rng, rng.randint(0, 90), "abc")) for _ in range(60)]
    judged = {r["doc_id"]: r for r in quality.judge(docs(spark, texts)).collect()}
    assert len(judged) == len(texts)
    for i, text in enumerate(texts):
        expected = measured(text)
        assert tuple(judged[i][m] for m in quality.MEASURES) == expected
        assert judged[i]["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_a_bad_host_takes_its_good_documents_along_and_a_small_one_does_not(spark):
    rng = random.Random(2)
    good = lambda: " ".join(words(rng, 80))
    rows = [(i, "too short", "bad", None) for i in range(200)] + [(200, good(), "bad", None)]
    rows += [(1000 + i, good() if i % 20 else "too short", f"host{i % 10}", None) for i in range(400)]
    rows += [(2000, "too short", "small", None), (2001, good(), "small", None)]
    judged = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert judged[200]["host_rejected"] and not judged[200]["base_failed"] and not judged[200]["kept"]
    assert judged[2001]["kept"] and not judged[2000]["kept"]
    assert all(judged[1000 + i]["kept"] for i in range(400) if i % 20)


def test_documents_full_of_symbols_are_rejected_in_a_good_host(spark):
    rng = random.Random(3)
    good = lambda: words(rng, 80)
    texts = [" ".join(good()) for _ in range(95)] + ["### ".join(good()) for _ in range(4)] + ["\n".join(good() + ["same line"] * 4)]
    judged = {r["doc_id"]: r for r in quality.judge(docs(spark, texts, ["good"])).collect()}
    assert not any(r["host_rejected"] or r["base_failed"] for r in judged.values())
    assert {i for i, r in judged.items() if not r["kept"]} == {95, 96, 97, 98}


def test_empty_table_repeated_rows_and_clashing_columns(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = docs(spark, ["one two"]).selectExpr("*", "'mine' AS row", "'x' AS N_words", "'y' AS host")
    rows = quality.judge(twice.union(twice)).collect()
    assert [(r["row"], r["n_words"], r["host"]) for r in rows] == [("mine", 2, "y")] * 2
