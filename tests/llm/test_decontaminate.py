import random
import re
from collections import defaultdict

from storewarden.llm.decontaminate import mark_contaminated
from tests.llm.made import SCHEMA, docs, odd_texts, words


def lowered(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(texts, items):
    """Every window of every item, looked up at every word."""
    windows = defaultdict(set)
    for item, text in items:
        found = lowered(text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if found else 0):
            windows[tuple(found[i : i + size])].add("" if item is None else str(item))
    out = []
    for text in texts:
        found, covered, hit = lowered(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if of := windows.get(tuple(found[i : i + size])):
                    covered |= set(range(i, i + size))
                    hit |= of
        out.append((len(found), len(covered), sorted(hit), bool(covered)))
    return out


def test_hits_match_a_search_of_every_window(spark):
    rng = random.Random(3)
    items = [(i, " ".join(words(rng, rng.choice([3, 9, 10, 11, 40])))) for i in range(30)]
    items += [(30, "a a a a a a a a a a a a"), (31, None), (32, ""), (None, " ".join(words(rng, 12))), (33, items[5][1]), (5, items[5][1]), (34, "ÉMILE Émile")]
    texts = odd_texts() + ["a " * 25, "émile ÉMILE", "ÉMILE émile b Émile ÉMILE"]
    for _ in range(80):
        item = lowered(rng.choice(items)[1])
        start = rng.randint(0, max(0, len(item) - 9))
        text = words(rng, rng.randint(0, 30))
        text[len(text) // 2 : len(text) // 2] = item[start : start + rng.choice([8, 9, 10, 11, 40])]
        texts.append(rng.choice([" ", ", ", "\n"]).join(text).upper())
    marked = mark_contaminated(docs(spark, texts), spark.createDataFrame(items, "item_id int, text string"))
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in marked.collect()}
    assert [found[i] for i in range(len(texts))] == searched(texts, items)


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    some = docs(spark, ["one two"]).selectExpr("*", "'mine' AS hits", "'x' AS contaminated", "'k' AS key")
    items, no_items = spark.createDataFrame([(1, "one two")], "item_id int, text string"), spark.createDataFrame([], "item_id int, text string")
    assert mark_contaminated(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert [r["contaminated"] for r in mark_contaminated(some, no_items).collect()] == [False]
    rows = mark_contaminated(some.union(some), items).collect()
    assert [(r["hits"], r["key"], r["n_hit"], r["contaminated"]) for r in rows] == [("mine", "k", 2, True)] * 2
