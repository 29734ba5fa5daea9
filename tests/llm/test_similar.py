import random
import re
from itertools import combinations

import pytest

from storewarden.llm import similar as S
from storewarden.llm.groups import connected
from tests.llm.made import SCHEMA, docs, odd_texts, words


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def grouped(texts):
    """Every pair compared, and linked ones merged."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def near_copies():
    """Families of edited copies, from nearly equal to just too far apart, and a passage that many share."""
    rng = random.Random(7)
    texts, passage = odd_texts()[:9], words(rng, 30)
    for size in (2, 3, 8, 60):
        base = words(rng, rng.choice([6, 40, 90]))
        for _ in range(size):
            text = base.copy()
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                text[rng.randrange(len(text))] = rng.choice(words(rng, 3))
            texts.append(" ".join(text))
    texts += [" ".join(passage + words(rng, rng.randint(0, 30))) for _ in range(40)]
    texts += [texts[12], texts[12].upper(), texts[-1]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("group_rows", [S.GROUP_ROWS, 20])
def test_groups_match_a_comparison_of_all_pairs(spark, group_rows, monkeypatch):
    monkeypatch.setattr(S, "STAR_ROWS", 10)
    texts = near_copies()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in S.similar(docs(spark, texts), group_rows=group_rows).collect()}
    assert [found[i] for i in range(len(texts))] == grouped(texts)


def test_one_row_of_each_group_stays(spark):
    some = docs(spark, ["a b c d e f", "A b c d e f", "other words here", None, ""]).selectExpr("*", "'mine' AS node")
    without_id = some.where("doc_id = 0").selectExpr("cast(null AS long) AS doc_id", "text", "source", "lang", "node")
    kept = S.one_of_each(some.union(some).union(without_id)).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 3, 3, 4, 4]
    assert kept[0]["node"] == "mine"


def test_empty_table(spark):
    assert S.similar(spark.createDataFrame([], SCHEMA)).count() == 0
    assert S.one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0


def test_connected_groups_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(200, 201 + i) for i in range(20)] + [(7, 7), (1, 0)]
    found = {r["node"]: r["group"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(9)}, **{200 + i: 200 for i in range(21)}}
