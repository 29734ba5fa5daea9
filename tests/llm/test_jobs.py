"""Every column of the jobs' results, recounted text by text in plain Python.

All credentials, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from storewarden.llm import jobs
from tests.llm.made import SCHEMA, odd_texts, words
from tests.llm.test_quality import measured
from tests.llm.test_similar import grouped
from tests.llm.test_spans import scanned

WORD = r"[^\x20\x09-\x0D]+"
BENCHMARK_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(20)
    items = [words(rng, n) for n in (30, 12, 4, 10)]
    pieces = ["token=abcdef123", "AKIA" + "Q7" * 9, "deadbeef" * 4, "ann@example.org", "10.0.0.1", "4111 1111 1111 1111", "+44 20 7946 0018", "# *", "ONE TWO", "x\ny"]
    texts = [t for t in odd_texts() if len(t or "") < 60_000]
    for _ in range(90):
        text = words(rng, rng.choice([5, 40, 130]))
        for _ in range(rng.randint(0, 4)):
            text.insert(rng.randrange(len(text)), rng.choice(pieces))
        if rng.random() < 0.4:
            item = rng.choice(items)
            at = rng.randrange(len(text))
            text[at:at] = item[: rng.choice([9, 10, 15, 30])]
        texts.append(" ".join(text))
    texts += [texts[20], texts[30], texts[30], texts[40] + " more", None]
    sources = ["a", "b.org", None, "Z", "é", "b"]
    rows = [(7 * i % 997, t, rng.choice(sources[:1] * 8 + sources), rng.choice(["en", "de", None])) for i, t in enumerate(texts)]
    return rows, [(f"item{i}", " ".join(item)) for i, item in enumerate(items)] + [("none", None)]


@pytest.fixture(scope="module")
def labels(documents):
    rng = random.Random(21)
    return {row[0]: (rng.randint(0, 1), rng.randint(0, 1)) for row in documents[0] if rng.random() < 0.8}


@pytest.fixture(scope="module")
def root(spark, documents, labels, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(documents[0], SCHEMA).selectExpr("*", "cast(length(text) AS int) AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(documents[1], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_quality_verdicts(spark, root, documents):
    for row in jobs.quality_verdicts(spark, root).collect():
        found = measured(next(t for i, t, *_ in documents[0] if i == row["doc_id"]))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == found
        assert row["base_failed"] == (found[0] < 50 or 100 * found[4] > 50 * found[0])
        assert not (row["base_failed"] and row["kept"])


def test_contamination(spark, root, documents):
    lowered = lambda text: re.findall(BENCHMARK_WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in documents[1]:
        found = lowered(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(item)
    expected = {}
    for doc_id, text, *_ in documents[0]:
        found, hit, items = lowered(text), set(), set()
        for i in range(len(found)):
            for size in {len(w) for w in windows}:
                if of := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    items |= of
        expected[doc_id] = (len(found), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    assert sum(e[4] for e in expected.values()) > 10
    assert {r["doc_id"]: tuple(r)[1:] for r in jobs.contamination(spark, root).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()} == expected


@pytest.mark.parametrize(
    ("job", "kinds", "kind_first"), [(jobs.secret_spans, ("assign", "access", "hex"), False), (jobs.personal_data, ("email", "ip", "card", "phone"), True)]
)
def test_spans_of_credentials_and_personal_data(spark, root, documents, job, kinds, kind_first):
    texts = {i: t for i, t, *_ in documents[0]}
    total = Counter()
    for row in job(spark, root).collect():
        found = scanned(texts[row["doc_id"]])
        order = (lambda s: (kinds.index(s[0]), s[1])) if kind_first else (lambda s: (s[1], kinds.index(s[0])))
        spans = sorted(((k, *span) for k in kinds for span in found[k]), key=order)
        listed = [":".join(map(str, s)) for s in spans]
        assert [row[f"n_{k}"] for k in kinds] == [len(found[k]) for k in kinds]
        assert row["base_sha256"] == sha256(",".join(listed))
        assert [s for s in row["spans"].split(",") if s.split(":")[0] in kinds] == listed if listed else True
        total.update(k for k, *_ in spans)
    assert set(total) == set(kinds)


def test_mixture(spark, root, documents):
    rows = jobs.mixture(spark, root).collect()
    sizes, texts = Counter(), {i: t for i, t, *_ in documents[0]}
    for _, text, source, _ in documents[0]:
        sizes[source] += len(re.findall(WORD, text or ""))
    ordered = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}
    targets, open_sources = {}, set(ordered)
    while open_sources:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] for s in full} if full else {s: level * weights[s] for s in open_sources}
        open_sources -= full or open_sources
    for row in rows:
        assert row["size"] == len(re.findall(WORD, texts[row["doc_id"]] or ""))
        source = next(s for i, _, s, _ in documents[0] if i == row["doc_id"])
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(targets[source])
        assert 0 <= row["taken"] <= 3 * row["size"] and (not row["size"] or row["taken"] % row["size"] == 0)


def test_near_duplicates(spark, root, documents):
    rows = sorted(documents[0], key=lambda r: r[0])
    expected = [(rows[i][0], n, rows[group][0]) for i, (n, group) in enumerate(grouped([r[1] for r in rows]))]
    assert sorted(map(tuple, jobs.near_duplicates(spark, root).select("doc_id", "n_shingles", "component_id").collect())) == expected


@pytest.mark.parametrize(("job", "least"), [(jobs.toxicity_scores, 0.5), (jobs.quality_scores, 0.3)])
def test_scores(spark, root, documents, job, least):
    rows = job(spark, root).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in documents[0])
    assert all(r["held_out"] == (crc(r["doc_id"]) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= least) for r in rows)


def test_languages(spark, root, documents):
    texts = {i: t or "" for i, t, *_ in documents[0]}
    for row in jobs.languages(spark, root).collect():
        assert row["held_out"] == (crc(row["doc_id"]) % 5 == 0) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[row["doc_id"]]))


def test_filter_audit_runs_the_filters_in_every_order(spark, root, documents, labels):
    seen, judged = set(), []
    for doc_id, text, _, lang in sorted(documents[0], key=lambda r: r[0]):
        text = text or ""
        found = re.findall(WORD, text)
        fails = {
            "A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        judged.append((lang or "", fails, *(v == 1 for v in labels.get(doc_id, (0, 0)))))
    expected, shares = {}, Counter()
    for part in {d[0] for d in judged}:
        every = [d for d in judged if d[0] == part]
        for order in permutations("ABCDE"):
            left, gone = every, []
            for step, f in enumerate(order, 1):
                removed, left = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                alone = sum(d[1][f] and sum(d[1].values()) == 1 for d in every)
                again, lost = sum(d[1][f] for d in gone), [sum(d[i] for d in removed) for i in (2, 3)]
                expected[part, "".join(order), step] = [len(left), len(removed), again, alone, *lost]
                gone = gone + removed
                shares[part, f] += len(removed)
    for (part, order, step), values in expected.items():
        values.append(shares[part, order[step - 1]])
    columns = "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    assert {tuple(r)[:3]: list(r)[3:] for r in jobs.filter_audit(spark, root).select(*columns).collect()} == expected


def merkle_tree(nodes):
    """The root and, for every node, its siblings to the left and right at each level."""
    paths, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    paths[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, under = [sha256(*[nodes[i] for i in run]) for run in runs], [[leaf for i in run for leaf in under[i]] for run in runs]
    return nodes[0], paths


def test_dataset_manifest(spark, root, documents):
    def leaf(row, text):
        values = row[0], row[2], row[3], None if row[1] is None else len(row[1]), text
        return sha256(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])

    by_source = {}
    for row in sorted(documents[0], key=lambda r: r[0]):
        by_source.setdefault(row[2], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [merkle_tree([leaf(r, r[1]) for r in by_source[s]]) for s in sources]
    top, above = merkle_tree([t[0] for t in trees])
    expected = {}
    for source, (subroot, paths), upper in zip(sources, trees, above):
        for row, path in zip(by_source[source], paths):
            node = leaf(row, row[1].replace("\n", "") if row[1] and crc(row[0]) % 2 == 0 else row[1])
            for left, right in path + upper:
                node = sha256(*left, node, *right)
            proof = sha256(*[h for left, right in path + upper for h in left + right])
            expected[row[0]] = (leaf(row, row[1]), subroot, top, proof, node, node == top)
    columns = "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.dataset_manifest(spark, root).select(*columns).collect()}
    assert found == expected and {v[5] for v in found.values()} == {True, False}
