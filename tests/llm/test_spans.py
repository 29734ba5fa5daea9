"""Credentials and personal data, against plain scans with the formats as they are usually written.

All credentials, addresses and numbers here are made up for the tests.
"""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from storewarden.llm import pii, secrets
from storewarden.llm.spans import apart
from tests.llm.made import SCHEMA, docs, odd_texts, words

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    numbers = [int(d) for d in reversed(digits(text))]
    return sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(numbers)) % 10 == 0


def scanned(text):
    text = text or ""
    of = lambda pattern, keep: [(m.start(), m.end()) for m in re.finditer(pattern, text) if keep(m)]
    return {
        "assign": of(ASSIGNMENT, lambda m: len(m[2]) >= 6),
        "access": of("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": of("[0-9a-f]+", lambda m: len(m[0]) >= 24),
        "email": of(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": of(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": of(r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m[0])) <= 19 and luhn(m[0])),
        "phone": of(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m[0])) <= 15),
    }


def random_texts():
    rng = random.Random(4)
    pieces = [
        ["a", "b.", "@", ".c", "_", "-", "x@y.z", " ", "%"], ["1", "25", "255", "256", "007", ".", "1.2.3.4", " ", "-"],
        ["4111", "1111", " ", "-", "  ", "0", "4111 1111 1111 1111", "5"], ["+", "1", "(20)", " ", ".", "-", "99", "x", "+44 20 7946"],
        ["token", "secret", "=", ":", " ", '"', "'", "abc", "def123", "api_key", "APIKEY", "-"], ["AKIA", "A1B2C3D4", "z", "0123abcd", "AKIA" + "Q7" * 8, "deadbeef" * 3],
    ]
    return ["".join(rng.choice(kind) for _ in range(rng.randint(1, 25))) for kind in pieces for _ in range(150)]


def test_known_formats_match_plain_scans(spark):
    texts = random_texts() + [t for t in odd_texts() if len(t or "") < 1000]
    kinds = pii.known_data, secrets.known_secrets
    df = docs(spark, texts)
    for kind in kinds:
        found = df.select("doc_id", *[c.alias(n) for n, c in kind(df["text"]).items()]).collect()
        for row in found:
            for name, spans in row.asDict(recursive=True).items():
                if name != "doc_id":
                    text = texts[row["doc_id"]]
                    assert [(s["start"], s["end"]) for s in spans or []] == scanned(text)[name], (name, text)


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(5)
    key = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    prose = lambda: " ".join(rng.choice(["customer", "account", "window", "manager", "request", "handler", "internal", "report"]) for _ in range(40))
    training = docs(spark, [prose() for _ in range(100)] + [f"token={key(30)}" for _ in range(60)])
    ratios = secrets.train(training.select("text"))
    held_out = [key(32), "customer_account_request_handler", "WINDOWMANAGERREQUESTHANDLER", f"secret = {key(28)}"]
    found = {r["doc_id"]: r for r in secrets.scan(docs(spark, held_out), ratios).collect()}
    assert [len(found[i]["random"]) for i in range(4)] == [1, 0, 0, 0]
    assert len(found[3]["assign"]) == 1


def test_personal_data_in_loose_form_is_accepted_only_with_a_model(spark):
    rng = random.Random(6)
    number = lambda: f"{rng.randint(20, 99)} {rng.randint(1000, 9999)} {rng.randint(1000, 9999)}"
    texts = [f"{' '.join(words(rng, 5))} phone: +44 {number()} end" for _ in range(150)] + [f"{' '.join(words(rng, 5))} order 10{number()}99 end" for _ in range(150)]
    df = docs(spark, texts)
    judge = pii.train(df.select("text"))
    found = pii.find(df, judge).collect()
    assert len(found) == 300
    assert all(len(r["phone"]) == 1 for r in found if r["doc_id"] < 150)
    assert sum(len(r["other"]) for r in found if r["doc_id"] >= 150) <= 3
    assert pii.train(docs(spark, ["nothing here"]).select("text")) is None


@pytest.mark.parametrize("wrong_numbers", [True, False])
def test_held_out_personal_data_in_loose_form_is_found(spark, wrong_numbers):
    rng = random.Random(7)
    number = lambda: f"{rng.randint(20, 99)} {rng.randint(1000, 9999)} {rng.randint(1000, 9999)}"
    name = lambda: words(rng, 1)[0]
    unchecked = lambda: next(n for n in iter(lambda: str(rng.randint(10**15, 10**16 - 1)), "") if not luhn(n))
    prose = lambda: " ".join(words(rng, 6))
    training = [f"{prose()} +44 {number()} {prose()} {name()}@{name()}.org {prose()} {unchecked() if wrong_numbers else ''} end" for _ in range(150)]
    # Loose forms already in the corpus don't count against themselves.
    training += [f"{prose()} 0{number()} {prose()} {name()} (at) {name()} (dot) org end" for _ in range(600)]
    judge = pii.train(docs(spark, training).select("text"))
    loose = [m for _ in range(20) for m in (f"0{number()}", number(), f"{name()} (at) {name()} (dot) org", f"{name()}[at]{name()}.net")]
    others = [unchecked() for _ in range(20)] + ["2024-01-15", "31.12.1999", "300.400.500.600", "5 @ 3.50"]
    texts = [f"{prose()}, {m}, {prose()}" for m in loose + others]
    found = {r["doc_id"]: [s["match"] for s in r["other"]] for r in pii.find(docs(spark, texts), judge).collect()}
    assert sum(found[i] == [m] for i, m in enumerate(loose)) >= 0.95 * len(loose)
    assert not any(found[len(loose) + i] for i in range(len(others)))


def test_the_only_text_with_personal_data_among_many_is_learned_from(spark):
    many = spark.range(200_000).select(F.concat(F.lit("nothing in text "), F.col("id").cast("string")).alias("text"))
    for made_up in ("write to bob@example.org now", "write to eve@example.org now"):
        assert pii.train(many.union(spark.createDataFrame([(made_up,)], "text string"))) is not None


def test_redaction_names_what_it_removes(spark):
    found = pii.find(docs(spark, ["write to ann@example.org or 10.0.0.1"]), None)
    assert pii.redact(found).first()["text"] == "write to [email] or [ip]"
    # A span's text may occur again inside of other text, and spans may overlap.
    texts = ["1.2.3.4 and 21.2.3.456", "call +1.2.3.4.56789 or 10.0.0.1", None, "none"]
    redacted = {r["doc_id"]: r["text"] for r in pii.redact(pii.find(docs(spark, texts), None)).collect()}
    assert redacted == {0: "[ip] and 21.2.3.456", 1: "call [phone] or [ip]", 2: None, 3: "none"}


def test_texts_with_very_many_matches(spark):
    def seconds(matches):
        text = docs(spark, [" ".join(f"a{i}@b.org 10.0.{i % 300}.1" for i in range(matches))])
        start = time.monotonic()
        row = pii.find(text, None).select(*[c.alias(n) for n, c in pii.report().items()]).first()
        assert (row["n_email"], row["n_ip"]) == (matches, sum(i % 300 < 256 for i in range(matches)))
        assert spark.range(1).select(F.size(apart(*[F.transform(F.sequence(F.lit(0), F.lit(matches)), lambda i: F.struct((4 * i + k).alias("start"), (4 * i + k + 2).alias("end"))) for k in (0, 1)]))).first()[0] == 0
        return time.monotonic() - start

    seconds(1000)
    assert seconds(100_000) < 30 * max(1.0, seconds(10_000))


def test_empty_tables_repeated_rows_and_clashing_columns(spark):
    ratios = secrets.train(spark.createDataFrame([], SCHEMA).select("text"))
    assert secrets.scan(spark.createDataFrame([], SCHEMA), ratios).count() == 0
    assert pii.find(spark.createDataFrame([], SCHEMA), None).count() == 0
    some = docs(spark, ["token=abcdef12 a@b.c"]).selectExpr("*", "'mine' AS row", "1 AS hex", "2 AS email", "3 AS candidates")
    for rows in (secrets.scan(some.union(some), ratios).collect(), pii.find(some.union(some), None).collect()):
        assert [(r["row"], r["candidates"]) for r in rows] == [("mine", 3)] * 2
