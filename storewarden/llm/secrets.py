"""Find credentials in text: known formats, and random strings that follow none.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained on samples that the known formats label: what they
match is random, the other words are ordinary. A long run of token characters
is a secret when the first model explains it better than the second, by the
ratio of their likelihoods.

A NULL text has no spans. Repeated rows get equal spans. Added columns replace
input columns of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unit_hash, unpacked
from storewarden.llm.spans import apart, listed, spans

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
MIN_VALUE = 6

# Training reads about this many texts, chosen by a hash of their text.
TRAINING_TEXTS = 5_000
# How much likelier a random string has to be, in nats per pair of characters and in all.
MIN_RATIO_PER_PAIR = 0.5
MIN_RATIO = 10.0

_FIRST, _SYMBOLS = 32, 95  # printable ASCII


def known_secrets(text: Column) -> dict[str, Column]:
    """Spans of assigned values, access keys and hexadecimal strings."""
    value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= MIN_VALUE
    return {"assign": spans(text, ASSIGNMENT, value), "access": spans(text, ACCESS_KEY), "hex": spans(text, HEX)}


def _codes(string: Column) -> Column:
    return F.transform(F.split(string, ""), lambda c: F.greatest(F.lit(0), F.least(F.lit(_SYMBOLS - 1), F.ascii(c) - _FIRST)))


def train(docs: DataFrame, text: str = "text", limit: int = TRAINING_TEXTS) -> list[float]:
    """The log-likelihood ratio of every pair of characters, from about ``limit`` texts."""
    share = min(1.0, limit / max(1, docs.count()))
    chosen = docs.where(unit_hash(F.col(text)) < share).select(F.col(text).alias("text"))
    found = chosen.select("text", F.concat(*known_secrets(F.col("text")).values()).alias("found"))
    values = F.transform("found", lambda s: F.regexp_extract(s["match"], r"([A-Za-z0-9+/_.-]+)=*$", 1))
    secret = found.where(F.size("found") > 0).select(F.lit(1).alias("random"), F.explode(values).alias("string"))
    words = found.where(F.size("found") == 0).select(F.explode(F.array_distinct(F.split("text", r"[^A-Za-z0-9_-]+"))).alias("string"))
    # Identifiers are also written in capitals.
    ordinary = words.select(F.lit(0).alias("random"), F.explode(F.array("string", F.upper("string"))).alias("string"))
    codes = secret.unionByName(ordinary).where(F.length("string") > 3).select("random", _codes(F.col("string")).alias("codes"))
    pairs = codes.select("random", F.explode(F.arrays_zip(F.expr("slice(codes, 1, size(codes) - 1)").alias("a"), F.expr("slice(codes, 2, size(codes) - 1)").alias("b"))).alias("p"))
    counts = {(r["random"], r["a"], r["b"]): r["n"] for r in pairs.groupBy("random", "p.a", "p.b").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = [[sum(counts.get((k, a, b), 0) for b in range(_SYMBOLS)) for a in range(_SYMBOLS)] for k in (0, 1)]
    alphabet = [chr(_FIRST + a).isalnum() for a in range(_SYMBOLS)]

    def log_likelihood(k: int, a: int, b: int) -> float:
        # Without samples any letter or digit is as likely as another.
        prior = (1.0 if alphabet[b] else 0.1) / (sum(alphabet) + 0.1 * (_SYMBOLS - sum(alphabet)))
        return math.log((counts.get((k, a, b), 0) + 20 * prior) / (totals[k][a] + 20))

    return [log_likelihood(1, a, b) - log_likelihood(0, a, b) for a in range(_SYMBOLS) for b in range(_SYMBOLS)]


def scan(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with the spans ``assign``, ``access``, ``hex`` and, apart from those, ``random``."""
    table = F.split(F.lit(" ".join(f"{r:.4f}" for r in ratios)), " ").cast("array<double>")

    def is_random(string: Column) -> Column:
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))
        pair = lambda state, code: F.when(state["last"] < 0, 0.0).otherwise(F.get(table, state["last"] * _SYMBOLS + code))
        ratio = F.aggregate(_codes(string), start, lambda s, c: F.struct(c.alias("last"), (s["sum"] + pair(s, c)).alias("sum")))["sum"]
        return ratio > F.greatest(F.lit(MIN_RATIO), MIN_RATIO_PER_PAIR * F.length(string))

    value = F.coalesce(F.col(text), F.lit(""))
    found = packed(docs, **known_secrets(value), candidates=spans(value, CANDIDATE, is_random))
    known = F.concat("assign", "access", "hex")
    return unpacked(found, docs.columns, {k: F.col(k) for k in ("assign", "access", "hex")} | {"random": apart(F.col("candidates"), known)})


def report() -> dict[str, Column]:
    """Counts and digests of the spans that ``scan`` adds."""
    known = {k: F.col(k) for k in ("assign", "access", "hex")}
    counts = {f"n_{k}": F.size(c).cast("long") for k, c in known.items()}
    return counts | {"base_sha256": F.sha2(listed(known, kind_first=False), 256), "spans": listed(known | {"random": F.col("random")}, kind_first=False)}
