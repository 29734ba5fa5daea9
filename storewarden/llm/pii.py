"""Find personal data in text: strict formats, and looser candidates that a boosted model accepts.

Generators propose every span that might be an address or a number of a person,
overlapping ones included. Boosted trees judge each by its form and by the words
before it. They learn from every text, in which candidates of equal form are
counted together. Personal data are the candidates that the strict formats
confirm, and the same addresses and phone numbers rewritten in loose form in
their place. Counterexamples are only candidates that
something speaks against, such as a wrong check digit, and confirmed data changed
that way, so that a corpus without any is no obstacle; the rest teach nothing.
The threshold is the lowest score at which nearly all accepted candidates of
held-back texts are right.

A NULL text has no spans. Repeated rows get equal spans. Without personal data
to learn from, only the strict formats count. Added
columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unpacked
from storewarden.llm.spans import apart, listed, replaced, spans, with_reach
from storewarden.sources.workspace import written

# Possessive runs, and starts at a run's first character or right after a match, keep long texts linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$"

# A date, as written year first or last.
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[\x20.-]*"
# Phone numbers without a country code have fewer digits.
LONG_NUMBER = 13

GENERATORS = {
    "address": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[a-z0-9-]++(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[a-z0-9-]++)++",
    "number": r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])",
}
CONTEXT = {
    "near_contact": r"(?i)(phone|tel|call|mobile|cell|fax|sms|whatsapp)\W*$",
    "near_address": r"(?i)(e-?mail|mail|contact|write to|reach)\W*$",
    "near_card": r"(?i)(card|visa|mastercard|account|iban|ssn|passport)\W*$",
}
CONTEXT_CHARACTERS = 24
FEATURES = ["length", "digits", "letters", "groups", "dots", "at_signs", "plus", "luhn", "ip", "date", *CONTEXT]

MIN_PRECISION = 0.98


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the last digit checks the others: every second digit from the right counts double, less 9 above 9."""
    digits = F.filter(F.split(F.reverse(_digits(match)), ""), lambda d: d != "").cast("array<int>")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def known_data(text: Column) -> dict[str, Column]:
    """Spans of e-mail addresses, IP addresses, payment cards and international phone numbers."""
    return {
        "email": spans(text, EMAIL),
        "ip": spans(text, IP, lambda m: m.rlike(IP_PARTS)),
        "card": spans(text, CARD, passes_luhn),
        "phone": spans(text, PHONE, lambda m: F.length(_digits(m)).between(8, 15)),
    }


def _described(candidate: Column, text: Column) -> dict[str, Column]:
    """The features of a candidate span."""
    match = candidate["match"]
    before = F.substring(text, F.greatest(F.lit(1), candidate["start"] + 1 - CONTEXT_CHARACTERS), F.least(F.lit(CONTEXT_CHARACTERS), candidate["start"]))
    values = {
        "length": F.length(match),
        "digits": F.length(_digits(match)),
        "letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
        "groups": F.size(F.split(match, "[^A-Za-z0-9]+")),
        "dots": F.regexp_count(match, F.lit(r"\.")),
        "at_signs": F.regexp_count(match, F.lit("@")),
        "plus": match.startswith("+"),
        "luhn": passes_luhn(match),
        "ip": match.rlike(IP_PARTS),
        "date": match.rlike(DATE),
    }
    return {name: value.cast("double") for name, value in (values | {n: before.rlike(p) for n, p in CONTEXT.items()}).items()}


def _ruled_out() -> Column:
    """Whether something speaks against a described candidate: a date, a wrong check digit, a part above 255, a domain that ends in a number."""
    match = F.col("match")
    is_number = F.col("letters") + F.col("at_signs") == 0
    wrong_digits = (F.col("digits") >= LONG_NUMBER) & (F.col("luhn") == 0) & (F.col("ip") == 0)
    wrong_ip = match.rlike(rf"^{IP}$") & (F.col("ip") == 0)
    return F.when(is_number, (F.col("date") == 1) | wrong_digits | wrong_ip).otherwise(match.rlike(r"[.)\]]\x20?[0-9-]+$"))


def candidates(texts: DataFrame) -> DataFrame:
    """One row per distinct candidate of ``texts`` (key, text, known): its span, features and label.

    The label is 1 if a strict format confirms the candidate, 0 if something
    speaks against it and it touches no confirmed span, and otherwise NULL.
    """
    proposed = F.concat(*[spans(F.col("text"), p) for p in GENERATORS.values()])

    def compared(reach: Callable[[Column], Column]) -> Column:
        confirmed = lambda c: reach(c["start"] + 2) + 1 >= c["end"]
        touching = lambda c: reach(c["end"]) > c["start"]
        return F.transform(proposed, lambda c: F.struct(c["start"], c["end"], c["match"], confirmed(c).alias("confirmed"), touching(c).alias("touching")))

    each = texts.select("key", "text", F.explode(with_reach(F.col("known"), compared)).alias("c"))
    described = each.select("key", "c.*", *[v.alias(n) for n, v in _described(F.col("c"), F.col("text")).items()])
    label = F.when(F.col("confirmed"), 1.0).when(~F.col("touching") & _ruled_out(), 0.0)
    return described.select("key", "start", "end", "match", label.alias("label"), *FEATURES)


def rewritten_data(texts: DataFrame) -> DataFrame:
    """Candidates made from the confirmed spans of ``texts`` (key, text and a column per kind), at the same places.

    Addresses and phone numbers in loose form have label 1, data of all kinds
    changed so that something speaks against them label 0.
    """

    def rewritten(kind: str, generator: str, label: float, forms: Callable[[Column], list[Column]]) -> Column:
        made = lambda s: lambda m: F.struct(s["start"].alias("start"), m.alias("match"), F.lit(label).alias("label"))
        each = F.flatten(F.transform(kind, lambda s: F.transform(F.array(*forms(s["match"])), made(s))))
        return F.filter(each, lambda c: c["match"].rlike(f"^(?:{GENERATORS[generator]})$"))

    def spelled(match: Column) -> list[Column]:
        name, domain = F.substring_index(match, "@", 1), F.substring_index(match, "@", -1)
        dots = lambda dot: F.replace(domain, F.lit("."), F.lit(dot))
        return [F.concat(name, F.lit(" (at) "), dots(" (dot) ")), F.concat(name, F.lit("[at]"), dots("[dot]")), F.concat(name, F.lit(" (at) "), domain), F.concat(name, F.lit(" @ "), domain)]

    def national(match: Column) -> list[Column]:
        number = F.regexp_replace(match, COUNTRY_CODE, "")
        return [number, F.concat(F.lit("0"), number)]

    def next_digit(match: Column) -> Column:
        return F.concat(F.substring(match, F.lit(1), F.length(match) - 1), F.translate(F.right(match, F.lit(1)), "0123456789", "1234567890"))

    made = F.concat(
        rewritten("email", "address", 1.0, spelled),
        rewritten("phone", "number", 1.0, national),
        rewritten("email", "address", 0.0, lambda m: [F.concat(F.substring_index(m, "@", 1), F.lit(" @ 3.50"))]),
        rewritten("phone", "number", 0.0, lambda m: [F.repeat(_digits(m), F.lit(2))]),
        rewritten("card", "number", 0.0, lambda m: [next_digit(m)]),
        rewritten("ip", "number", 0.0, lambda m: [F.regexp_replace(m, "^[0-9]+", "300")]),
    )
    each = texts.select("key", "text", F.explode(made).alias("c"))
    end = F.col("c.start") + F.length("c.match")
    described = each.select("key", "c.start", end.alias("end"), "c.match", "c.label", *[v.alias(n) for n, v in _described(F.col("c"), F.col("text")).items()])
    return described.where((F.col("label") == 1) | _ruled_out())


@dataclass(frozen=True)
class Judge:
    model: PipelineModel
    threshold: float

    def scores(self, found: DataFrame) -> DataFrame:
        return self.model.transform(found).withColumn("score", vector_to_array("probability")[1])


def train(docs: DataFrame, text: str = "text") -> Judge | None:
    """Fit the trees and their threshold on the labelled candidates and rewritten data of all texts."""
    texts = docs.select(F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    kinds = known_data(F.col("text"))
    confirmed = texts.select("*", *[c.alias(k) for k, c in kinds.items()]).withColumn("known", F.concat(*kinds))
    labelled = candidates(confirmed).where("label IS NOT NULL").unionByName(rewritten_data(confirmed))
    held_back = F.pmod("key", F.lit(3)) == 0
    forms = written(labelled.groupBy(held_back.alias("held_back"), "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")), "pii_training")
    learned = forms.where("NOT held_back")
    if learned.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="n", maxDepth=3, maxIter=10, stepSize=0.3, seed=7).fit(assembler.transform(learned))
    judge = Judge(PipelineModel([assembler, trees]), 1.0)
    steps = judge.scores(forms.where("held_back")).groupBy(F.floor(F.col("score") * 100).alias("step")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    right = n = 0.0
    threshold = 1.01
    for row in sorted(steps.collect(), key=lambda r: -r["step"]):
        right, n = right + row["right"], n + row["n"]
        if right >= MIN_PRECISION * n:
            threshold = row["step"] / 100
    return Judge(judge.model, max(threshold, 0.5))


def find(docs: DataFrame, judge: Judge | None, text: str = "text") -> DataFrame:
    """``docs`` with the spans ``email``, ``ip``, ``card``, ``phone`` and, apart from those, ``other``."""
    value = F.coalesce(F.col(text), F.lit(""))
    kinds = known_data(value)
    found = packed(docs, key=F.xxhash64(F.col(text)), **kinds)
    known = F.concat(*map(F.col, kinds))
    if judge is None:
        return unpacked(found, docs.columns, {k: F.col(k) for k in kinds} | {"other": F.array().cast("array<struct<start:int,end:int,match:string>>")})
    searched = docs.select(F.xxhash64(F.col(text)).alias("key"), value.alias("text")).withColumn("known", F.array().cast("array<struct<start:int,end:int>>"))
    accepted = judge.scores(candidates(searched)).where((F.col("score") >= judge.threshold) & F.col("label").isNull())
    others = accepted.groupBy("key").agg(F.collect_set(F.struct("start", "end", "match")).alias("others"))
    joined = found.join(written(others, "pii_accepted"), "key", "left")
    other = apart(F.coalesce("others", F.array().cast("array<struct<start:int,end:int,match:string>>")), known)
    return unpacked(joined, docs.columns, {k: F.col(k) for k in kinds} | {"other": other})


def report() -> dict[str, Column]:
    """Counts and digests of the spans that ``find`` adds."""
    known = {k: F.col(k) for k in ("email", "ip", "card", "phone")}
    counts = {f"n_{k}": F.size(c).cast("long") for k, c in known.items()}
    return counts | {"base_sha256": F.sha2(listed(known, kind_first=True), 256), "spans": listed(known | {"other": F.col("other")}, kind_first=True)}


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """``found`` with the text of every span replaced by its kind in brackets."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind}]").alias("name")))

    return found.withColumn(text, replaced(F.col(text), F.concat(*map(named, ("email", "ip", "card", "phone", "other")))))
