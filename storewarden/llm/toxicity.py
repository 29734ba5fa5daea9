"""Toxicity scores by weak supervision.

Many weak voters look at each text: a seed lexicon, groups of words that a
sample of labelled texts ties to toxicity, and patterns such as shouting. A
generative label model (two hidden classes, each voter with its own hit rate in
either class) is fitted to how often the voters agree over all texts. Voters that
agree more than their classes explain are correlated and count for less. The
model's posterior labels then train a linear classifier on words, which scores
every text.

A NULL or empty text has no words and gets the score of a text without any known
word. Repeated rows get equal scores. Added columns replace input columns of the
same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unit_hash, unpacked
from storewarden.sources.workspace import written

# Insults that hold without any training text.
SEED_WORDS = frozenset(
    "asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak garbage idiot idiotic imbecile jerk "
    "loser moron pathetic pig scum scumbag shit stupid trash ugly vermin worthless".split()
)
SEED_WEIGHT = 4.0
# About this many labelled texts choose the words, and as many texts with posterior labels train the classifier.
LABELLED_TEXTS = 20_000
TRAINING_TEXTS = 20_000
MAX_WORDS = 512
WORD_GROUPS = 8
MIN_TEXTS = 3

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            for word in distinct_words(text):
                counts.setdefault(word, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(counts, pa.string()), "clean": [c[0] for c in counts.values()], "toxic": [c[1] for c in counts.values()]},
            schema=pa.schema([("word", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
        )


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """The different ``text`` and ``toxic`` of about ``LABELLED_TEXTS`` documents with a label of 0 or 1.

    They are chosen among the labels, by a hash of their key, so that only those
    few meet the texts.
    """
    known = labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic"))
    chosen = known.where(unit_hash("key") < min(1.0, LABELLED_TEXTS / max(1, known.count())))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return written(texts.join(F.broadcast(chosen), "key").select("text", "toxic").distinct(), "toxicity_labels")


def telling_words(labelled: DataFrame) -> tuple[list[str], float]:
    """The words most tied to toxic texts beyond chance, strongest first, and the share of toxic texts."""
    n, positive = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not positive or positive == n:
        return [], 0.1
    rate = positive / n
    counts = labelled.mapInArrow(_word_counts, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    seen = F.col("clean") + F.col("toxic")
    observed = F.col("toxic") / seen
    gain = F.col("toxic") * F.log(observed / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - observed) / (1 - rate))).otherwise(0.0)
    # A word must stand out even as the luckiest of all words.
    words = counts.where((F.col("toxic") >= MIN_TEXTS) & (observed > 2 * rate)).withColumn("gain", gain)
    least = float(np.log(20.0 * max(1, counts.where(seen >= MIN_TEXTS).count())))
    rows = words.where(F.col("gain") > least).orderBy(F.desc("gain"), "word").limit(MAX_WORDS).collect()
    return [r["word"] for r in rows], rate


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class Voters:
    groups: tuple[frozenset[str], ...]

    def votes(self, text: str | None) -> int:
        """One bit per voter that finds something."""
        words = distinct_words(text)
        text = text or ""
        found = [not words.isdisjoint(g) for g in self.groups]
        found += [len(text) > 20 and text.isupper(), "!!" in text]
        return sum(1 << i for i, hit in enumerate(found) if hit)

    def __len__(self) -> int:
        return len(self.groups) + 2


def label_model(patterns: np.ndarray, counts: np.ndarray, rate: float, rounds: int = 200) -> tuple[float, np.ndarray]:
    """Fit the two-class model to vote patterns (pattern, voter) and their counts.

    Returns an intercept and one weight per voter and vote; the posterior of a
    pattern is the logistic function of their sum.
    """
    voters = patterns.shape[1]
    hit = np.stack([np.full(voters, 0.01), np.full(voters, 0.4)])
    shrink = np.ones(voters)
    for step in range(rounds):
        log_hit, log_miss = np.log(hit), np.log(1 - hit)
        weight = np.stack([log_miss[1] - log_miss[0], log_hit[1] - log_hit[0]]) * shrink
        intercept = np.log(rate / (1 - rate))
        posterior = _sigmoid(intercept + np.where(patterns, weight[1], weight[0]).sum(1))
        for k, p in enumerate((1 - posterior, posterior)):
            mass = p * counts
            hit[k] = np.clip((mass @ patterns + 0.5 * hit.mean(0)) / (mass.sum() + 0.5), 1e-5, 1 - 1e-5)
        rate = float(np.clip(posterior @ counts / counts.sum(), 1e-4, 0.5))
        if step % 20 == 19:  # agreement within a class that independent voters would not show
            excess = np.zeros((voters, voters))
            for k, p in enumerate((1 - posterior, posterior)):
                mass = p * counts
                centred = patterns - hit[k]
                spread = np.sqrt(hit[k] * (1 - hit[k]))
                excess += (centred.T * mass) @ centred / max(counts.sum(), 1.0) / np.outer(spread, spread)
            np.fill_diagonal(excess, 0)
            shrink = 1 / (1 + np.maximum(excess, 0).sum(1))
    return intercept, weight


@dataclass(frozen=True)
class ToxicityModel:
    words: dict[str, int]
    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        hits = [self.words[w] for w in distinct_words(text) & self.words.keys()]
        return float(_sigmoid(self.intercept + self.weights[hits].sum()))


def _present(rows: list[list[int]], width: int) -> np.ndarray:
    """One row of word presence per text, with a last column of ones."""
    x = np.zeros((len(rows), width + 1), np.float32)
    x[:, width] = 1
    for i, hits in enumerate(rows):
        x[i, hits] = 1
    return x


def _logistic(x: np.ndarray, target: np.ndarray, expected: np.ndarray | None = None, rounds: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; weights that no text tells about stay as ``expected``."""
    expected = np.zeros(x.shape[1], np.float32) if expected is None else expected
    w = ahead = expected
    step_size = 1 / np.maximum(np.square(x).mean(0), 1e-3)
    target = target.astype(np.float32)
    for step in range(rounds):
        gradient = x.T @ (_sigmoid(x @ ahead) - target) / np.float32(len(x)) + np.float32(penalty) * (ahead - expected)
        new = ahead - np.float32(0.5) * gradient * step_size
        w, ahead = new, new + np.float32(step / (step + 3)) * (new - w)
    return w


def train(labelled: DataFrame, docs: DataFrame, text: str = "text") -> ToxicityModel:
    """Learn from ``labelled`` texts (text, toxic) and from how the voters agree over all of ``docs``."""
    words, rate = telling_words(labelled)
    lexicon = [SEED_WORDS, *[frozenset(words[i::WORD_GROUPS]) for i in range(WORD_GROUPS)]]
    voters = Voters(tuple(lexicon))

    @F.arrow_udf("int")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array([voters.votes(t.as_py()) for t in texts], pa.int32())

    # Copies count once, here and in the sample. There are at most 2 ** voters rows.
    content = F.xxhash64(F.col(text))
    voted = docs.select(votes(F.col(text)).alias("votes"), content.alias("content")).groupBy("votes").agg(F.approx_count_distinct("content").alias("count")).toArrow()
    if not voted.num_rows:
        return ToxicityModel({}, np.zeros(0), float(np.log(rate / (1 - rate))))
    patterns = voted["votes"].to_numpy()[:, None] >> np.arange(len(voters)) & 1
    intercept, weight = label_model(patterns.astype(float), voted["count"].to_numpy().astype(float), rate)

    known = {w: i for i, w in enumerate(sorted(SEED_WORDS | set(words)))}

    @F.arrow_udf("votes int, words array<int>")
    def features(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        found = [sorted(known[w] for w in distinct_words(t) & known.keys()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(map(voters.votes, texts), pa.int32()), pa.array(found, pa.list_(pa.int32()))], ["votes", "words"])

    share = min(1.0, TRAINING_TEXTS / int(voted["count"].to_numpy().sum()))
    chosen = docs.where(unit_hash(F.col(text), F.lit("posterior")) < share).select(content.alias("content"), features(F.col(text)).alias("f"))
    sample = chosen.select("content", "f.*").distinct().toArrow()
    if not sample.num_rows:
        return ToxicityModel({}, np.zeros(0), float(intercept))
    hits = sample["votes"].to_numpy()[:, None] >> np.arange(len(voters)) & 1
    posterior = _sigmoid(intercept + np.where(hits, weight[1], weight[0]).sum(1))
    expected = np.array([SEED_WEIGHT * (w in SEED_WORDS) for w in known] + [0], np.float32)
    weights = _logistic(_present(sample["words"].to_pylist(), len(known)), posterior, expected)

    # The labelled texts set the scale, so that 0.5 parts them best.
    checked = labelled.select(features(F.col("text")).alias("f"), "toxic").select("f.words", "toxic").toArrow()
    if checked.num_rows:
        raw = _present(checked["words"].to_pylist(), len(known)) @ weights
        slope, shift = _logistic(np.stack([raw / 4, np.ones_like(raw)], 1), checked["toxic"].to_numpy(), rounds=2000)
        if slope > 0:
            weights = weights * slope / 4
            weights[-1] += shift
    return ToxicityModel(known, weights[:-1], float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of 0.5."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    rated = packed(docs, s=scored(F.col(text)))
    return unpacked(rated, docs.columns, {"score": F.col("s"), "predicted": (F.col("s") >= 0.5).cast("int")})
