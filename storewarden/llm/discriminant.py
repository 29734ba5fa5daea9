"""A quality score from a quadratic discriminant over statistics of each text.

A text is described by a few counts (words, different words, capitals, digits,
symbols, repeated lines and so on), as logarithms of shares, which are close to
normally distributed. Good and bad labelled texts each get a mean and a
covariance of these statistics. A class with few texts borrows from the
covariance of both classes, and both from a plain diagonal one, so that no
covariance is singular. The score is the probability of a good text under the two
normal distributions; their Cholesky factors are inverted once.

Means and covariances are sums over all labelled texts, added up by Spark, so the
labels need no sample. Equal texts with equal labels count once, however often
they occur.

A NULL text is empty and has statistics like any other. Without any label, or
with labels of one kind only, every text gets the share of good labels as its
score, 0.5 if there are none. Repeated rows get equal scores. Added columns
replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewarden.llm.frames import packed, unpacked

GOOD_FROM = 0.3
# So many texts' worth of the joint covariance are added to that of each class, and of a diagonal one to both.
BORROWED_TEXTS = 20.0
DIAGONAL_TEXTS = 2.0

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_SENTENCE_MARKS = b".,;:!?"
_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
_CONTINUATION = bytes(range(0x80, 0xC0))


def _statistics(text: bytes) -> list[float]:
    """Logarithms of a text's length and of the shares of its parts."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    letters = b"".join(words).translate(None, _CONTINUATION)
    n, size = len(words) + 1, len(letters) + 5

    def held(of: bytes) -> int:
        return len(letters) - len(letters.translate(None, of)) + 1

    shares = [
        n,
        size / n,
        (len(set(words)) + 1) / n,
        held(_CAPITALS) / size,
        held(_DIGITS) / size,
        held(_SENTENCE_MARKS) / n,
        held(_SYMBOLS) / n,
        (len(lines) + 1) / n,
        (len(lines) - len(set(lines)) + 1) / (len(lines) + 1),
    ]
    return np.log(shares).tolist()


STATISTICS = len(_statistics(b""))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    found = [_statistics(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.large_binary())]
    return pa.array(found, pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """``prior`` log odds, and for the bad and the good class a mean, an inverse Cholesky factor and its log determinant."""

    prior: float
    means: np.ndarray
    factors: np.ndarray
    log_scales: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        odds = np.full(len(x), self.prior)
        for sign, mean, factor, log_scale in zip((-1, 1), self.means, self.factors, self.log_scales):
            odds += sign * (log_scale - 0.5 * np.square((x - mean) @ factor.T).sum(1))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _moments(labelled: DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts, sum and sum of squares and products of the statistics of the bad and of the good class."""
    x = [F.col("x")[i] for i in range(STATISTICS)]
    pairs = list(zip(*np.tril_indices(STATISTICS)))
    sums = labelled.groupBy("good").agg(F.count(F.lit(1)).alias("n"), F.array(*map(F.sum, x)).alias("x"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("xx"))
    found = {r["good"]: r for r in sums.collect()}
    for good in (False, True):
        squares = np.zeros((STATISTICS, STATISTICS))
        if row := found.get(good):
            squares[np.tril_indices(STATISTICS)] = row["xx"]
            squares = squares + np.tril(squares, -1).T
        yield (row["n"], np.array(row["x"]), squares) if row else (0, np.zeros(STATISTICS), squares)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality") -> Discriminant:
    """Learn from the documents that have a label of 0 or 1."""
    known = labels.where(F.col(quality).isin(0, 1)).select(F.col(key).alias("key"), (F.col(quality) == 1).alias("good"))
    # Texts are measured where they are read; only their statistics meet the labels.
    labelled = docs.select(F.col(key).alias("key"), statistics(F.col(text)).alias("x")).join(known, "key").select("good", "x")
    (bad, *_), (good, *_) = moments = list(_moments(labelled.distinct()))
    if not bad or not good:
        flat = np.zeros((2, STATISTICS, STATISTICS))
        return Discriminant(500.0 * (bool(good) - bool(bad)), flat[:, 0], flat, np.zeros(2))
    means = np.stack([x / n for n, x, _ in moments])
    scatters = [xx - n * np.outer(mean, mean) for (n, _, xx), mean in zip(moments, means)]
    joint = sum(scatters) / (bad + good)
    joint = (joint * (bad + good) + DIAGONAL_TEXTS * np.diag(np.diag(joint) + 1e-3)) / (bad + good + DIAGONAL_TEXTS)
    covariances = [(s + BORROWED_TEXTS * joint) / (n + BORROWED_TEXTS) for s, (n, *_) in zip(scatters, moments)]
    factors = np.stack([np.linalg.inv(np.linalg.cholesky(c)) for c in covariances])
    return Discriminant(float(np.log(good / bad)), means, factors, np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))


def scored(x: Column, model: Discriminant) -> Column:
    """The probability of a good text for the ``statistics`` in ``x``."""

    @F.arrow_udf(T.DoubleType())
    def score(values: pa.Array) -> pa.Array:
        return pa.array(model.scores(values.flatten().to_numpy().reshape(-1, STATISTICS)), pa.float64())

    return score(x)


def rate(docs: DataFrame, model: Discriminant, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of ``GOOD_FROM``."""
    rated = packed(docs, s=scored(statistics(F.col(text)), model))
    return unpacked(rated, docs.columns, {"score": F.col("s"), "predicted": (F.col("s") >= GOOD_FROM).cast("int")})
