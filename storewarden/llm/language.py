"""Language identification with n-gram filters that answer for all languages at once.

One Bloom filter holds the three-letter runs of every language: a slot is a bit
mask with one bit per language, so looking up a run at its slots and combining
the masks gives all languages that contain it. A text's runs are looked up, the
bits are counted per language, the hits expected by chance are taken off, and
the language with most hits left is predicted.

A NULL text, or one without letters, is ``und`` with score 0. Ties, and letters
no language knows, go to the language with more labelled texts. Repeated rows
each get the same answer. Added columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unit_hash, unpacked
from storewarden.llm.shingles import scrambled

# Training uses about this many different texts of each language, chosen by a hash, so that rare languages are learned too.
TRAINING_TEXTS = 5_000
# A language contains a run that occurs in this share of its texts, and in this part of the share in its main language.
MIN_SHARE = 0.02
MIN_OF_LARGEST = 0.3
PROBES = 2
SLOTS_PER_RUN = 8

_LETTERS = np.array([chr(i).isalpha() for i in range(0x110000)])
_BLANK = np.uint64(ord(" "))


def letter_runs(text: str | None) -> np.ndarray:
    """Codes of all runs of three letters or word ends in ``text``; empty if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _LETTERS[codes]
    if not letters.any():
        return np.empty(0, np.uint64)
    padded = np.full(len(codes) + 2, _BLANK, np.uint64)
    padded[1:-1] = np.where(letters, codes, _BLANK)
    runs = (padded[:-2] << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:]
    return runs[letters]


@dataclass(frozen=True)
class LanguageFilter:
    languages: tuple[str, ...]  # those with most labelled texts first
    slots: np.ndarray  # (slot, word of 64 languages)

    @staticmethod
    def build(languages: tuple[str, ...], runs: np.ndarray, holders: np.ndarray) -> LanguageFilter:
        """From pairs of a run and the index of a language that contains it."""
        size = 1 << max(10, int(SLOTS_PER_RUN * len(runs)).bit_length())
        slots = np.zeros((size, len(languages) // 64 + 1), np.uint64)
        bits = np.uint64(1) << (holders % 64).astype(np.uint64)
        for place in _places(runs, size):
            np.bitwise_or.at(slots, (place, holders // 64), bits)
        return LanguageFilter(languages, slots)

    def bits(self, masks: np.ndarray) -> np.ndarray:
        """How many of ``masks`` have each language's bit."""
        return np.array([np.count_nonzero(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))])

    def chance(self) -> np.ndarray:
        """The share of unknown runs that each language seems to contain."""
        return (self.bits(self.slots) / len(self.slots)) ** PROBES

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        runs = letter_runs(text)
        if not len(runs) or not self.languages:
            return "und", 0.0
        first, *others = _places(runs, len(self.slots))
        masks = self.slots[first]
        for place in others:
            masks = masks & self.slots[place]
        hits = np.maximum(self.bits(masks) - chance * len(runs), 0) / (1 - np.minimum(chance, 0.99))
        best = int(hits.argmax())
        return self.languages[best], float(hits[best] / hits.sum()) if hits.sum() else 0.0


def _places(runs: np.ndarray, size: int) -> list[np.ndarray]:
    hashed = scrambled(runs)
    return [(hashed >> np.uint64(i * 32)) & np.uint64(size - 1) for i in range(PROBES)]


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts of each language that have a run, for one batch after another."""
    for batch in batches:
        seen: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
            seen.setdefault(language, []).append(np.unique(letter_runs(text)))
        for language, runs in seen.items():
            run, texts = np.unique(np.concatenate(runs), return_counts=True)
            yield pa.RecordBatch.from_pydict({"language": pa.repeat(language, len(run)), "run": run.astype(np.int64), "texts": texts.astype(np.int64)})


def _by_language(values: dict[str, float]) -> Column:
    return F.create_map(*[F.lit(x) for item in (values or {"": 1}).items() for x in item])


def train(labelled: DataFrame, text: str = "text", language: str = "lang", limit: int = TRAINING_TEXTS) -> LanguageFilter:
    """Learn the filter from about ``limit`` different texts of each language in ``labelled``."""
    known = labelled.where(F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("language"))
    counts = known.groupBy("language").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("text").alias("different")).collect()
    rates = {r["language"]: min(1.0, limit / max(1, r["different"])) for r in counts}
    chosen = known.where(unit_hash("text") < F.element_at(_by_language(rates), F.col("language"))).distinct()
    texts = {r["language"]: r["n"] for r in chosen.groupBy("language").agg(F.count(F.lit(1)).alias("n")).collect()}
    labelled_texts = {r["language"]: r["n"] for r in counts}
    languages = tuple(sorted(texts, key=lambda x: (-labelled_texts[x], x)))
    # At most 1 / MIN_SHARE times the runs of a mean text are left for each language.
    frequent = (
        chosen.mapInArrow(_run_counts, "language string, run long, texts long")
        .groupBy("language", "run")
        .agg((F.sum("texts") / F.element_at(_by_language(texts), F.col("language"))).alias("share"))
        .where(F.col("share") >= MIN_SHARE)
        .toArrow()
    )
    runs, share = frequent["run"].to_numpy().astype(np.uint64), frequent["share"].to_numpy()
    holders = np.array([languages.index(x) for x in frequent["language"].to_pylist()], np.int64)
    _, inverse = np.unique(runs, return_inverse=True)
    largest = np.zeros(len(runs))
    np.maximum.at(largest, inverse, share)
    contained = share >= MIN_OF_LARGEST * largest[inverse]
    return LanguageFilter.build(languages, runs[contained], holders[contained])


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the predicted language's share of the hits."""

    chance = model.chance()

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py(), chance) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"]
        )

    answered = packed(docs, p=predicted(F.col(text)))
    return unpacked(answered, docs.columns, {"lang_pred": F.col("p")["lang_pred"], "score": F.col("p")["score"]})
