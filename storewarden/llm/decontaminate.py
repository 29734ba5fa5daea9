"""Find benchmark passages in documents by winnowing.

Both sides are cut into words and hashed in runs of ``RUN`` words. Of every
``WINDOW`` consecutive runs the one with the smallest hash is a fingerprint.
Equal passages of ``PASSAGE`` words have the same runs and so share at least one
fingerprint, which is what documents and items are joined on. A fingerprint
carries hashes of the passages around it, to which each match is then extended:
equal ones tell whether a whole passage is shared, and where. So texts are read,
but never shuffled.
An item shorter than a passage counts as one passage of its own length.

A NULL or empty text has no words, and an item without words occurs nowhere.
An item without id is listed as an empty string. Items of one id are one item.
Repeated documents get equal results. Added columns replace input columns of the
same name.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.llm.frames import packed, unpacked
from storewarden.sources.workspace import written

PASSAGE = 10
RUN = 5
WINDOW = PASSAGE - RUN + 1

# Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case and other letters as they are."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def _hashed_runs(hashes: str, length: int) -> Column:
    """A hash for each run of ``length`` entries of the array column ``hashes``."""
    every = F.sequence(F.lit(0), F.size(hashes) - length)
    run = lambda i: F.xxhash64(*[F.get(F.col(hashes), i + j) for j in range(length)])
    return F.when(F.size(hashes) >= length, F.transform(every, run)).otherwise(F.array().cast("array<bigint>"))


def _whole_runs(hashes: str, length: int) -> Column:
    """Every run of ``length`` words as a fingerprint of its own."""

    def found(run: Column, at: Column) -> Column:
        mark = F.xxhash64(run, F.lit(length))
        return F.struct(mark.alias("mark"), F.array(run).alias("around"), at.alias("start"), F.lit(length).alias("length"))

    return F.transform(_hashed_runs(hashes, length), found)


def fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """``df``, whose column ``words`` is replaced by one row per fingerprint.

    ``mark`` is its hash, ``around`` holds a hash for each passage that contains
    it, ``start`` is where the first of them starts, and ``length`` their length.
    Runs of each length in ``short`` are all fingerprints, for items of that length.
    """
    others = [c for c in df.columns if c != "words"]
    hashed = df.select(*others, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    runs = hashed.select("*", _hashed_runs("hashes", RUN).alias("runs"))
    windows = F.sequence(F.lit(0), F.size("runs") - WINDOW)
    smallest = F.transform(windows, lambda i: F.least(*[F.get(F.col("runs"), i + j) for j in range(WINDOW)]))
    least = runs.select("*", F.when(F.size("runs") >= WINDOW, smallest).otherwise(F.array().cast("array<bigint>")).alias("least"))

    def chosen(mark: Column, at: Column) -> Column:
        starts = [at - (WINDOW - 1) + j for j in range(WINDOW)]
        smallest_of = [F.coalesce(F.get(F.col("least"), s) == mark, F.lit(False)) for s in starts]
        # A passage is two runs, one after the other; NULL where the text has no room for it.
        inside = lambda s: (s >= 0) & (s + RUN < F.size("runs"))
        passages = F.array(*[F.when(inside(s), F.xxhash64(F.get(F.col("runs"), s), F.get(F.col("runs"), s + RUN))) for s in starts])
        found = F.struct(mark.alias("mark"), passages.alias("around"), starts[0].alias("start"), F.lit(PASSAGE).alias("length"))
        return F.when(reduce(or_, smallest_of), found)

    marks = [F.filter(F.transform("runs", chosen), lambda m: m.isNotNull())]
    marks += [_whole_runs("hashes", length) for length in short]
    return least.select(*others, F.explode(F.concat(*marks)).alias("m")).select(*others, "m.*")


def item_marks(items: DataFrame, item: str, text: str) -> tuple[DataFrame, list[int]]:
    """The items' fingerprints, and the lengths of items shorter than a passage."""
    cut = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    cut = written(cut.distinct(), "benchmark_words")
    short = sorted(r[0] for r in cut.where(F.size("words") < PASSAGE).select(F.size("words")).distinct().collect())
    marks = fingerprints(cut.where(F.size("words") >= PASSAGE), [])
    for length in short:
        marks = marks.unionByName(fingerprints(cut.where(F.size("words") == length), [length]).where(F.col("length") == length))
    found = marks.select("mark", "length", "item", F.col("around").alias("item_around")).distinct()
    return written(found, "benchmark_marks"), short


def passages(docs: DataFrame, items: DataFrame, text: str, item: str, item_text: str) -> DataFrame:
    """For each text with shared passages its ``key``, the number of words in them and their sorted ``items``."""
    marks, short = item_marks(items, item, item_text)
    # Hits belong to a text, so that copies and documents without id need no key of their own.
    found = fingerprints(docs.select(F.xxhash64(F.col(text)).alias("key"), words(F.col(text)).alias("words")), short).join(marks, ["mark", "length"])
    same = F.transform("around", lambda h, j: F.when(h == F.get("item_around", j), F.col("start") + j))
    hits = found.select("key", "length", "item", F.explode(F.filter(same, lambda s: s.isNotNull())).alias("start"))
    of_text = hits.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("hits"), F.array_sort(F.collect_set("item")).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    return written(of_text.select("key", F.size(covered).cast("long").alias("n_hit"), "items"), "benchmark_hits")


def mark_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` words inside shared passages, the sorted ``items`` they come from and ``contaminated``."""
    searched = packed(docs, key=F.xxhash64(F.col(text)), n_words=F.size(words(F.col(text))).cast("long"))
    marked = searched.join(passages(docs, items, text, item, item_text), "key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    of = F.coalesce("items", F.array().cast("array<string>"))
    return unpacked(marked, docs.columns, {"n_words": F.col("n_words"), "n_hit": n_hit, "items": of, "contaminated": n_hit > 0})


def uncontaminated(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with ``items``."""
    hit = written(passages(docs, items, text, item, item_text).select(F.col("key").alias("hit_key")), "benchmark_hit_keys")
    return docs.join(hit, F.xxhash64(F.col(text)) == F.col("hit_key"), "left_anti")
