"""What each of several filters removes, in every order they could run in.

A document that fails some filters survives exactly those sets of filters that
hold none of them. With five filters there are 32 sets, so one 32-bit word tells
for each set whether the document survives it. Adding up the words bit by bit
gives the survivors of every set, and all else is a difference between two sets:
what a filter removes after others, what it alone would catch, and its fair
share over all orders.

Words are added with carry-save adders: three words of equal weight become one
of that weight and one of twice the weight, for all 32 bits at once. Each Spark
task adds up its own documents, so only one row per part and label is shuffled.

A NULL text is empty, and a NULL part is the part ''. A document without id is no
copy of another. Repeated rows are separate documents, none of which comes before
the other. A document with several labels has a label if any of them says so. An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewarden.sources.workspace import written

# A: too short, B: too repetitive, C: too many capitals, D: holds markup symbols, E: a copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"

_SETS = 1 << len(FILTERS)
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))
# For each set of failed filters, a word with one bit per set of filters that a document survives.
SURVIVED = np.array([sum(1 << s for s in range(_SETS) if not s & failed) for failed in range(_SETS)], np.uint32)


def _failed(text: bytes) -> int:
    """The filters that depend on the text alone, as bits."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text.translate(None, _CONTINUATION)),
        len(text) > len(text.translate(None, SYMBOLS)),
    )
    return sum(1 << i for i, fail in enumerate(fails) if fail)


@F.arrow_udf(T.IntegerType())
def failed_filters(texts: pa.Array) -> pa.Array:
    return pa.array([_failed(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts.cast(pa.large_binary())], pa.int32())


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first."""
    counts = np.zeros(32, np.int64)
    weight = 1
    while len(words):
        carried = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            either = a ^ b
            carried.append((a & b) | (either & c))
            words = np.concatenate([either ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carried) if carried else words[:0], 2 * weight
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The survivors of every set of filters, for each part and label of a batch."""
    for batch in batches:
        keys: dict[tuple, list[int]] = {}
        for i, group in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "good", "toxic")))):
            keys.setdefault(group, []).append(i)
        words = SURVIVED[batch.column("failed").to_numpy()]
        part, good, toxic = zip(*keys) if keys else ((), (), ())
        counts = [bit_counts(words[rows]).tolist() for rows in keys.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), pa.array(good, pa.bool_()), pa.array(toxic, pa.bool_()), pa.array(counts, pa.list_(pa.int64()))],
            ["part", "good", "toxic", "survivors"],
        )


def judged(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """``part``, ``failed`` filters as bits, ``good`` and ``toxic`` of every document."""
    content = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.unhex(F.md5(content)).alias("content"), failed_filters(F.col(text)).alias("failed")
    )
    narrow = written(narrow, "filter_failures")
    # Each text's first document is looked up by its own id, so that a text of millions of copies is no hot key.
    firsts = narrow.groupBy("content").agg(F.min("key").alias("key")).withColumn("first", F.lit(True))
    says = [F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy(F.col(key).alias("key")).agg(*says)
    copy = F.col("first").isNull() & F.col("key").isNotNull()
    found = narrow.join(firsts, ["key", "content"], "left").join(known, "key", "left")
    failed = F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)
    return found.select("part", failed.cast("int").alias("failed"), *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])


def survivors(documents: DataFrame) -> DataFrame:
    """``part`` and ``sets``: for each set of filters, as bits, how many documents, good ones and toxic ones survive it."""
    counted = documents.mapInArrow(_survivors, "part string, good boolean, toxic boolean, survivors array<bigint>")
    each = counted.select("part", "good", "toxic", F.posexplode("survivors").alias("set", "n"))
    label_sums = [F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    sums = each.groupBy("part", "set").agg(F.sum("n").alias("all"), *label_sums)
    return sums.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("set", "all", "good", "toxic"))).alias("sets"))


def _bits(letters: Column) -> Column:
    return sum((F.when(F.contains(letters, F.lit(f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def order_report(sets: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it, from the ``survivors`` of every set."""
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = sets.select("part", "sets", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = _bits(F.substring("filter_order", F.col("step"), F.lit(1)))
    before = _bits(F.substring("filter_order", F.lit(1), F.col("step") - 1))
    at = {"none": F.lit(0), "before": before, "after": before + own, "own": own, "others": _SETS - 1 - own, "every": F.lit(_SETS - 1)}
    looked_up = steps.select("part", "filter_order", "step", own.alias("filter"), *[F.get("sets", s.cast("int")).alias(n) for n, s in at.items()])
    removed = F.col("before.all") - F.col("after.all")
    rows = looked_up.select(
        "part", "filter_order", "step", "filter",
        F.col("after.all").alias("kept"),
        removed.alias("removed"),
        (F.col("none.all") - F.col("own.all") - removed).alias("redundant"),
        (F.col("others.all") - F.col("every.all")).alias("unique_fails"),
        (F.col("before.good") - F.col("after.good")).alias("good_lost"),
        (F.col("before.toxic") - F.col("after.toxic")).alias("toxic_lost"),
    )
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id", text: str = "text") -> DataFrame:
    """What every filter keeps, removes and repeats at every place in every order, per part."""
    return order_report(survivors(judged(docs, labels, part, key, text)))
