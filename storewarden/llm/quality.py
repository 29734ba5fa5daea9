"""Quality rules for documents and for the hosts they come from.

Every document is measured and held against rules. One that fails the base rule
or has too many symbols is rejected by itself; repeated lines also occur in good
documents and count only towards the host. Rule failures are then
counted per host, and each host's failure rate is shrunk towards the rate of all
hosts with a beta prior fitted to them, so that a host with three documents is
not judged on three documents. Documents of a host whose shrunk rate is too high
are rejected with it.

A NULL or empty text has no words and fails. A NULL host is a host of its own.
Repeated rows count as often as they occur and each gets its verdict. Added
columns replace input columns of the same name.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storewarden.llm.frames import packed, unpacked
from storewarden.llm.shingles import window_hashes
from storewarden.sources.workspace import written

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES_PER_WORD = 0.02
# A host is rejected when its shrunk failure rate of one rule exceeds this.
MAX_HOST_FAILURE_RATE = 0.6

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULES = ("base_failed", "too_many_symbols", "too_many_repeated_lines")

_CONTINUATION = bytes(range(0x80, 0xC0))


def _measure(text: bytes | None) -> tuple[int, ...]:
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) >= 3:
        _, inverse, counts = np.unique(window_hashes(words, 3), return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[i : i + len(again)] |= again
        repeated = int(covered.sum())
    return (
        len(words),
        len(b"".join(words).translate(None, _CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(Counter(lines)),
        repeated,
    )


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measures(text: pa.Array) -> pa.Array:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows."""
    rows = [_measure(t.as_buffer().to_pybytes() if t.is_valid else None) for t in text.cast(pa.large_binary())]
    columns = zip(*rows) if rows else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], MEASURES)


def _failures(m: Column) -> dict[str, Column]:
    n = m["n_words"]
    return {
        "base_failed": (n < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * n),
        "too_many_symbols": m["n_symbols"] > MAX_SYMBOLS_PER_WORD * n,
        "too_many_repeated_lines": m["n_dup_lines"] > MAX_DUPLICATE_LINES_PER_WORD * n,
    }


def beta_prior(hosts: DataFrame, rule: str) -> tuple[float, float]:
    """The beta distribution whose mean and spread match the hosts' failure rates, by the method of moments."""
    n, failed = F.col("n"), F.col(rule)
    row = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(failed).alias("failed"), F.sum(failed * failed / n).alias("squares")
    ).first()
    if not row["n"]:
        return 1.0, 1.0
    mean = (row["failed"] + 0.5) / (row["n"] + 1.0)
    spread = row["squares"] / row["n"] - (row["failed"] / row["n"]) ** 2
    chance = mean * (1 - mean)
    between = max(spread - chance * row["hosts"] / row["n"], chance / 1e4)
    strength = max(chance / between - 1, 1.0)
    return mean * strength, (1 - mean) * strength


def host_verdicts(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """One row per host: documents, failures of each rule, shrunk rates and whether the host is rejected."""
    measured = docs.select(F.col(host).alias("host"), measures(F.col(text)).alias("m"))
    failed = measured.select("host", *[c.cast("long").alias(r) for r, c in _failures(F.col("m")).items()])
    hosts = written(failed.groupBy("host").agg(F.count(F.lit(1)).alias("n"), *[F.sum(r).alias(r) for r in RULES]), "host_rules")
    rates = {}
    for rule in RULES:
        a, b = beta_prior(hosts, rule)
        rates[f"{rule}_rate"] = (F.col(rule) + a) / (F.col("n") + a + b)
    return hosts.withColumns(rates).withColumn("host_rejected", F.greatest(*rates) > MAX_HOST_FAILURE_RATE)


def judge(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``host_rejected`` and ``kept``, which too many symbols rule out as well."""
    hosts = host_verdicts(docs, host, text).select(F.col("host").alias("judged_host"), "host_rejected")
    measured = packed(docs, host=F.col(host), m=measures(F.col(text)))
    judged = measured.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left")
    failures = _failures(F.col("m"))
    base_failed = failures["base_failed"]
    kept = ~base_failed & ~failures["too_many_symbols"]
    host_rejected = F.coalesce(F.col("host_rejected"), F.lit(False))
    added = {m: F.col("m")[m] for m in MEASURES}
    return unpacked(judged, docs.columns, added | {"base_failed": base_failed, "host_rejected": host_rejected, "kept": kept & ~host_rejected})
