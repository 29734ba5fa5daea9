"""Small invented documents for the tests, odd ones included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, lang string"


def words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Texts that break careless code: NULL, blank, one word, odd spaces, other scripts, very long."""
    return [
        None, "", "   \n\t ", "one", "one two three four", "\x0btab\x0cfeed\rreturn\n\nlines\n", "Émile ÉMILE émile ÀB",
        "日本語 の 文章 です 日本語 の 文章 です", "a b c d", "\x01marked\x01 \x02text\x02", "x" * 50_000, "again and " * 20_000, "0" * 30_000,
        "emoji 😀 😀 password=😀secret12",
    ]


def docs(spark: SparkSession, texts: list[str | None], sources: list[str | None] = ("a", "b", None)) -> DataFrame:
    rows = [(i, t, sources[i % len(sources)], None if i % 5 == 0 else "xx") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
