"""Matching log lines against the table of known error signatures.

A line shows a signature when the signature's needle occurs in it, exactly and
case-sensitively. The signature table is a hand-curated dimension, the same at
every data size, so its rows become one array value of the plan and each line is
tested against them where it is read: no join and no shuffle, in batch jobs and
in streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shown_signatures(signatures: DataFrame, line: str | Column = "line") -> Column:
    """Sorted distinct (signature, category) structs whose needle occurs in ``line``; empty for NULL."""
    text = F.col(line) if isinstance(line, str) else line
    rows = signatures.select("signature", "needle", "category").collect()
    known = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in r.asDict().items()]) for r in rows])
    known = known.cast("array<struct<signature:string,needle:string,category:string>>")
    shown = F.filter(known, lambda s: F.contains(text, s["needle"]))
    return F.array_sort(F.array_distinct(F.transform(shown, lambda s: F.struct(s["signature"], s["category"]))))


def signature_matches(logs: DataFrame, signatures: DataFrame, keep: list[str], line: str = "line") -> DataFrame:
    """``keep`` columns, signature and category, one row per row of ``logs`` and signature its line shows."""
    return logs.select(*keep, F.explode(shown_signatures(signatures, line)).alias("_shown")).select(*keep, "_shown.signature", "_shown.category")
