"""Keyed upsert (merge) of a batch of changed rows into a table.

Rows of ``changes`` replace the rows of ``target`` with the same key; target
rows whose key is absent from ``changes`` stay. Both sides are collapsed to one
row per key first, so merging the same changes twice gives the same table.
The plan is one anti join on the key plus a union: the target is shuffled by
key once, and the changes side, usually far smaller, may be broadcast by AQE
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_key(target: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The merged table: changes win on their keys, other target rows stay."""
    t = target.dropDuplicates(key)
    c = changes.dropDuplicates(key).select(*t.columns)
    return t.join(c.select(*key), key, "left_anti").unionByName(c)
