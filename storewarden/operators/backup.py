"""What changed between two copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.operators import rows as R
from storewarden.sources.workspace import written

REMOVED, ADDED, UNCHANGED = "removed", "added", "unchanged"


def compared_rows(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Every distinct row of either copy with its ``change``; rows are equal when all columns are, NULLs included.

    Both copies go through one aggregation, in which an edited row counts as
    removed and added.
    """
    columns = current.columns
    sides = previous.select(*columns, F.lit(1).alias("_side")).unionByName(current.select(*columns, F.lit(2).alias("_side")))
    change = F.element_at(F.array(*map(F.lit, (REMOVED, ADDED, UNCHANGED))), F.bit_or("_side"))
    return sides.groupBy(*columns).agg(change.alias("change"))


def changed_rows(previous: DataFrame, current: DataFrame, compared: DataFrame) -> DataFrame:
    """The whole rows removed and added, each once, from the two copies and the comparison of their digested rows.

    Only these rows are fetched with their text. Short hashes of them sort out
    nearly all others where they are read, before whole rows are compared.
    """
    columns = current.columns
    differing = compared.filter(F.col("change") != F.lit(UNCHANGED))
    marked = written(differing.select("change", F.struct(*columns).alias("_row"), F.xxhash64(*columns).alias("_hash")), "changed-rows")

    def whole(side: DataFrame, change: str) -> DataFrame:
        asked = marked.filter(F.col("change") == F.lit(change))
        likely = side.select(*columns, F.xxhash64(*R.digested(current)).alias("_hash")).join(asked.select("_hash"), "_hash", "left_semi")
        found = likely.select(*columns, F.struct(*R.digested(current)).alias("_row")).join(asked.select("_row"), "_row", "left_semi")
        return found.select(*columns).distinct().withColumn("change", F.lit(change))

    return whole(previous, REMOVED).unionByName(whole(current, ADDED))


def rebuilt(previous: DataFrame, changes: DataFrame) -> DataFrame:
    """The current copy from the previous one and the rows added and removed since."""
    rows = {c: changes.filter(F.col("change") == F.lit(c)).drop("change") for c in (REMOVED, ADDED)}
    return previous.select(*rows[ADDED].columns).subtract(rows[REMOVED]).unionByName(rows[ADDED])
