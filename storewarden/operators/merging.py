"""Move all stores into one under new ids that keep every link."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.sources.workspace import written

KINDS = "conversation", "message", "summary"
MERGED = "merged"
# Ids of one store that differ only in these last bits are numbered together.
BLOCK_BITS = 12


def _id_columns(table: DataFrame) -> dict[str, str]:
    return {kind: f"{kind}_id" for kind in KINDS if f"{kind}_id" in table.columns}


def held_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """(kind, store_id, old_id) of every id that any table holds, if only in a reference to a missing row."""
    found = [
        df.select(F.lit(kind).alias("kind"), "store_id", F.col(column).alias("old_id")).filter(F.col(column).isNotNull())
        for df in tables.values()
        for kind, column in _id_columns(df).items()
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def _place(old_id: str) -> Column:
    """The place of an id in its block."""
    return F.col(old_id).bitwiseAND((1 << BLOCK_BITS) - 1)


def numbered(ids: DataFrame) -> DataFrame:
    """``ids`` with a ``new_id`` of its own each. Write the result before using it twice: numbers depend on how rows are dealt.

    Ids are numbered by the block, so that a short table of blocks can renumber a long table of rows.
    """
    block = F.struct("kind", "store_id", F.shiftright("old_id", BLOCK_BITS).alias("block")).alias("_block")
    first = F.shiftleft(F.monotonically_increasing_id(), BLOCK_BITS) + 1
    blocks = ids.select(block).distinct().withColumn("_first", first)
    return ids.withColumn("_block", block).join(blocks, "_block").select(*ids.columns, (F.col("_first") + _place("old_id")).alias("new_id"))


def merged(table: DataFrame, mapping: DataFrame) -> DataFrame:
    """The distinct rows of ``table`` as rows of the merged store, by a ``mapping`` from ``numbered``; equal rows that this makes are kept."""
    block = F.shiftright("old_id", BLOCK_BITS).alias("_block")
    # Written, so that Spark knows how few blocks there are and leaves the rows of the table where they are.
    blocks = written(mapping.select("kind", "store_id", block, (F.col("new_id") - _place("old_id")).alias("_first")).distinct(), "id-blocks")
    out = table.distinct()
    for kind, column in _id_columns(table).items():
        placed = out.withColumn("_block", F.shiftright(column, BLOCK_BITS))
        found = placed.join(blocks.filter(F.col("kind") == kind).drop("kind"), ["store_id", "_block"], "left")
        out = found.withColumn(column, F.col("_first") + _place(column)).drop("_block", "_first")
    return out.withColumn("store_id", F.lit(MERGED)).select(*table.columns)


def broken_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, kind, broken): distinct rows' references to a conversation, message or summary that does not exist."""
    owners = {"conversation": "store_conversations", "message": "messages", "summary": "summaries"}
    found = []
    for name, df in tables.items():
        for kind, column in _id_columns(df).items():
            if owners[kind] != name:
                # References are counted by key before they meet the rows they name.
                refs = df.filter(F.col(column).isNotNull()).groupBy("store_id", column).count()
                missing = refs.join(tables[owners[kind]].select("store_id", column), ["store_id", column], "left_anti")
                found.append(missing.agg(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), F.coalesce(F.sum("count"), F.lit(0)).alias("broken")))
    return reduce(DataFrame.unionByName, found)
