"""Row-level building blocks: collapsing exact repeats and per-message part facts.

Stores are copied out of live gateways, so every table holds exact repeated
rows. Each job collapses them once, as late as possible and after projecting
the columns it needs, so a shuffle never carries message text a job does not
read. Where a table promises that rows equal in a key are whole copies, the
collapse is keyed (a narrow hash aggregate on the key); elsewhere it is a
distinct over every column, with long text replaced by its SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MESSAGE_KEY = ["store_id", "message_id"]
CONVERSATION_KEY = ["store_id", "conversation_id"]
SUMMARY_KEY = ["store_id", "summary_id"]



def newest_first() -> list[Column]:
    """created_at descending with NULL last, then message_id descending."""
    return [F.col("created_at").desc_nulls_last(), F.col("message_id").desc()]


def distinct_by_key(df: DataFrame, key: list[str], cols: list[str | Column] | None = None) -> DataFrame:
    """Collapse repeats of a table whose key-equal rows are copies, keeping ``cols``."""
    projected = df.select(*cols) if cols is not None else df
    return projected.dropDuplicates(key)


def distinct_messages(messages: DataFrame, cols: list[str | Column] | None = None) -> DataFrame:
    return distinct_by_key(messages, MESSAGE_KEY, cols)


def distinct_conversations(conversations: DataFrame, cols: list[str | Column] | None = None) -> DataFrame:
    return distinct_by_key(conversations, CONVERSATION_KEY, cols)


def distinct_summaries(summaries: DataFrame, cols: list[str | Column] | None = None) -> DataFrame:
    return distinct_by_key(summaries, SUMMARY_KEY, cols)


def part_identity(parts: DataFrame) -> DataFrame:
    """Parts reduced to the columns that identify a distinct row, text as a digest."""
    return parts.select(
        "store_id", "part_id", "message_id", "ordinal", "part_type", "tool_call_id",
        F.sha2(F.col("text"), 256).alias("text_digest"),
    )


def digested(df: DataFrame) -> list[Column]:
    """The columns of a store table with long text as its SHA-256 digest, which tell rows apart as the whole columns do."""
    return [F.unhex(F.sha2(c, 256)).alias(c) if c in ("content", "text") else F.col(c) for c in df.columns]


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """The rows that two tables of the same columns hold in different numbers, long text as a digest, with ``surplus`` in the first."""
    narrow = digested(one)
    tagged = one.select(*narrow, F.lit(1).alias("surplus")).unionByName(other.select(*narrow, F.lit(-1).alias("surplus")))
    return tagged.groupBy(*one.columns).agg(F.sum("surplus").alias("surplus")).filter(F.col("surplus") != 0)


def owned_part_keys(parts: DataFrame) -> DataFrame:
    """(store_id, message_id) of parts that belong to a message: part_id set."""
    return parts.filter(F.col("part_id").isNotNull() & F.col("message_id").isNotNull()).select(*MESSAGE_KEY)


def owned_part_counts(parts: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """(store_id, message_id, part_count): distinct part rows with a part_id, per message.

    With ``of``, only the parts of those messages are digested and counted.
    """
    owned = parts.filter(F.col("part_id").isNotNull() & F.col("message_id").isNotNull())
    if of is not None:
        owned = owned.join(of.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
    return part_identity(owned).distinct().groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("part_count"))


def all_part_counts(parts: DataFrame, of: DataFrame | None = None) -> DataFrame:
    """(store_id, message_id, parts_count): distinct part rows per message, NULL part_id included.

    With ``of``, only the parts of those messages are digested and counted.
    """
    placed = parts.filter(F.col("message_id").isNotNull())
    if of is not None:
        placed = placed.join(of.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
    rows = part_identity(placed).distinct()
    return rows.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("parts_count"))


def with_part_count(messages: DataFrame, parts: DataFrame, few: bool = False) -> DataFrame:
    """Distinct messages plus ``part_count`` (0 when none), joined on the message key.

    ``few`` says that only some messages are asked for, so other parts are left out first.
    """
    counts = owned_part_counts(parts, messages if few else None)
    return messages.join(counts, MESSAGE_KEY, "left").withColumn(
        "part_count", F.coalesce(F.col("part_count"), F.lit(0).cast("long"))
    )


def top_per_store(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each store in ``order``.

    Written as row_number <= k so Catalyst plans a WindowGroupLimit: each task
    keeps only its own top k per store before the shuffle, so a store holding a
    third of the rows still sends k rows per task.
    """
    w = Window.partitionBy("store_id").orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")
