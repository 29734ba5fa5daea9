"""Context assembly: rebuilding the ordered model context of every conversation.

A message's content is rebuilt from its parts (one block per part row); with
no parts it falls back to the stored content. Context items then resolve to
messages or summaries, empty assistant turns are dropped, and the remaining
turns are numbered from 0.

Blocks are gathered per message, which is bounded (a message has a handful of
parts), never per conversation: a turn is one row, and positions come from a
chunked sequence scan, so a conversation of a million turns is spread over
many tasks and never becomes one row or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import ordering as O
from storewarden.operators import rows as R

BLOCK_TYPE = "array<struct<type:string,text:string,tool_call_id:string>>"


def part_blocks(parts: DataFrame) -> DataFrame:
    """(store_id, message_id, part_blocks): distinct part rows as ordered blocks.

    Order is part ordinal, then part_id with NULL last; the remaining fields
    only break exact ties so the order never depends on the shuffle.
    """
    rows = parts.filter(F.col("message_id").isNotNull()).distinct()
    sort_key = F.struct(
        F.col("ordinal").alias("o"),
        F.col("part_id").isNull().alias("n"),
        F.col("part_id").alias("p"),
        F.col("part_type").alias("t"),
        F.col("text").alias("x"),
        F.col("tool_call_id").alias("c"),
    )
    grouped = rows.groupBy(*R.MESSAGE_KEY).agg(F.array_sort(F.collect_list(sort_key)).alias("_sorted"))
    return grouped.select(
        *R.MESSAGE_KEY,
        F.transform(
            "_sorted",
            lambda s: F.struct(s["t"].alias("type"), s["x"].alias("text"), s["c"].alias("tool_call_id")),
        ).alias("part_blocks"),
    )


def content_fallback(content: str = "content", pad_empty: bool = False):
    """Blocks for a message without parts: one text block, or none for NULL and ''."""
    block = F.array(F.struct(F.lit("text").alias("type"), F.col(content).alias("text"), F.lit(None).cast("string").alias("tool_call_id")))
    if pad_empty:
        empty = F.array(F.struct(F.lit("text").alias("type"), F.lit("").alias("text"), F.lit(None).cast("string").alias("tool_call_id")))
    else:
        empty = F.array().cast(BLOCK_TYPE)
    return F.when(P.is_null_or_empty(content), empty).otherwise(block)


def rebuild_content(messages: DataFrame, parts: DataFrame, pad_empty: bool = False) -> DataFrame:
    """One row per distinct message with its rebuilt content blocks."""
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id", "role", "content"])
    joined = msgs.join(part_blocks(parts), R.MESSAGE_KEY, "left")
    blocks = F.coalesce(F.col("part_blocks"), content_fallback("content", pad_empty)).cast(BLOCK_TYPE)
    return joined.select("store_id", "message_id", "conversation_id", "role", blocks.alias("blocks"))


def turn_sizes(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per distinct message with ``block_count``, the blocks ``rebuild_content`` gives it, without building them."""
    whole = F.when(P.is_null_or_empty("content"), 0).otherwise(1)
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id", "role", whole.alias("_whole")])
    sized = msgs.join(R.all_part_counts(parts), R.MESSAGE_KEY, "left")
    return sized.withColumn("block_count", F.coalesce("parts_count", "_whole").cast("int")).drop("parts_count", "_whole")


def is_empty_turn(arrays_only: bool = False):
    """An assistant turn whose content is empty.

    Content is an empty array, or (by default) missing altogether, the way a
    falsy content value is treated. ``arrays_only`` keeps the narrower rule
    that only an empty array is empty. A block holding '' is still a block.
    """
    if arrays_only:
        empty = F.coalesce(F.size("blocks") == F.lit(0), F.lit(False))
    else:
        empty = F.col("blocks").isNull() | (F.size("blocks") == F.lit(0))
    return P.is_assistant() & empty


def drop_empty_turns(turns: DataFrame, arrays_only: bool = False) -> DataFrame:
    """Keep every turn except assistant turns with empty content."""
    return turns.filter(~is_empty_turn(arrays_only))


def resolved_items(context_items: DataFrame, messages: DataFrame, parts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Distinct context items resolved to turns: (keys, order columns, item_type, role, blocks).

    'message' items join the rebuilt message of the same store; 'summary' items
    join the summary and become a 'user' turn with one text block. Other types
    and missing targets are skipped.
    """
    return _with_blocks(context_items.distinct(), messages, parts, summaries)


def _with_blocks(items: DataFrame, messages: DataFrame, parts: DataFrame, summaries: DataFrame) -> DataFrame:
    msg_items = items.filter(F.col("item_type") == F.lit("message"))
    sum_items = items.filter(F.col("item_type") == F.lit("summary"))
    rebuilt = rebuild_content(messages, parts).select(*R.MESSAGE_KEY, "role", "blocks")
    msg_turns = msg_items.join(rebuilt, R.MESSAGE_KEY, "inner")
    sums = R.distinct_summaries(summaries, ["store_id", "summary_id", "content"])
    summary_block = F.array(
        F.struct(
            F.lit("text").alias("type"),
            F.coalesce(F.col("content"), F.lit("")).alias("text"),
            F.lit(None).cast("string").alias("tool_call_id"),
        )
    ).cast(BLOCK_TYPE)
    sum_turns = sum_items.join(sums, R.SUMMARY_KEY, "inner").select(
        *items.columns, F.lit("user").alias("role"), summary_block.alias("blocks")
    )
    cols = [*items.columns, "role", "blocks"]
    return msg_turns.select(*cols).unionByName(sum_turns.select(*cols))


def assemble_context(context_items: DataFrame, messages: DataFrame, parts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Ordered turns of every conversation, empty assistant turns dropped, numbered from 0.

    Items order by ordinal, then item_type, message_id and summary_id. They are
    numbered while they are still narrow rows, and get their text once, at the end.
    """
    items = context_items.distinct()
    filled = turn_sizes(messages, parts).filter(~(P.is_assistant() & (F.col("block_count") == 0)))
    msg_items = items.filter(F.col("item_type") == F.lit("message")).join(filled.select(*R.MESSAGE_KEY), R.MESSAGE_KEY, "left_semi")
    sum_items = items.filter(F.col("item_type") == F.lit("summary")).join(summaries.select(*R.SUMMARY_KEY), R.SUMMARY_KEY, "left_semi")
    kept = msg_items.select(*items.columns).unionByName(sum_items.select(*items.columns))
    order = [
        F.col("ordinal").asc(), F.col("item_type").asc_nulls_first(),
        F.col("message_id").asc_nulls_first(), F.col("summary_id").asc_nulls_first(),
    ]
    numbered = O.sequence_numbers(kept, R.CONVERSATION_KEY, "ordinal", order, "position")
    return _with_blocks(numbered, messages, parts, summaries).select("store_id", "conversation_id", "position", "item_type", "role", "blocks")


def assembly_stats(context_items: DataFrame, messages: DataFrame, parts: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per conversation with context items: resolved counts, token estimate, dropped turns."""
    items = context_items.distinct()
    empty = P.is_assistant() & P.is_null_or_empty("content")
    msgs = R.distinct_messages(messages, [*R.MESSAGE_KEY, P.estimated_tokens("content").alias("_tokens"), empty.alias("_empty")])
    any_part = parts.filter(F.col("message_id").isNotNull()).select(*R.MESSAGE_KEY).distinct().withColumn("_has_part", F.lit(True))
    msg_facts = msgs.join(any_part, R.MESSAGE_KEY, "left").select(
        *R.MESSAGE_KEY, "_tokens", (F.col("_empty") & F.col("_has_part").isNull()).alias("_drops")
    )
    msg_items = items.filter(F.col("item_type") == F.lit("message")).join(msg_facts, R.MESSAGE_KEY, "inner").select(
        *R.CONVERSATION_KEY, F.lit(1).alias("_m"), F.lit(0).alias("_s"), "_tokens", "_drops"
    )
    sums = R.distinct_summaries(summaries, [*R.SUMMARY_KEY, P.estimated_tokens("content").alias("_tokens")])
    sum_items = items.filter(F.col("item_type") == F.lit("summary")).join(sums, R.SUMMARY_KEY, "inner").select(
        *R.CONVERSATION_KEY, F.lit(0).alias("_m"), F.lit(1).alias("_s"), "_tokens", F.lit(False).alias("_drops")
    )
    resolved = msg_items.unionByName(sum_items).groupBy(*R.CONVERSATION_KEY).agg(
        F.sum("_m").cast("long").alias("raw_message_count"),
        F.sum("_s").cast("long").alias("summary_count"),
        F.sum("_tokens").cast("long").alias("estimated_tokens"),
        F.count_if("_drops").alias("dropped"),
    )
    convs = items.select(*R.CONVERSATION_KEY).distinct()
    out = convs.join(resolved, R.CONVERSATION_KEY, "left")
    zero = F.lit(0).cast("long")
    m = F.coalesce("raw_message_count", zero)
    s = F.coalesce("summary_count", zero)
    return out.select(
        "store_id", "conversation_id", m.alias("raw_message_count"), s.alias("summary_count"),
        (m + s).alias("total_context_items"),
        F.coalesce("estimated_tokens", zero).alias("estimated_tokens"),
        F.coalesce("dropped", zero).alias("dropped"),
    )


def pair_tool_blocks(turns: DataFrame) -> DataFrame:
    """Assembled turns in which every tool call has its result in a later turn and every result its call in an earlier one.

    Other tool blocks are taken out, turns that lose all their blocks are dropped,
    and the rest are numbered anew. Only ids and places of tool blocks are
    shuffled to find the pairs.
    """
    placed = turns.select(*R.CONVERSATION_KEY, "position", F.posexplode("blocks").alias("_at", "_block"))
    call, result = (F.col("_block.type") == F.lit(t) for t in ("tool_use", "tool_result"))
    tools = placed.filter(call | result).select(*R.CONVERSATION_KEY, "position", "_at", call.alias("_call"), F.col("_block.tool_call_id").alias("_id"))
    reach = tools.groupBy(*R.CONVERSATION_KEY, "_id").agg(
        F.min(F.when(F.col("_call"), F.col("position"))).alias("_first_call"), F.max(F.when(~F.col("_call"), F.col("position"))).alias("_last_result")
    )
    paired = F.when(F.col("_call"), F.col("position") < F.col("_last_result")).otherwise(F.col("position") > F.col("_first_call"))
    alone = tools.join(reach, [*R.CONVERSATION_KEY, "_id"], "left").filter(~F.coalesce(paired, F.lit(False)))
    lost = alone.groupBy(*R.CONVERSATION_KEY, "position").agg(F.collect_set("_at").alias("_lost"))
    left = turns.join(lost, [*R.CONVERSATION_KEY, "position"], "left")
    blocks = F.when(F.col("_lost").isNull(), F.col("blocks")).otherwise(F.filter("blocks", lambda b, i: ~F.array_contains("_lost", i)))
    left = left.withColumn("blocks", blocks).filter(F.col("_lost").isNull() | (F.size("blocks") > 0)).drop("_lost")
    numbered = O.sequence_numbers(left, R.CONVERSATION_KEY, "position", ["position"], "_position")
    return numbered.select("store_id", "conversation_id", F.col("_position").alias("position"), "item_type", "role", "blocks")
