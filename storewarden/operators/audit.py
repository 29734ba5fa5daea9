"""Audit of conversation stores: the three defect classes and their context.

Class A: assistant messages with blank content (NULL, '' or '[]') and no part;
a repair deletes them. Class B: assistant messages whose content is the text
'[]' although they have parts; reported only. Class C: context items of type
'message' whose message is missing. Tool-only messages (content '' with parts)
are never defects: deleting them would break tool pairing.

Every function takes raw (possibly repeated) tables and returns a lazy
DataFrame. Joins are on full keys that include store_id, because ids restart
in every store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import rows as R
from storewarden.sources.tables import Store

MESSAGE_COLS = ["store_id", "message_id", "conversation_id", "role", "ordinal", "content", "created_at"]


def blank_assistant(messages: DataFrame) -> DataFrame:
    """Distinct assistant messages whose content is NULL, '' or '[]', parts ignored."""
    blank = messages.filter(P.is_blank_assistant())
    return R.distinct_messages(blank, MESSAGE_COLS)


def scope_by_agent(messages: DataFrame, conversations: DataFrame, agent: str) -> DataFrame:
    """Messages of conversations whose session_key is LIKE '%agent%' with A-Z folded.

    The matching conversations are reduced to their keys before the semi join,
    so the message side is only filtered, never widened; messages with no
    conversation row are left out.
    """
    keys = conversations.filter(P.session_key_matches(agent)).select(*R.CONVERSATION_KEY)
    return messages.join(keys, R.CONVERSATION_KEY, "left_semi")


def scope_by_conversation(messages: DataFrame, conversation_id: int, store_id: str | None = None) -> DataFrame:
    """Messages of one conversation id, in one store or in every store."""
    cond = F.col("conversation_id") == F.lit(conversation_id)
    if store_id is not None:
        cond = cond & (F.col("store_id") == F.lit(store_id))
    return messages.filter(cond)


def part_counts(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Every distinct message with the number of distinct parts that carry a part_id."""
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id", "role"])
    return R.with_part_count(msgs, parts)


def class_a(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Distinct blank assistant messages with no owned part (the rows a repair deletes)."""
    return blank_assistant(messages).join(R.owned_part_keys(parts), R.MESSAGE_KEY, "left_anti")


def empty_messages(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Class A listing, newest first per store, with no limit."""
    a = class_a(messages, parts)
    return a.select(
        "store_id", "message_id", "conversation_id", "role", "ordinal",
        F.coalesce(F.length("content"), F.lit(0)).cast("int").alias("content_len"),
        F.col("content").alias("content_preview"),
        F.lit(0).cast("long").alias("part_count"),
        "created_at",
    ).orderBy("store_id", *R.newest_first())


def class_b(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Distinct assistant messages with content '[]' and at least one owned part."""
    suspects = R.distinct_messages(
        messages.filter(P.is_assistant() & (F.col("content") == F.lit("[]"))), MESSAGE_COLS
    )
    return suspects.join(R.owned_part_counts(parts, suspects), R.MESSAGE_KEY, "inner")


def suspect_messages(messages: DataFrame, parts: DataFrame, limit: int = 20) -> DataFrame:
    """Class B: the ``limit`` newest suspects per store."""
    b = class_b(messages, parts)
    top = R.top_per_store(b, limit, R.newest_first())
    return top.select(
        "store_id", "message_id", "conversation_id", "ordinal",
        F.col("content").alias("content_preview"), "part_count", "created_at",
    )


def orphan_refs(context_items: DataFrame, messages: DataFrame) -> DataFrame:
    """Class C: distinct 'message' items whose message_id is NULL or names no message.

    A left anti join keeps NULL ids, because NULL never equals a key.
    """
    items = context_items.filter(F.col("item_type") == F.lit("message")).distinct()
    return items.join(messages.select(*R.MESSAGE_KEY), R.MESSAGE_KEY, "left_anti")


def scoped_defects(
    messages: DataFrame, parts: DataFrame, conversations: DataFrame, agent: str | None = None, conversation_id: int | None = None
) -> DataFrame:
    """Class A and B messages of one conversation id in every store, or else of one agent's conversations."""
    if conversation_id is not None:
        messages = scope_by_conversation(messages, conversation_id)
    elif agent is not None:
        messages = scope_by_agent(messages, conversations, agent)
    counted = R.with_part_count(blank_assistant(messages), parts, few=True)
    defect = F.when(F.col("part_count") == 0, F.lit("A")).when(F.col("content") == F.lit("[]"), F.lit("B"))
    return counted.withColumn("defect", defect).filter(F.col("defect").isNotNull())


def tool_only_messages(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Assistant messages with content '' that do have parts: the set a repair keeps."""
    empty = R.distinct_messages(
        messages.filter(P.is_assistant() & (F.col("content") == F.lit(""))),
        ["store_id", "message_id", "conversation_id"],
    )
    return empty.join(R.owned_part_counts(parts, empty), R.MESSAGE_KEY, "inner")


def empty_sample(messages: DataFrame, parts: DataFrame, k: int = 10) -> DataFrame:
    """Per store, the ``k`` newest class A rows and how many more exist.

    The per-store total comes from a grouped count (partial aggregation per
    task), not a window over the whole store, so a huge store is never sorted
    in one task just to learn its size.
    """
    a = class_a(messages, parts)
    totals = a.groupBy("store_id").agg(F.count(F.lit(1)).alias("_total"))
    top = R.top_per_store(a, k, R.newest_first())
    return top.join(totals, "store_id").select(
        "store_id", "message_id", "conversation_id", "ordinal",
        F.coalesce(F.col("content"), F.lit("NULL")).alias("content"),
        "created_at",
        F.greatest(F.col("_total") - F.lit(k), F.lit(0)).cast("long").alias("remaining"),
    )


def content_shape_histogram(messages: DataFrame, parts: DataFrame, empty_only: bool = True) -> DataFrame:
    """Messages counted by (store, role, content length, part rows incl. NULL part_id)."""
    shaped = messages.select(
        "store_id", "message_id", "role", F.length("content").cast("int").alias("content_len")
    )
    if empty_only:
        shaped = shaped.filter(P.is_assistant() & (F.col("content_len") == F.lit(0)))
    msgs = R.distinct_messages(shaped)
    joined = msgs.join(R.all_part_counts(parts, shaped if empty_only else None), R.MESSAGE_KEY, "left").withColumn(
        "parts_count", F.coalesce(F.col("parts_count"), F.lit(0).cast("long"))
    )
    return joined.groupBy("store_id", "role", "content_len", "parts_count").agg(F.count(F.lit(1)).alias("n"))


def store_ids(*tables: DataFrame) -> DataFrame:
    """Distinct store_id values present in any of the tables."""
    ids = [t.select("store_id") for t in tables]
    out = ids[0]
    for t in ids[1:]:
        out = out.unionByName(t)
    return out.distinct()


def _counts_per_store(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("store_id").agg(F.count(F.lit(1)).alias(name))


def blank_flags(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Distinct blank assistant messages flagged as class A (no owned part) or class B ('[]' with one).

    One pass over the blank messages and one over the part keys serve both
    classes, instead of a join per class.
    """
    blank = blank_assistant(messages).select("store_id", "message_id", "conversation_id", "content")
    owned = R.owned_part_keys(parts).distinct().withColumn("_owned", F.lit(True))
    joined = blank.join(owned, R.MESSAGE_KEY, "left")
    has_part = F.col("_owned").isNotNull()
    return joined.select(
        "store_id", "message_id", "conversation_id",
        (~has_part).alias("is_a"),
        (has_part & (F.col("content") == F.lit("[]"))).alias("is_b"),
    )


def defect_counts(store: Store, agent: str | None = None) -> DataFrame:
    """Sizes of classes A and B within an agent scope, and of class C unscoped, per store.

    Clean stores show zeros: every count is left-joined onto the list of
    stores, and each count is a grouped aggregate of a few rows per store.
    """
    scoped = store.messages
    if agent is not None:
        scoped = scope_by_agent(scoped, store.conversations, agent)
    ab = blank_flags(scoped, store.parts).groupBy("store_id").agg(
        F.count_if("is_a").alias("count_a"), F.count_if("is_b").alias("count_b")
    )
    c = _counts_per_store(orphan_refs(store.context_items, store.messages), "count_c")
    ids = store_ids(store.conversations, store.messages, store.parts, store.context_items)
    out = ids.join(ab, "store_id", "left").join(c, "store_id", "left")
    return out.select(
        "store_id",
        *[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in ("count_a", "count_b", "count_c")],
    )


def store_totals(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Per store: distinct conversations, and messages of known conversations by role.

    Messages are first collapsed per (store, conversation, role), so the join
    to the conversation list carries a few rows per conversation, however many
    messages one conversation holds.
    """
    conv_keys = conversations.select(*R.CONVERSATION_KEY).distinct()
    convs = conv_keys.groupBy("store_id").agg(F.count(F.lit(1)).alias("conversations"))
    per_conv = (
        R.distinct_messages(messages, ["store_id", "message_id", "conversation_id", "role"])
        .groupBy(*R.CONVERSATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.count_if(F.col("role") == F.lit("assistant")).alias("am"),
            F.count_if(F.col("role") == F.lit("user")).alias("um"),
        )
        .join(conv_keys, R.CONVERSATION_KEY, "left_semi")
    )
    msgs = per_conv.groupBy("store_id").agg(
        F.sum("m").alias("total_messages"), F.sum("am").alias("assistant_msgs"), F.sum("um").alias("user_msgs")
    )
    return convs.join(msgs, "store_id", "full")


def audit_stores(store: Store) -> DataFrame:
    """Whole audit: store totals next to the sizes of classes A, B and C, per store."""
    totals = store_totals(store.conversations, store.messages)
    defects = defect_counts(store)
    out = defects.join(totals, "store_id", "left")
    cols = ["conversations", "total_messages", "assistant_msgs", "user_msgs", "count_a", "count_b", "count_c"]
    return out.select("store_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def conversation_overview(conversations: DataFrame, messages: DataFrame, limit: int = 20) -> DataFrame:
    """Per store, the ``limit`` newest conversations with message counts (zeros included).

    The top conversations are chosen first; only their messages are counted,
    through a semi join against that short key list.
    """
    convs = R.distinct_conversations(conversations, ["store_id", "conversation_id", "session_key", "created_at"])
    top = R.top_per_store(convs, limit, [F.col("created_at").desc_nulls_last(), F.col("conversation_id").desc()])
    keys = top.select(*R.CONVERSATION_KEY)
    msgs = R.distinct_messages(
        messages.join(keys, R.CONVERSATION_KEY, "left_semi"), ["store_id", "message_id", "conversation_id", "role"]
    )
    counts = msgs.groupBy(*R.CONVERSATION_KEY).agg(
        F.count(F.lit(1)).alias("total_messages"),
        F.count_if(P.is_assistant()).alias("assistant_msgs"),
    )
    out = top.join(counts, R.CONVERSATION_KEY, "left")
    return out.select(
        "store_id", "conversation_id", "session_key",
        F.coalesce("total_messages", F.lit(0).cast("long")).alias("total_messages"),
        F.coalesce("assistant_msgs", F.lit(0).cast("long")).alias("assistant_msgs"),
        "created_at",
    )


def tool_pairs(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Per (store, conversation, tool_call_id): whether a call and a result exist.

    Parts are placed in the conversation of their message; the aggregation is
    keyed on the call id, so a long conversation spreads over many tasks.
    """
    tool_parts = parts.filter(
        F.col("message_id").isNotNull()
        & F.col("tool_call_id").isNotNull()
        & F.col("part_type").isin("tool_use", "tool_result")
    ).select("store_id", "message_id", "part_type", "tool_call_id")
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id"])
    placed = tool_parts.join(msgs, R.MESSAGE_KEY, "inner")
    return placed.groupBy("store_id", "conversation_id", "tool_call_id").agg(
        F.bool_or(F.col("part_type") == F.lit("tool_use")).alias("has_call"),
        F.bool_or(F.col("part_type") == F.lit("tool_result")).alias("has_result"),
    )


def tool_pairing_audit(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Tool calls with no result and results with no call, per conversation."""
    pairs = tool_pairs(messages, parts)
    problem = (
        F.when(F.col("has_call") & ~F.col("has_result"), F.lit("call_without_result"))
        .when(F.col("has_result") & ~F.col("has_call"), F.lit("result_without_call"))
    )
    return pairs.select("store_id", "conversation_id", "tool_call_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def summary_link_audit(summary_links: DataFrame, messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Links broken now ('missing_message') or by deleting class A ('would_break')."""
    links = summary_links.select("store_id", "summary_id", "message_id").distinct()
    status = R.distinct_messages(messages, ["store_id", "message_id", P.is_blank_assistant().alias("_blank")])
    owned = R.owned_part_keys(parts).distinct().withColumn("_owned", F.lit(True))
    status = status.join(owned, R.MESSAGE_KEY, "left").select(
        "store_id", "message_id",
        (F.col("_blank") & F.col("_owned").isNull()).alias("_doomed"),
        F.lit(True).alias("_exists"),
    )
    joined = links.join(status, R.MESSAGE_KEY, "left")
    problem = F.when(F.col("_exists").isNull(), F.lit("missing_message")).when(
        F.col("_doomed"), F.lit("would_break")
    )
    return joined.select("store_id", "summary_id", "message_id", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


INTEGRITY_CHECKS = [
    ("store_conversations", "duplicate_key"),
    ("messages", "duplicate_key"),
    ("messages", "missing_conversation"),
    ("message_parts", "null_part_id"),
    ("message_parts", "null_message_id"),
    ("message_parts", "dangling_message"),
    ("context_items", "null_message_id"),
    ("context_items", "dangling_message"),
    ("context_items", "dangling_summary"),
    ("summaries", "duplicate_key"),
    ("summary_links", "dangling_message"),
]


def integrity_report(store: Store) -> DataFrame:
    """Table-level integrity per store: NULL keys, repeated keys, dangling references.

    Rows count as stored, repeats included. Each keyed table is counted once
    per key; that one aggregate gives both its repeated keys and the key set
    other tables must point at. Referring rows are first collapsed per
    referenced key (with one counter per referring table), so the anti join
    sees one row per key however often it is referenced, and the three
    tables that point at messages share a single join. Every (store, check)
    pair appears, zeros included: the checks are pivoted into columns of one
    row per store, then unpivoted.
    """
    def per_key(df: DataFrame, key: list[str]) -> DataFrame:
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))

    def repeats(counted: DataFrame) -> DataFrame:
        return counted.groupBy("store_id").agg(F.sum(F.col("_rows") - F.lit(1)).alias("n"))

    msg_counts = per_key(store.messages, R.MESSAGE_KEY)
    conv_counts = per_key(store.conversations, R.CONVERSATION_KEY)
    sum_counts = per_key(store.summaries, R.SUMMARY_KEY)

    items = store.context_items
    msg_items = items.filter(F.col("item_type") == F.lit("message"))
    parts = store.parts

    # Rows pointing at a message, tagged with the check they feed.
    message_refs = {
        "message_parts.dangling_message": parts.filter(F.col("message_id").isNotNull()),
        "context_items.dangling_message": msg_items.filter(F.col("message_id").isNotNull()),
        "summary_links.dangling_message": store.summary_links,
    }
    tagged = None
    for check, df in message_refs.items():
        part = df.select(*R.MESSAGE_KEY, F.lit(check).alias("_check"))
        tagged = part if tagged is None else tagged.unionByName(part)
    refs_per_key = tagged.groupBy(*R.MESSAGE_KEY).agg(
        *[F.count_if(F.col("_check") == F.lit(c)).alias(c) for c in message_refs]
    )
    dangling_messages = (
        refs_per_key.join(msg_counts.select(*R.MESSAGE_KEY), R.MESSAGE_KEY, "left_anti")
        .groupBy("store_id")
        .agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in message_refs])
    )
    missing_conversation = (
        per_key(store.messages, R.CONVERSATION_KEY)
        .join(conv_counts.select(*R.CONVERSATION_KEY), R.CONVERSATION_KEY, "left_anti")
        .groupBy("store_id")
        .agg(F.sum("_rows").alias("messages.missing_conversation"))
    )
    dangling_summary = (
        per_key(items.filter(F.col("item_type") == F.lit("summary")), R.SUMMARY_KEY)
        .join(sum_counts.select(*R.SUMMARY_KEY), R.SUMMARY_KEY, "left_anti")
        .groupBy("store_id")
        .agg(F.sum("_rows").alias("context_items.dangling_summary"))
    )
    part_nulls = parts.groupBy("store_id").agg(
        F.count_if(F.col("part_id").isNull()).alias("message_parts.null_part_id"),
        F.count_if(F.col("message_id").isNull()).alias("message_parts.null_message_id"),
    )
    item_nulls = msg_items.groupBy("store_id").agg(
        F.count_if(F.col("message_id").isNull()).alias("context_items.null_message_id")
    )
    per_store = [
        repeats(conv_counts).withColumnRenamed("n", "store_conversations.duplicate_key"),
        repeats(msg_counts).withColumnRenamed("n", "messages.duplicate_key"),
        repeats(sum_counts).withColumnRenamed("n", "summaries.duplicate_key"),
        missing_conversation, dangling_messages, dangling_summary, part_nulls, item_nulls,
    ]
    long = None
    for df in per_store:
        checks = [c for c in df.columns if c != "store_id"]
        part = df.select(
            "store_id",
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("check_key"), F.col(f"`{c}`").cast("long").alias("n")) for c in checks
            ])).alias("e"),
        ).select("store_id", "e.check_key", "e.n")
        long = part if long is None else long.unionByName(part)
    names = [f"{t}.{c}" for t, c in INTEGRITY_CHECKS]
    zeros = store_ids(*store.tables().values()).select(
        "store_id", F.explode(F.array(*[F.lit(n) for n in names])).alias("check_key"), F.lit(0).cast("long").alias("n")
    )
    totals = long.unionByName(zeros).groupBy("store_id", "check_key").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")
    )
    return totals.select(
        "store_id",
        F.split(F.col("check_key"), r"\.").getItem(0).alias("table_name"),
        F.split(F.col("check_key"), r"\.").getItem(1).alias("check_name"),
        "violations",
    )
