"""Store health: per-agent shares, trends, oversized and affected conversations.

Agent names live in the conversation's session_key, not on messages. Every
report therefore first aggregates messages per conversation (or per
conversation and day) with map-side partial aggregation, and only then joins
that small per-conversation table to the conversation list. A conversation
holding millions of messages contributes one row to the join, so the hot
conversation never becomes a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import audit as A
from storewarden.operators import ordering as O
from storewarden.operators import rows as R
from storewarden.sources.workspace import written


def conversation_agents(conversations: DataFrame) -> DataFrame:
    """(store_id, conversation_id, session_key, agent) for distinct conversations."""
    convs = R.distinct_conversations(conversations, ["store_id", "conversation_id", "session_key"])
    return convs.withColumn("agent", P.agent_of("session_key"))


def with_agent(per_conversation: DataFrame, conversations: DataFrame, keep_key: bool = False) -> DataFrame:
    """Attach the agent (NULL when the conversation row is missing) to per-conversation rows."""
    agents = conversation_agents(conversations)
    cols = ["store_id", "conversation_id", "agent"] + (["session_key"] if keep_key else [])
    return per_conversation.join(agents.select(*cols), R.CONVERSATION_KEY, "left")


def agent_health(messages: DataFrame, summaries: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per agent: messages, blank assistant messages, their share, summaries produced."""
    msgs = R.distinct_messages(
        messages.select("store_id", "message_id", "conversation_id", P.is_blank_assistant().alias("blank"))
    )
    per_conv_msgs = msgs.groupBy(*R.CONVERSATION_KEY).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("blank").alias("empty"), F.lit(0).cast("long").alias("summaries")
    )
    sums = R.distinct_summaries(summaries, ["store_id", "summary_id", "conversation_id"])
    per_conv_sums = sums.groupBy(*R.CONVERSATION_KEY).agg(
        F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("empty"), F.count(F.lit(1)).alias("summaries")
    )
    per_conv = per_conv_msgs.unionByName(per_conv_sums)
    per_agent = with_agent(per_conv, conversations).groupBy("agent").agg(
        F.sum("total").cast("long").alias("total"),
        F.sum("empty").cast("long").alias("empty"),
        F.sum("summaries").cast("long").alias("summaries"),
    )
    return per_agent.select(
        "agent", "total", "empty", P.percent_one_decimal("empty", "total").alias("empty_pct"), "summaries"
    )


def affected_conversations(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Conversations with blank assistant messages, split by whether those have parts."""
    blank = A.blank_assistant(messages).select("store_id", "message_id", "conversation_id")
    counted = R.with_part_count(blank, parts, few=True)
    has = F.col("part_count") > F.lit(0)
    return counted.groupBy(*R.CONVERSATION_KEY).agg(
        F.count_if(~has).alias("no_parts"),
        F.count_if(has).alias("with_parts"),
        F.min(F.when(has, F.col("part_count"))).alias("min_parts"),
        F.max(F.when(has, F.col("part_count"))).alias("max_parts"),
    )


def conversation_tokens(messages: DataFrame) -> DataFrame:
    """(store_id, conversation_id, messages, est_tokens) over distinct messages.

    Only the content length crosses the shuffle, never the content itself.
    """
    msgs = R.distinct_messages(
        messages.select("store_id", "message_id", "conversation_id", P.estimated_tokens("content").alias("tokens"))
    )
    return msgs.groupBy(*R.CONVERSATION_KEY).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("tokens").cast("long").alias("est_tokens")
    )


def oversized_conversations(messages: DataFrame, max_messages: int = 1000, max_tokens: int = 200_000) -> DataFrame:
    """Conversations over a message limit or a token-estimate limit."""
    t = conversation_tokens(messages)
    return t.filter((F.col("messages") > F.lit(max_messages)) | (F.col("est_tokens") > F.lit(max_tokens)))


def recent_summaries(summaries: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Per store with summaries: distinct summaries created in (as_of - hours, as_of]."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(hours)} HOURS")
    recent = (F.col("created_at") > start) & (F.col("created_at") <= end)
    return summaries.groupBy("store_id").agg(
        F.count_distinct(F.when(recent, F.col("summary_id"))).alias("summaries")
    )


def recurrence_check(messages: DataFrame, conversations: DataFrame, cleaned_at) -> DataFrame:
    """Per agent with blank messages: counts before and after a cleanup, first one after."""
    t = F.lit(cleaned_at).cast("timestamp")
    blank = A.blank_assistant(messages).select("store_id", "message_id", "conversation_id", "created_at")
    after = F.col("created_at") > t
    per_conv = blank.groupBy(*R.CONVERSATION_KEY).agg(
        F.count_if(F.col("created_at") <= t).alias("before"),
        F.count_if(after).alias("after"),
        F.min(F.when(after, F.col("created_at"))).alias("first_after"),
    )
    return with_agent(per_conv, conversations).groupBy("agent").agg(
        F.sum("before").cast("long").alias("before"),
        F.sum("after").cast("long").alias("after"),
        F.min("first_after").alias("first_after"),
    )


def blank_share_daily(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per agent and UTC day: messages, blank assistant messages, active conversations, share."""
    msgs = R.distinct_messages(
        messages.filter(F.col("created_at").isNotNull()).select(
            "store_id", "message_id", "conversation_id",
            P.utc_day("created_at").alias("day"), P.is_blank_assistant().alias("blank"),
        )
    )
    per_conv_day = msgs.groupBy("store_id", "conversation_id", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("blank").alias("blank")
    )
    out = with_agent(per_conv_day, conversations).groupBy("agent", "day").agg(
        F.sum("messages").cast("long").alias("messages"),
        F.sum("blank").cast("long").alias("blank"),
        F.count(F.lit(1)).alias("active_conversations"),
    )
    return out.withColumn("blank_share", P.share("blank", "messages"))


def tool_call_times(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Per (store, conversation, call id): whether it has a call and a result, and when the first of each came."""
    tool_parts = parts.filter(
        F.col("message_id").isNotNull()
        & F.col("tool_call_id").isNotNull()
        & F.col("part_type").isin("tool_use", "tool_result")
    ).select("store_id", "message_id", "part_type", "tool_call_id")
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id", "created_at"])
    placed = tool_parts.join(msgs, R.MESSAGE_KEY, "inner")
    is_call = F.col("part_type") == F.lit("tool_use")
    is_result = F.col("part_type") == F.lit("tool_result")
    return placed.groupBy("store_id", "conversation_id", "tool_call_id").agg(
        F.bool_or(is_call).alias("has_call"),
        F.bool_or(is_result).alias("has_result"),
        F.min(F.when(is_call, F.col("created_at"))).alias("call_at"),
        F.min(F.when(is_result, F.col("created_at"))).alias("result_at"),
    )


def tool_call_latency(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """Per (store, conversation, call id) with a call and a result: time from call to result."""
    return tool_call_times(messages, parts).filter(F.col("has_call") & F.col("has_result")).select(
        "store_id", "conversation_id", "tool_call_id", "call_at", "result_at",
        P.millis_between("call_at", "result_at").alias("latency_ms"),
    )


def tool_wait_curve(messages: DataFrame, parts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per agent, the share of tool calls still waiting for a result after so many seconds (Kaplan-Meier estimate).

    Calls without a result count as waiting until the last message of their
    conversation and then leave the sample, so calls that hang don't make an agent
    look fast, nor do recent ones make it look slow. A result dated before its call
    took 0 seconds; calls without a conversation or a time are left out. One row for
    each second after which a result came: ``at_risk`` calls had waited that long.

    Calls are counted per agent and second before the running sums, which therefore
    grow with the longest wait and not with the calls.
    """
    last = messages.groupBy(*R.CONVERSATION_KEY).agg(F.max("created_at").alias("last_at"))
    ended = F.when(F.col("has_result"), F.col("result_at")).otherwise(F.col("last_at"))
    waits = tool_call_times(messages, parts).filter("has_call").join(last, R.CONVERSATION_KEY).select(
        *R.CONVERSATION_KEY, "has_result", F.greatest(P.whole_seconds_between("call_at", ended), F.lit(0)).alias("waited_s"),
        (F.col("call_at").isNotNull() & ended.isNotNull()).alias("_dated"),
    ).filter("_dated")
    per_conversation = waits.groupBy(*R.CONVERSATION_KEY, "waited_s").agg(F.count_if("has_result").alias("answered"), F.count(F.lit(1)).alias("left"))
    counts = with_agent(per_conversation, conversations).groupBy("agent", "waited_s").agg(F.sum("answered").alias("answered"), F.sum("left").alias("left"))
    longest_first = Window.partitionBy("agent").orderBy(F.col("waited_s").desc())
    upto = Window.partitionBy("agent").orderBy("waited_s").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum("left").over(longest_first)).filter(F.col("answered") > 0)
    return at_risk.select(
        "agent", "waited_s", "at_risk", "answered", F.product(1 - F.col("answered") / F.col("at_risk")).over(upto).alias("still_waiting")
    )


def unpaired_calls_by_agent(messages: DataFrame, parts: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per agent: distinct call ids, calls without result, results without call."""
    pairs = A.tool_pairs(messages, parts)
    per_conv = pairs.groupBy(*R.CONVERSATION_KEY).agg(
        F.count_if("has_call").alias("call_ids"),
        F.count_if(F.col("has_call") & ~F.col("has_result")).alias("calls_without_result"),
        F.count_if(F.col("has_result") & ~F.col("has_call")).alias("results_without_call"),
    )
    return with_agent(per_conv, conversations).groupBy("agent").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("call_ids", "calls_without_result", "results_without_call")]
    )


def conversation_token_quantiles(messages: DataFrame, conversations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per agent: conversations, and approximate median and 95th percentile of est_tokens.

    percentile_approx keeps a bounded quantile sketch per agent (rank error
    1/accuracy), merged across tasks, so no agent's values are ever gathered.
    """
    per_conv = with_agent(conversation_tokens(messages), conversations)
    return per_conv.groupBy("agent").agg(
        F.count(F.lit(1)).alias("conversations"),
        F.percentile_approx("est_tokens", 0.5, accuracy).cast("long").alias("p50"),
        F.percentile_approx("est_tokens", 0.95, accuracy).cast("long").alias("p95"),
    )


def distinct_peers_daily(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per agent and UTC day with activity: distinct session keys of active conversations.

    Messages are first reduced to one row per active (conversation, day), which
    is far smaller than the messages; counting distinct keys over those rows is
    exact and cheap, so no sketch error is needed.
    """
    active = messages.filter(F.col("created_at").isNotNull()).select(
        "store_id", "conversation_id", P.utc_day("created_at").alias("day")
    ).distinct()
    keyed = with_agent(active, conversations, keep_key=True)
    return keyed.groupBy("agent", "day").agg(F.count_distinct("session_key").alias("peers"))


def out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Messages whose created_at is earlier than that of the nearest earlier timed message.

    Order within a conversation is (ordinal, message_id). The previous time is
    found by a chunked scan, so the largest conversation is spread over many
    tasks instead of one.
    """
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id", "ordinal", "created_at"])
    with_prev = O.previous_non_null(
        msgs, R.CONVERSATION_KEY, "ordinal", ["ordinal", "message_id"], "created_at", "prev_created_at"
    )
    late = with_prev.filter(F.col("created_at") < F.col("prev_created_at"))
    return late.select(
        "store_id", "message_id", "conversation_id", "ordinal", "created_at", "prev_created_at",
        P.whole_seconds_between("created_at", "prev_created_at").alias("lag_seconds"),
    )


def summary_coverage(summaries: DataFrame, summary_links: DataFrame, messages: DataFrame) -> DataFrame:
    """Per conversation with summaries: covered messages, broken links, uncovered messages."""
    sums = R.distinct_summaries(summaries, ["store_id", "summary_id", "conversation_id"])
    links = summary_links.select("store_id", "summary_id", "message_id").distinct().join(
        sums, R.SUMMARY_KEY, "inner"
    )
    msgs = R.distinct_messages(messages, ["store_id", "message_id", "conversation_id"])
    status = msgs.select("store_id", "message_id", F.col("conversation_id").alias("_msg_conv"), F.lit(True).alias("_exists"))
    linked = links.join(status, R.MESSAGE_KEY, "left")
    exists = F.col("_exists").isNotNull()
    per_conv_links = linked.groupBy(*R.CONVERSATION_KEY).agg(
        F.count_distinct(F.when(exists, F.col("message_id"))).alias("covered"),
        F.count_distinct(F.when(~exists, F.struct("summary_id", "message_id"))).alias("broken_links"),
        F.count_distinct(
            F.when(exists & (F.col("_msg_conv") == F.col("conversation_id")), F.col("message_id"))
        ).alias("_covered_here"),
    )
    per_conv_sums = sums.groupBy(*R.CONVERSATION_KEY).agg(F.count(F.lit(1)).alias("summaries"))
    conv_msgs = msgs.join(per_conv_sums.select(*R.CONVERSATION_KEY), R.CONVERSATION_KEY, "left_semi").groupBy(
        *R.CONVERSATION_KEY
    ).agg(F.count(F.lit(1)).alias("messages"))
    out = per_conv_sums.join(per_conv_links, R.CONVERSATION_KEY, "left").join(conv_msgs, R.CONVERSATION_KEY, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "store_id", "conversation_id", "summaries",
        F.coalesce("covered", zero).alias("covered"),
        F.coalesce("broken_links", zero).alias("broken_links"),
        F.coalesce("messages", zero).alias("messages"),
        (F.coalesce("messages", zero) - F.coalesce("_covered_here", zero)).alias("uncovered"),
    )


def blank_per_agent_hour(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """(agent, hour, blank): distinct blank assistant messages with a time, per agent and UTC hour."""
    blank = A.blank_assistant(messages).filter(F.col("created_at").isNotNull())
    per_conv_hour = blank.groupBy("store_id", "conversation_id", P.utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("blank")
    )
    return with_agent(per_conv_hour, conversations).groupBy("agent", "hour").agg(
        F.sum("blank").cast("long").alias("blank")
    )


def unanswered_requests(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """User requests without a visible reply, with how many assistant turns they got instead.

    A request is an unbroken run of user messages. A reply is visible when it has
    content or a text part; tool calls and results alone never answer.
    """
    text_parts = parts.filter((F.col("part_type") == F.lit("text")) & (F.col("text") != F.lit("")))
    with_text = text_parts.select(*R.MESSAGE_KEY).distinct().withColumn("_text", F.lit(True))
    columns = ["conversation_id", "ordinal", "created_at", F.coalesce("role", F.lit("")).alias("_role"), P.is_blank_content().alias("_blank")]
    msgs = R.distinct_messages(messages, [*R.MESSAGE_KEY, *columns]).join(with_text, R.MESSAGE_KEY, "left")
    assistant = F.col("_role") == F.lit("assistant")
    shown = assistant & (~F.col("_blank") | F.col("_text").isNotNull())
    msgs = written(msgs.withColumn("_shown", shown).drop("_blank", "_text"), "request-messages")

    order = ["ordinal", "message_id"]
    placed = O.previous_non_null(msgs, R.CONVERSATION_KEY, "ordinal", order, "_role", "_before")
    user = F.col("_role") == F.lit("user")
    opens = user & F.coalesce(F.col("_before") != F.lit("user"), F.lit(True))
    placed = placed.withColumn("_first", F.when(opens, F.struct("ordinal", "message_id", "created_at")))
    placed = O.previous_non_null(placed, R.CONVERSATION_KEY, "ordinal", order, "_first", "_current")
    requests = placed.withColumn("_request", F.coalesce("_first", "_current")).filter(F.col("_request").isNotNull())
    counted = requests.groupBy(*R.CONVERSATION_KEY, "_request").agg(
        F.count_if(user).alias("user_messages"), F.count_if(assistant).alias("assistant_messages"), F.bool_or("_shown").alias("_answered")
    )
    return counted.filter(~F.col("_answered")).select(
        "store_id", "_request.message_id", "conversation_id", "_request.created_at", "user_messages", "assistant_messages"
    )
