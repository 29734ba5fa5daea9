"""Streaming monitors: transformations from streaming DataFrames to streaming results.

Each function takes a stream (and, where needed, static lookup tables read as
plain DataFrames) and returns the streaming DataFrame to start with one of the
sinks in ``storewarden.streaming.sinks``. Event-time state is bounded by a
watermark wherever the result allows it; the exceptions are stated per
function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewarden.functions import auth as J
from storewarden.functions import predicates as P
from storewarden.functions import signatures as S
from storewarden.operators import gateway as G
from storewarden.operators import health as H
from storewarden.operators import rows as R


def parsed_log_records(logs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Structured, signature-labelled log records, one per log_id.

    Re-shipped copies are dropped by log_id. No record may be dropped for
    lateness, so this deduplication keeps every log_id seen in its state; use
    the RocksDB state store provider for large fleets.
    """
    fields = G.line_fields()
    names = F.array_distinct(F.transform(S.shown_signatures(signatures), lambda s: s["signature"]))
    shaped = G.with_line_shape(logs).select(
        "log_id", "host", "agent", "ts", "ingested_at",
        *[fields[n].alias(n) for n in ("level", "channel", "message")], names.alias("signatures"),
    )
    return shaped.dropDuplicates(["log_id"])


def _signature_hits(logs: DataFrame, signatures: DataFrame, delay: str) -> DataFrame:
    """log_id, agent, ts and signature under a watermark, once per record and signature.

    Lines are matched where they are read. Copies share log_id and ts, so their
    state expires with the watermark.
    """
    hits = S.signature_matches(logs, signatures, ["log_id", "agent", "ts"]).drop("category")
    return hits.withWatermark("ts", delay).dropDuplicates(["log_id", "ts", "signature"])


def error_bursts(logs: DataFrame, signatures: DataFrame, gap_seconds: int = 300, delay: str = "1 hour", min_count: int = 3) -> DataFrame:
    """Bursts of one signature on one agent, each emitted once when the watermark closes it.

    A session window also joins matches exactly its gap apart, which are two
    bursts here, so it is one microsecond shorter.
    """
    known = logs.filter(F.col("agent").isNotNull() & F.col("ts").isNotNull())
    hits = _signature_hits(known, signatures, delay)
    gap = f"{gap_seconds - 1} seconds 999999 microseconds"
    bursts = hits.groupBy("agent", "signature", F.session_window("ts", gap).alias("w")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )
    return bursts.filter(F.col("n") >= F.lit(min_count)).select("agent", "signature", "first_ts", "last_ts", "n")


def signature_counts(logs: DataFrame, signatures: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Matches per UTC hour of event time, signature and agent, emitted when the hour is complete.

    Agents are kept apart, so the state holds one count for each and no sets;
    whoever reads the counts adds the agents up.
    """
    hits = _signature_hits(logs.filter(F.col("ts").isNotNull()), signatures, delay)
    counts = hits.groupBy(F.window("ts", "1 hour").alias("w"), "signature", "agent").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), "signature", "agent", "n")


def empty_turn_alerts(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """One alert per assistant message with content NULL or '' and no part row.

    The check is stateless, so a late row alerts like any other; repeats of a
    message are suppressed by key, which keeps every alerted key in state.
    """
    candidates = messages.filter(P.is_assistant() & P.is_null_or_empty("content"))
    part_keys = parts.filter(F.col("message_id").isNotNull()).select(*R.MESSAGE_KEY)
    alerts = candidates.join(part_keys, R.MESSAGE_KEY, "left_anti")
    return alerts.dropDuplicates(R.MESSAGE_KEY).select("store_id", "message_id", "conversation_id", "created_at")


def filtered_turn_metric(
    messages: DataFrame, parts: DataFrame, conversations: DataFrame, window: str = "1 hour", delay: str = "10 minutes"
) -> DataFrame:
    """Assistant turns and dropped empty turns per agent and tumbling event-time window.

    Copies are dropped on (store_id, message_id, created_at), so that state
    expires with the watermark, like the window state.
    """
    columns = ["store_id", "message_id", "conversation_id", "created_at", P.is_null_or_empty("content").alias("_empty")]
    turns = (
        messages.filter(F.col("created_at").isNotNull() & P.is_assistant())
        .select(*columns)
        .withWatermark("created_at", delay)
        .dropDuplicates(["store_id", "message_id", "created_at"])
    )
    part_keys = parts.filter(F.col("message_id").isNotNull()).select(*R.MESSAGE_KEY).distinct().withColumn("_has_part", F.lit(True))
    agents = H.conversation_agents(conversations).select(*R.CONVERSATION_KEY, "agent")
    marked = turns.join(part_keys, R.MESSAGE_KEY, "left").join(agents, R.CONVERSATION_KEY, "left")
    dropped = F.col("_has_part").isNull() & F.col("_empty")
    metric = marked.groupBy(F.window("created_at", window).alias("w"), "agent").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(dropped).alias("dropped")
    )
    return metric.select(F.col("w.start").alias("window_start"), "agent", "total", "dropped")


def overdue_tool_calls(messages: DataFrame, parts: DataFrame, limit: str = "10 minutes", delay: str = "10 minutes") -> DataFrame:
    """Tool calls without a result within ``limit`` of them, each emitted once its time is up.

    Parts are dated and placed in a conversation by their message. A result counts
    up to ``limit`` before its call as well, as clocks differ; one that comes later
    doesn't take the alert back. Both sides leave the state with the watermark.
    """
    turns = messages.filter(F.col("created_at").isNotNull()).select(*R.MESSAGE_KEY, "conversation_id", "created_at").withWatermark("created_at", delay)

    def dated(part_type: str) -> DataFrame:
        ids = parts.filter((F.col("part_type") == F.lit(part_type)) & F.col("tool_call_id").isNotNull()).select(*R.MESSAGE_KEY, "tool_call_id")
        return turns.join(ids, R.MESSAGE_KEY).dropDuplicates([*R.MESSAGE_KEY, "tool_call_id", "created_at"])

    calls, results = dated("tool_use").alias("c"), dated("tool_result").alias("r")
    same = [F.col(f"c.{k}") == F.col(f"r.{k}") for k in (*R.CONVERSATION_KEY, "tool_call_id")]
    in_time = F.expr(f"r.created_at BETWEEN c.created_at - INTERVAL {limit} AND c.created_at + INTERVAL {limit}")
    overdue = calls.join(results, [*same, in_time], "left").filter(F.col("r.store_id").isNull())
    return overdue.select("c.store_id", "c.message_id", "c.tool_call_id", "c.conversation_id", F.col("c.created_at").alias("called_at"))


def auth_flags(responses: DataFrame) -> DataFrame:
    """Responses flagged by the deep rule, with both flags; stateless."""
    flagged = responses.select(
        "response_id", "agent", "provider", "received_at",
        J.strict_auth_error("payload").alias("strict"), J.deep_auth_error("payload").alias("deep"),
    )
    return flagged.filter(F.col("deep"))
