"""Health and trend jobs over a folder of store tables: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewarden.operators import gateway as G
from storewarden.operators import health as H
from storewarden.sources.tables import load_store, read_table

_AGENT_SQL = (
    "CASE WHEN starts_with(c.session_key, 'agent:') "
    "THEN regexp_extract(c.session_key, '^agent:([^:]*)', 1) END"
)


def agent_health(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return H.agent_health(s.messages, s.summaries, s.conversations).select(
        "agent", "total", "empty", "empty_pct", "summaries"
    )


AGENT_HEALTH_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, conversation_id, session_key FROM store_conversations),
m AS (SELECT DISTINCT store_id, message_id, conversation_id, role, content FROM messages),
ma AS (SELECT {_AGENT_SQL} AS agent, m.* FROM m LEFT JOIN c USING (store_id, conversation_id)),
s AS (SELECT DISTINCT store_id, summary_id, conversation_id FROM summaries),
sa AS (SELECT {_AGENT_SQL} AS agent, s.* FROM s LEFT JOIN c USING (store_id, conversation_id)),
t AS (SELECT agent, count(*) AS total,
        count(*) FILTER (WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))) AS empty
      FROM ma GROUP BY agent),
u AS (SELECT agent, count(*) AS summaries FROM sa GROUP BY agent),
k AS (SELECT agent FROM t UNION SELECT agent FROM u)
SELECT k.agent, CAST(coalesce(t.total, 0) AS BIGINT) AS total, CAST(coalesce(t.empty, 0) AS BIGINT) AS empty,
  CASE WHEN coalesce(t.total, 0) = 0 THEN NULL
       ELSE CAST(round(CAST(100 * t.empty AS DECIMAL(38, 10)) / t.total, 1) AS DOUBLE) END AS empty_pct,
  CAST(coalesce(u.summaries, 0) AS BIGINT) AS summaries
FROM k LEFT JOIN t ON t.agent IS NOT DISTINCT FROM k.agent LEFT JOIN u ON u.agent IS NOT DISTINCT FROM k.agent
"""


def affected_conversations(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return H.affected_conversations(s.messages, s.parts).select(
        "store_id", "conversation_id", "no_parts", "with_parts", "min_parts", "max_parts"
    )


AFFECTED_CONVERSATIONS_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id FROM messages
           WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))),
p AS (SELECT DISTINCT * FROM message_parts WHERE part_id IS NOT NULL AND message_id IS NOT NULL),
c AS (SELECT store_id, message_id, count(*) AS n FROM p GROUP BY ALL),
j AS (SELECT m.*, coalesce(c.n, 0) AS n FROM m LEFT JOIN c USING (store_id, message_id))
SELECT store_id, conversation_id, CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS no_parts,
  CAST(count(*) FILTER (WHERE n > 0) AS BIGINT) AS with_parts,
  CAST(min(n) FILTER (WHERE n > 0) AS BIGINT) AS min_parts, CAST(max(n) FILTER (WHERE n > 0) AS BIGINT) AS max_parts
FROM j GROUP BY ALL
"""


def oversized_conversations(spark: SparkSession, root: str, max_messages: int = 1000, max_tokens: int = 200_000) -> DataFrame:
    m = read_table(spark, root, "messages")
    return H.oversized_conversations(m, max_messages, max_tokens).select(
        "store_id", "conversation_id", "messages", "est_tokens"
    )


OVERSIZED_CONVERSATIONS_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, content FROM messages),
g AS (SELECT store_id, conversation_id, count(*) AS messages,
        sum(CAST(ceil(coalesce(length(content), 0) / 4.0) AS BIGINT)) AS est_tokens FROM m GROUP BY ALL)
SELECT store_id, conversation_id, CAST(messages AS BIGINT) AS messages, CAST(est_tokens AS BIGINT) AS est_tokens
FROM g WHERE messages > 1000 OR est_tokens > 200000
"""


def recent_summaries(spark: SparkSession, root: str, as_of: str = "2026-04-01 00:00:00+00:00", hours: int = 24) -> DataFrame:
    return H.recent_summaries(read_table(spark, root, "summaries"), as_of, hours).select("store_id", "summaries")


RECENT_SUMMARIES_SQL = """
SELECT store_id, CAST(count(DISTINCT summary_id) FILTER (
  WHERE created_at > TIMESTAMPTZ '2026-03-31 00:00:00+00' AND created_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00') AS BIGINT) AS summaries
FROM summaries GROUP BY store_id
"""


def recurrence_check(spark: SparkSession, root: str, cleaned_at: str = "2026-03-01 00:00:00+00:00") -> DataFrame:
    m = read_table(spark, root, "messages")
    c = read_table(spark, root, "store_conversations")
    return H.recurrence_check(m, c, cleaned_at).select("agent", "before", "after", "first_after")


RECURRENCE_CHECK_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, conversation_id, session_key FROM store_conversations),
m AS (SELECT DISTINCT store_id, message_id, conversation_id, created_at FROM messages
      WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))),
ma AS (SELECT {_AGENT_SQL} AS agent, m.* FROM m LEFT JOIN c USING (store_id, conversation_id))
SELECT agent,
  CAST(count(*) FILTER (WHERE created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00') AS BIGINT) AS before,
  CAST(count(*) FILTER (WHERE created_at > TIMESTAMPTZ '2026-03-01 00:00:00+00') AS BIGINT) AS after,
  min(created_at) FILTER (WHERE created_at > TIMESTAMPTZ '2026-03-01 00:00:00+00') AS first_after
FROM ma GROUP BY agent
"""


def blank_share_daily(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "messages")
    c = read_table(spark, root, "store_conversations")
    return H.blank_share_daily(m, c).select("agent", "day", "messages", "blank", "active_conversations", "blank_share")


BLANK_SHARE_DAILY_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, conversation_id, session_key FROM store_conversations),
m AS (SELECT DISTINCT store_id, message_id, conversation_id, role, content, created_at FROM messages WHERE created_at IS NOT NULL),
ma AS (SELECT {_AGENT_SQL} AS agent, CAST(timezone('UTC', m.created_at) AS DATE) AS day, m.* FROM m LEFT JOIN c USING (store_id, conversation_id))
SELECT agent, day, CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))) AS BIGINT) AS blank,
  CAST(count(DISTINCT (store_id, conversation_id)) AS BIGINT) AS active_conversations,
  count(*) FILTER (WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))) / count(*) AS blank_share
FROM ma GROUP BY agent, day
"""


def tool_call_latency(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return H.tool_call_latency(s.messages, s.parts).select(
        "store_id", "conversation_id", "tool_call_id", "call_at", "result_at", "latency_ms"
    )


TOOL_CALL_LATENCY_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, created_at FROM messages),
p AS (SELECT p.store_id, m.conversation_id, p.tool_call_id, p.part_type, m.created_at FROM message_parts p
      JOIN m ON m.store_id = p.store_id AND m.message_id = p.message_id
      WHERE p.tool_call_id IS NOT NULL AND p.part_type IN ('tool_use', 'tool_result')),
g AS (SELECT store_id, conversation_id, tool_call_id,
        bool_or(part_type = 'tool_use') AS c, bool_or(part_type = 'tool_result') AS r,
        min(created_at) FILTER (WHERE part_type = 'tool_use') AS call_at,
        min(created_at) FILTER (WHERE part_type = 'tool_result') AS result_at
      FROM p GROUP BY ALL)
SELECT store_id, conversation_id, tool_call_id, call_at, result_at,
  CAST(trunc((epoch_us(result_at) - epoch_us(call_at)) / 1000) AS BIGINT) AS latency_ms
FROM g WHERE c AND r
"""


def tool_wait_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long each agent's tool calls wait for their results, calls that never got one included."""
    s = load_store(spark, root)
    return H.tool_wait_curve(s.messages, s.parts, s.conversations)


TOOL_WAIT_CURVE_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, created_at FROM messages),
g AS (SELECT store_id, conversation_id, tool_call_id, bool_or(part_type = 'tool_result') AS answered,
        min(created_at) FILTER (WHERE part_type = 'tool_use') AS call_at,
        min(created_at) FILTER (WHERE part_type = 'tool_result') AS result_at
      FROM message_parts JOIN m USING (store_id, message_id)
      WHERE tool_call_id IS NOT NULL AND part_type IN ('tool_use', 'tool_result') GROUP BY ALL),
l AS (SELECT store_id, conversation_id, max(created_at) AS last_at FROM m GROUP BY ALL),
c AS (SELECT DISTINCT store_id, conversation_id,
        CASE WHEN starts_with(session_key, 'agent:') THEN regexp_extract(session_key, '^agent:([^:]*)', 1) END AS agent
      FROM store_conversations),
w AS (SELECT agent, answered, greatest(epoch_us(CASE WHEN answered THEN result_at ELSE last_at END) - epoch_us(call_at), 0) // 1000000 AS waited_s
      FROM g JOIN l USING (store_id, conversation_id) LEFT JOIN c USING (store_id, conversation_id)
      WHERE call_at IS NOT NULL AND (NOT answered OR result_at IS NOT NULL)),
s AS (SELECT a.agent, a.waited_s, count(*) AS at_risk,
        (SELECT count(*) FROM w x WHERE x.answered AND x.waited_s = a.waited_s AND x.agent IS NOT DISTINCT FROM a.agent) AS answered
      FROM (SELECT DISTINCT agent, waited_s FROM w WHERE answered) a
      JOIN w ON w.agent IS NOT DISTINCT FROM a.agent AND w.waited_s >= a.waited_s GROUP BY ALL)
SELECT agent, CAST(waited_s AS BIGINT) AS waited_s, at_risk, answered,
  product(1 - answered / at_risk) OVER (PARTITION BY agent ORDER BY waited_s ROWS UNBOUNDED PRECEDING) AS still_waiting
FROM s
"""


def unpaired_calls_by_agent(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return H.unpaired_calls_by_agent(s.messages, s.parts, s.conversations).select(
        "agent", "call_ids", "calls_without_result", "results_without_call"
    )


UNPAIRED_CALLS_BY_AGENT_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, conversation_id, session_key FROM store_conversations),
m AS (SELECT DISTINCT store_id, message_id, conversation_id FROM messages),
p AS (SELECT DISTINCT p.store_id, m.conversation_id, p.tool_call_id, p.part_type FROM message_parts p
      JOIN m ON m.store_id = p.store_id AND m.message_id = p.message_id
      WHERE p.tool_call_id IS NOT NULL AND p.part_type IN ('tool_use', 'tool_result')),
g AS (SELECT store_id, conversation_id, tool_call_id, bool_or(part_type = 'tool_use') AS hc,
        bool_or(part_type = 'tool_result') AS hr FROM p GROUP BY ALL),
ga AS (SELECT {_AGENT_SQL} AS agent, g.* FROM g LEFT JOIN c USING (store_id, conversation_id))
SELECT agent, CAST(count(*) FILTER (WHERE hc) AS BIGINT) AS call_ids,
  CAST(count(*) FILTER (WHERE hc AND NOT hr) AS BIGINT) AS calls_without_result,
  CAST(count(*) FILTER (WHERE hr AND NOT hc) AS BIGINT) AS results_without_call
FROM ga GROUP BY agent
"""


def conversation_token_quantiles(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "messages")
    c = read_table(spark, root, "store_conversations")
    return H.conversation_token_quantiles(m, c).select("agent", "conversations", "p50", "p95")


def distinct_peers_daily(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "messages")
    c = read_table(spark, root, "store_conversations")
    return H.distinct_peers_daily(m, c).select("agent", "day", "peers")


DISTINCT_PEERS_DAILY_SQL = f"""
WITH c AS (SELECT DISTINCT store_id, conversation_id, session_key FROM store_conversations),
m AS (SELECT DISTINCT store_id, conversation_id, CAST(timezone('UTC', created_at) AS DATE) AS day FROM messages
      WHERE created_at IS NOT NULL),
ma AS (SELECT {_AGENT_SQL} AS agent, c.session_key, m.day FROM m LEFT JOIN c USING (store_id, conversation_id))
SELECT agent, day, CAST(count(DISTINCT session_key) AS BIGINT) AS peers FROM ma GROUP BY agent, day
"""


def out_of_order_messages(spark: SparkSession, root: str) -> DataFrame:
    return H.out_of_order_messages(read_table(spark, root, "messages")).select(
        "store_id", "message_id", "conversation_id", "ordinal", "created_at", "prev_created_at", "lag_seconds"
    )


OUT_OF_ORDER_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, ordinal, created_at FROM messages),
w AS (SELECT *, last_value(created_at IGNORE NULLS) OVER (PARTITION BY store_id, conversation_id
        ORDER BY ordinal, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_created_at FROM m)
SELECT store_id, message_id, conversation_id, ordinal, created_at, prev_created_at,
  CAST(floor((epoch_us(prev_created_at) - epoch_us(created_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM w WHERE created_at < prev_created_at
"""


def summary_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return H.summary_coverage(s.summaries, s.summary_links, s.messages).select(
        "store_id", "conversation_id", "summaries", "covered", "broken_links", "messages", "uncovered"
    )


SUMMARY_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT store_id, summary_id, conversation_id FROM summaries),
m AS (SELECT DISTINCT store_id, message_id, conversation_id FROM messages),
l AS (SELECT DISTINCT l.store_id, s.conversation_id, l.summary_id, l.message_id FROM summary_links l
      JOIN s ON s.store_id = l.store_id AND s.summary_id = l.summary_id),
lj AS (SELECT l.*, m.message_id IS NOT NULL AS ex, m.conversation_id AS mc FROM l
       LEFT JOIN m ON m.store_id = l.store_id AND m.message_id = l.message_id),
per AS (SELECT store_id, conversation_id, count(DISTINCT message_id) FILTER (WHERE ex) AS covered,
          count(DISTINCT (summary_id, message_id)) FILTER (WHERE NOT ex) AS broken,
          count(DISTINCT message_id) FILTER (WHERE ex AND mc = conversation_id) AS here
        FROM lj GROUP BY ALL),
ss AS (SELECT store_id, conversation_id, count(*) AS summaries FROM s GROUP BY ALL),
mm AS (SELECT store_id, conversation_id, count(*) AS messages FROM m GROUP BY ALL)
SELECT ss.store_id, ss.conversation_id, CAST(ss.summaries AS BIGINT) AS summaries,
  CAST(coalesce(per.covered, 0) AS BIGINT) AS covered, CAST(coalesce(per.broken, 0) AS BIGINT) AS broken_links,
  CAST(coalesce(mm.messages, 0) AS BIGINT) AS messages,
  CAST(coalesce(mm.messages, 0) - coalesce(per.here, 0) AS BIGINT) AS uncovered
FROM ss LEFT JOIN per USING (store_id, conversation_id) LEFT JOIN mm USING (store_id, conversation_id)
"""


def incident_correlation(spark: SparkSession, root: str) -> DataFrame:
    logs = read_table(spark, root, "gateway_logs")
    sigs = read_table(spark, root, "log_signatures")
    m = read_table(spark, root, "messages")
    c = read_table(spark, root, "store_conversations")
    errors = G.compaction_errors_per_agent_hour(logs, sigs)
    blank = H.blank_per_agent_hour(m, c)
    return G.incident_correlation(errors, blank).select("agent", "hour", "errors", "blank")


INCIDENT_CORRELATION_SQL = f"""
WITH g AS (SELECT DISTINCT log_id, agent, ts, line FROM gateway_logs WHERE agent IS NOT NULL AND ts IS NOT NULL),
e AS (SELECT agent, date_trunc('hour', timezone('UTC', ts)) AS hour, count(DISTINCT log_id) AS errors FROM g
      WHERE EXISTS (SELECT 1 FROM log_signatures s WHERE s.signature IN ('compaction_auth', 'summary_timeout')
                    AND contains(g.line, s.needle)) GROUP BY ALL),
c AS (SELECT DISTINCT store_id, conversation_id, session_key FROM store_conversations),
m AS (SELECT DISTINCT store_id, message_id, conversation_id, created_at FROM messages
      WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]')) AND created_at IS NOT NULL),
b AS (SELECT {_AGENT_SQL} AS agent, date_trunc('hour', timezone('UTC', m.created_at)) AS hour, count(*) AS blank
      FROM m LEFT JOIN c USING (store_id, conversation_id) GROUP BY ALL),
u AS (SELECT agent, hour, errors, 0 AS blank FROM e UNION ALL SELECT agent, hour, 0, blank FROM b)
SELECT agent, timezone('UTC', hour) AS hour, CAST(sum(errors) AS BIGINT) AS errors, CAST(sum(blank) AS BIGINT) AS blank
FROM u GROUP BY agent, hour HAVING sum(errors) > 0 OR sum(blank) > 0
"""


def unanswered_requests(spark: SparkSession, root: str) -> DataFrame:
    """User requests that never got a visible reply."""
    return H.unanswered_requests(read_table(spark, root, "messages"), read_table(spark, root, "message_parts"))


UNANSWERED_REQUESTS_SQL = """
WITH t AS (SELECT DISTINCT store_id, message_id FROM message_parts WHERE part_type = 'text' AND text <> ''),
m AS (SELECT DISTINCT * FROM messages),
v AS (SELECT m.*, coalesce(role, '') AS r, role = 'assistant' AND ((content IS NOT NULL AND content NOT IN ('', '[]')) OR t.message_id IS NOT NULL) AS shown
      FROM m LEFT JOIN t USING (store_id, message_id)),
s AS (SELECT *, r = 'user' AND coalesce(lag(r) OVER w, '') <> 'user' AS opens FROM v WINDOW w AS (PARTITION BY store_id, conversation_id ORDER BY ordinal, message_id)),
g AS (SELECT *, sum(opens::INT) OVER (PARTITION BY store_id, conversation_id ORDER BY ordinal, message_id ROWS UNBOUNDED PRECEDING) AS n FROM s)
SELECT store_id, max(message_id) FILTER (WHERE opens) AS message_id, conversation_id, max(created_at) FILTER (WHERE opens) AS created_at,
  count(*) FILTER (WHERE r = 'user') AS user_messages, count(*) FILTER (WHERE r = 'assistant') AS assistant_messages
FROM g WHERE n > 0 GROUP BY store_id, conversation_id, n HAVING NOT bool_or(coalesce(shown, false))
"""
