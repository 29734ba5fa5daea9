"""Jobs that tie gateway errors to messages and notes: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewarden.operators import gateway as G
from storewarden.operators import health as H
from storewarden.operators import incidents as I
from storewarden.operators import triage as T
from storewarden.plans.gateway import UNKNOWN_ERROR_LINES_SQL
from storewarden.sources.tables import read_table

_LOGS_AND_MESSAGES = "gateway_logs", "log_signatures", "messages", "message_parts", "store_conversations"

_AGENT_MESSAGES_CTE = """
c AS (SELECT DISTINCT store_id, conversation_id, regexp_extract(session_key, '^agent:([^:]*)', 1) AS agent
      FROM store_conversations WHERE starts_with(session_key, 'agent:')),
m AS (SELECT DISTINCT m.*, c.agent FROM messages m JOIN c USING (store_id, conversation_id)
      WHERE role = 'assistant' AND m.created_at IS NOT NULL),
h AS (SELECT DISTINCT g.log_id, g.agent, g.ts, s.signature FROM gateway_logs g JOIN log_signatures s ON contains(g.line, s.needle))
"""


def trace_crashes(spark: SparkSession, root: str) -> DataFrame:
    """Every gateway crash with the errors before it and the empty message it wrote."""
    return I.trace_crashes(*(read_table(spark, root, t) for t in _LOGS_AND_MESSAGES))


TRACE_CRASHES_SQL = f"""
WITH {_AGENT_MESSAGES_CTE},
x AS (SELECT * FROM h WHERE signature = 'undefined_property'),
l AS (SELECT x.log_id, h.signature, min(h.ts) AS first FROM x JOIN h ON h.agent = x.agent AND h.signature <> x.signature
        AND h.ts BETWEEN x.ts - INTERVAL 5 MINUTE AND x.ts GROUP BY ALL),
u AS (SELECT log_id, list(signature ORDER BY first, signature) AS lead_up FROM l GROUP BY log_id),
e AS (SELECT * FROM m WHERE content = '' AND NOT EXISTS (SELECT 1 FROM message_parts p WHERE p.store_id = m.store_id AND p.message_id = m.message_id)),
b AS (SELECT e.store_id, e.message_id, e.created_at, x.log_id, x.ts,
        row_number() OVER (PARTITION BY e.store_id, e.message_id ORDER BY x.ts DESC, x.log_id DESC) AS latest
      FROM e JOIN x ON x.agent = e.agent AND x.ts <= e.created_at),
w AS (SELECT *, row_number() OVER (PARTITION BY log_id ORDER BY created_at, store_id, message_id) AS turn
      FROM b WHERE latest = 1 AND created_at - ts < INTERVAL 60 SECOND)
SELECT x.log_id, x.agent, x.ts, coalesce(u.lead_up, []) AS lead_up, w.store_id, w.message_id, w.created_at AS written_at
FROM x LEFT JOIN u USING (log_id) LEFT JOIN w ON w.log_id = x.log_id AND w.turn = 1
"""


def empty_message_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Whether empty messages follow or precede each known error more often than at other times."""
    return I.empty_message_triggers(*(read_table(spark, root, t) for t in _LOGS_AND_MESSAGES))


EMPTY_MESSAGE_TRIGGERS_SQL = f"""
WITH {_AGENT_MESSAGES_CTE},
k AS (SELECT *, (content IS NULL OR content IN ('', '[]')) AND NOT EXISTS (SELECT 1 FROM message_parts p
        WHERE p.store_id = m.store_id AND p.message_id = m.message_id AND p.part_id IS NOT NULL) AS empty FROM m),
s AS (SELECT signature, side FROM log_signatures, (VALUES ('after'), ('before')) v(side)),
n AS (SELECT DISTINCT h.signature, 'after' AS side, k.store_id, k.message_id, k.empty FROM k JOIN h
        ON h.agent = k.agent AND h.ts <= k.created_at AND k.created_at < h.ts + INTERVAL 1 HOUR
      UNION ALL SELECT DISTINCT h.signature, 'before', k.store_id, k.message_id, k.empty FROM k JOIN h
        ON h.agent = k.agent AND h.ts - INTERVAL 1 HOUR <= k.created_at AND k.created_at < h.ts),
g AS (SELECT s.signature, s.side, count(n.message_id) AS near, count(*) FILTER (WHERE n.empty) AS near_empty
      FROM s LEFT JOIN n USING (signature, side) GROUP BY ALL),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE empty) AS total_empty FROM k)
SELECT signature, side, near, near_empty, total - near AS other, total_empty - near_empty AS other_empty,
  (near_empty / nullif(near, 0)) / nullif((total_empty - near_empty) / nullif(total - near, 0), 0) AS ratio FROM g, t
"""


def blank_share_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each agent's share of blank assistant messages changed most."""
    return I.blank_share_shifts(H.blank_share_daily(read_table(spark, root, "messages"), read_table(spark, root, "store_conversations")))


BLANK_SHARE_SHIFTS_SQL = """
WITH c AS (SELECT DISTINCT store_id, conversation_id, CASE WHEN starts_with(session_key, 'agent:')
        THEN regexp_extract(session_key, '^agent:([^:]*)', 1) END AS agent FROM store_conversations),
m AS (SELECT DISTINCT * FROM messages WHERE created_at IS NOT NULL),
d AS (SELECT agent, CAST(timezone('UTC', m.created_at) AS DATE) AS day, count(*) AS n,
        count(*) FILTER (WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))) AS k
      FROM m LEFT JOIN c USING (store_id, conversation_id) GROUP BY ALL),
s AS (SELECT agent, day, sum(n) OVER b AS n0, sum(k) OVER b AS k0, sum(n) OVER w AS n, sum(k) OVER w AS k FROM d
      WINDOW w AS (PARTITION BY agent), b AS (PARTITION BY agent ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
l AS (SELECT agent, day, k0 / n0 AS share_before, (k - k0) / (n - n0) AS share_after, greatest(0, round(
        list_sum(list_transform([[k0, n0], [n0 - k0, n0], [k - k0, n - n0], [n - n0 - k + k0, n - n0]], lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END))
        - list_sum(list_transform([[k, n], [n - k, n]], lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] / x[2]) ELSE 0 END)), 6)) AS score
      FROM s WHERE n0 IS NOT NULL)
SELECT agent, day AS changed_on, share_before, share_after, score FROM l
QUALIFY row_number() OVER (PARTITION BY agent ORDER BY score DESC, day) = 1
"""


def timeout_rate_by_size(spark: SparkSession, root: str) -> DataFrame:
    """From which conversation size on summarising starts to time out."""
    tables = "messages", "store_conversations", "gateway_logs", "log_signatures"
    return I.timeout_rate_by_size(I.size_and_timeouts(*(read_table(spark, root, t) for t in tables)))


def propose_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Templates among unknown error lines, each with a needle for a new signature."""
    return T.propose_signatures(read_table(spark, root, "gateway_logs"), read_table(spark, root, "log_signatures"))


def suggest_notes(spark: SparkSession, root: str) -> DataFrame:
    """The three incident notes most likely to help with each kind of unknown error."""
    shapes = G.unknown_error_lines(read_table(spark, root, "gateway_logs"), read_table(spark, root, "log_signatures"))
    return T.suggest_notes(shapes.select("shape"), read_table(spark, root, "incident_notes"))


SUGGEST_NOTES_SQL = rf"""
WITH q AS (SELECT shape, unnest(list_distinct(regexp_extract_all(lower(shape), '[a-z0-9]+|[\x{{4E00}}-\x{{9FFF}}]'))) AS word
           FROM ({UNKNOWN_ERROR_LINES_SQL})),
d AS (SELECT path, regexp_extract_all(lower(text), '[a-z0-9]+|[\x{{4E00}}-\x{{9FFF}}]') AS words FROM incident_notes),
a AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM d),
t AS (SELECT path, len(words) AS length, unnest(words) AS word FROM d),
u AS (SELECT path, length, word, count(*) AS tf FROM t GROUP BY ALL),
f AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM u),
s AS (SELECT shape, path, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 0.3 + 0.9 * length / mean)), 6) AS score
      FROM q JOIN f USING (word), a GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY shape ORDER BY score DESC, path) AS rank FROM s WHERE score > 0)
SELECT shape, CAST(rank AS INTEGER) AS rank, path, score FROM r WHERE rank <= 3
"""
