"""Streaming jobs: ``job(spark, root, out=None) -> DataFrame``.

Each job reads its table under ``root`` as a file stream, runs the monitor
until every file present has been processed (an available-now trigger), and
returns the sink's content. ``out`` holds the sink and the checkpoint; running
the job again with the same ``out`` restarts from the checkpoint, processes
only new files and repeats no output row. Without ``out`` a fresh folder under
the session's shared output root is used.

Windowed jobs append a row once its window is closed, and alerts on something
missing once its time is up. The end of the input closes the others, so the
returned table holds them too; the sink does not, as a later run may still
change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.sources.tables import read_table
from storewarden.sources.workspace import new_output_dir
from storewarden.streaming import monitors as M
from storewarden.streaming.sinks import open_groups, start_append, table_stream, waiting_rows

WINDOW_TYPE = "struct<start:timestamp,end:timestamp>"


def _append_job(spark: SparkSession, frame: DataFrame, out: str) -> DataFrame:
    start_append(frame, f"{out}/sink", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(frame.schema).parquet(f"{out}/sink")


def ingest_gateway_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "log-ingest")
    frame = M.parsed_log_records(table_stream(spark, root, "gateway_logs"), read_table(spark, root, "log_signatures"))
    return _append_job(spark, frame, out)


def empty_turn_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "empty-turn-alerts")
    frame = M.empty_turn_alerts(table_stream(spark, root, "messages"), read_table(spark, root, "message_parts"))
    return _append_job(spark, frame, out)


def auth_error_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "auth-flags")
    frame = M.auth_flags(table_stream(spark, root, "provider_responses"))
    return _append_job(spark, frame, out)


def error_burst_stream(spark: SparkSession, root: str, out: str | None = None, min_count: int = 3) -> DataFrame:
    out = out or new_output_dir(spark, "error-bursts")
    frame = M.error_bursts(table_stream(spark, root, "gateway_logs"), read_table(spark, root, "log_signatures"), min_count=min_count)
    closed = _append_job(spark, frame, out)
    session = f"struct<agent:string,signature:string,w:{WINDOW_TYPE},first_ts:timestamp,last_ts:timestamp,n:bigint>"
    still_open = open_groups(spark, f"{out}/checkpoint", "struct<agent:string,signature:string,start:timestamp>", session)
    return closed.unionByName(still_open.select("value.*").drop("w").filter(F.col("n") >= min_count))


def signature_counts_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "signature-counts")
    frame = M.signature_counts(table_stream(spark, root, "gateway_logs"), read_table(spark, root, "log_signatures"))
    closed = _append_job(spark, frame, out)
    still_open = open_groups(spark, f"{out}/checkpoint", f"struct<w:{WINDOW_TYPE},signature:string,agent:string>", "struct<n:bigint>")
    counts = closed.unionByName(still_open.select(F.col("key.w.start").alias("window_start"), "key.signature", "key.agent", "value.n"))
    return counts.groupBy("window_start", "signature").agg(F.sum("n").alias("n"), F.count("agent").alias("agents"))


def filtered_turn_metric(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_dir(spark, "turn-metric")
    frame = M.filtered_turn_metric(
        table_stream(spark, root, "messages"),
        read_table(spark, root, "message_parts"),
        read_table(spark, root, "store_conversations"),
    )
    closed = _append_job(spark, frame, out)
    still_open = open_groups(spark, f"{out}/checkpoint", f"struct<w:{WINDOW_TYPE},agent:string>", "struct<total:bigint,dropped:bigint>")
    return closed.unionByName(still_open.select(F.col("key.w.start").alias("window_start"), "key.agent", "value.total", "value.dropped"))


def overdue_tool_calls(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tool calls that got no result within ten minutes, those still waiting at the end of the input included."""
    out = out or new_output_dir(spark, "overdue-tool-calls")
    frame = M.overdue_tool_calls(table_stream(spark, root, "messages"), read_table(spark, root, "message_parts"))
    alerts = _append_job(spark, frame, out)
    call = "store_id string, message_id bigint, tool_call_id string, conversation_id bigint, created_at timestamp"
    return alerts.unionByName(waiting_rows(spark, f"{out}/checkpoint", call).withColumnRenamed("created_at", "called_at"))


EMPTY_TURN_ALERTS_SQL = """
SELECT DISTINCT store_id, message_id, conversation_id, created_at FROM messages m
WHERE role = 'assistant' AND (content IS NULL OR content = '')
  AND NOT EXISTS (SELECT 1 FROM message_parts p WHERE p.store_id = m.store_id AND p.message_id = m.message_id)
"""

SIGNATURE_COUNTS_STREAM_SQL = """
WITH g AS (SELECT DISTINCT log_id, agent, ts, line FROM gateway_logs WHERE ts IS NOT NULL),
h AS (SELECT DISTINCT g.*, s.signature FROM g JOIN log_signatures s ON contains(g.line, s.needle))
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS window_start, signature,
  CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT agent) AS BIGINT) AS agents
FROM h GROUP BY ALL
"""

FILTERED_TURN_METRIC_SQL = """
WITH c AS (SELECT DISTINCT store_id, conversation_id,
             CASE WHEN starts_with(session_key, 'agent:') THEN regexp_extract(session_key, '^agent:([^:]*)', 1) END AS agent
           FROM store_conversations),
m AS (SELECT DISTINCT store_id, message_id, conversation_id, content, created_at FROM messages
      WHERE role = 'assistant' AND created_at IS NOT NULL),
j AS (SELECT c.agent, timezone('UTC', date_trunc('hour', timezone('UTC', m.created_at))) AS window_start,
        (m.content IS NULL OR m.content = '') AND NOT EXISTS (SELECT 1 FROM message_parts p
          WHERE p.store_id = m.store_id AND p.message_id = m.message_id) AS dropped
      FROM m LEFT JOIN c USING (store_id, conversation_id))
SELECT window_start, agent, CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE dropped) AS BIGINT) AS dropped
FROM j GROUP BY ALL
"""

OVERDUE_TOOL_CALLS_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, created_at FROM messages WHERE created_at IS NOT NULL),
t AS (SELECT DISTINCT store_id, message_id, tool_call_id, part_type, conversation_id, created_at
      FROM message_parts JOIN m USING (store_id, message_id) WHERE tool_call_id IS NOT NULL)
SELECT store_id, message_id, tool_call_id, conversation_id, created_at AS called_at FROM t c
WHERE part_type = 'tool_use' AND NOT EXISTS (
  SELECT 1 FROM t r WHERE r.part_type = 'tool_result' AND r.store_id = c.store_id AND r.conversation_id = c.conversation_id
  AND r.tool_call_id = c.tool_call_id
  AND r.created_at BETWEEN c.created_at - INTERVAL 10 MINUTE AND c.created_at + INTERVAL 10 MINUTE)
"""
