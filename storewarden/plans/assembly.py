"""Context assembly jobs: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.functions import predicates as P
from storewarden.operators import assembly as AS
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import load_store
from storewarden.sources.workspace import new_output_dir


def rebuild_content(spark: SparkSession, root: str, pad_empty: bool = False) -> DataFrame:
    s = load_store(spark, root)
    return AS.rebuild_content(s.messages, s.parts, pad_empty).select(
        "store_id", "message_id", "conversation_id", "role", "blocks"
    )


def drop_empty_turns(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    kept = AS.turn_sizes(s.messages, s.parts).filter(~(P.is_assistant() & (F.col("block_count") == 0)))
    return kept.select("store_id", "message_id", "conversation_id", "role", "block_count")


DROP_EMPTY_TURNS_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, role, content FROM messages),
p AS (SELECT store_id, message_id, count(*) AS n FROM (SELECT DISTINCT * FROM message_parts WHERE message_id IS NOT NULL) GROUP BY ALL),
t AS (SELECT m.*, CAST(CASE WHEN p.n IS NOT NULL THEN p.n WHEN m.content IS NULL OR m.content = '' THEN 0 ELSE 1 END AS INTEGER) AS block_count
      FROM m LEFT JOIN p USING (store_id, message_id))
SELECT store_id, message_id, conversation_id, role, block_count FROM t
WHERE NOT (role IS NOT NULL AND role = 'assistant' AND block_count = 0)
"""


def assemble_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Assemble every conversation's context, write the turns table, and return it."""
    s = load_store(spark, root)
    turns = AS.assemble_context(s.context_items, s.messages, s.parts, s.summaries)
    return SN.materialize(spark, turns, f"{new_output_dir(spark, 'assembled-turns')}/turns")


def provider_ready_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Assembled contexts with only complete tool calls, as model providers demand."""
    turns = AS.pair_tool_blocks(assemble_contexts(spark, root))
    return SN.materialize(spark, turns, f"{new_output_dir(spark, 'provider-turns')}/turns")


def assembly_stats(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return AS.assembly_stats(s.context_items, s.messages, s.parts, s.summaries).select(
        "store_id", "conversation_id", "raw_message_count", "summary_count", "total_context_items",
        "estimated_tokens", "dropped",
    )


ASSEMBLY_STATS_SQL = """
WITH ci AS (SELECT DISTINCT * FROM context_items),
m AS (SELECT DISTINCT store_id, message_id, role, content FROM messages),
hp AS (SELECT DISTINCT store_id, message_id FROM message_parts WHERE message_id IS NOT NULL),
s AS (SELECT DISTINCT store_id, summary_id, content FROM summaries),
r AS (SELECT ci.store_id, ci.conversation_id, 1 AS mm, 0 AS ss,
        CAST(ceil(coalesce(length(m.content), 0) / 4.0) AS BIGINT) AS tok,
        (m.role = 'assistant' AND hp.message_id IS NULL AND (m.content IS NULL OR m.content = '')) AS dr
      FROM ci JOIN m ON m.store_id = ci.store_id AND m.message_id = ci.message_id
      LEFT JOIN hp ON hp.store_id = ci.store_id AND hp.message_id = ci.message_id
      WHERE ci.item_type = 'message'
      UNION ALL
      SELECT ci.store_id, ci.conversation_id, 0, 1, CAST(ceil(coalesce(length(s.content), 0) / 4.0) AS BIGINT), false
      FROM ci JOIN s ON s.store_id = ci.store_id AND s.summary_id = ci.summary_id WHERE ci.item_type = 'summary'),
g AS (SELECT store_id, conversation_id, sum(mm) AS mm, sum(ss) AS ss, sum(tok) AS tok, count(*) FILTER (WHERE dr) AS dr
      FROM r GROUP BY ALL),
c AS (SELECT DISTINCT store_id, conversation_id FROM ci)
SELECT c.store_id, c.conversation_id, CAST(coalesce(mm, 0) AS BIGINT) AS raw_message_count,
  CAST(coalesce(ss, 0) AS BIGINT) AS summary_count, CAST(coalesce(mm, 0) + coalesce(ss, 0) AS BIGINT) AS total_context_items,
  CAST(coalesce(tok, 0) AS BIGINT) AS estimated_tokens, CAST(coalesce(dr, 0) AS BIGINT) AS dropped
FROM c LEFT JOIN g USING (store_id, conversation_id)
"""

ASSEMBLE_CONTEXTS_SQL = """
WITH ci AS (SELECT DISTINCT * FROM context_items),
m AS (SELECT DISTINCT store_id, message_id, role, content FROM messages),
pd AS (SELECT DISTINCT * FROM message_parts WHERE message_id IS NOT NULL),
pb AS (SELECT store_id, message_id,
         list({'type': part_type, 'text': text, 'tool_call_id': tool_call_id}
              ORDER BY ordinal, part_id NULLS LAST, part_type, text, tool_call_id) AS blocks
       FROM pd GROUP BY ALL),
mb AS (SELECT m.store_id, m.message_id, m.role,
         coalesce(pb.blocks, CASE WHEN m.content IS NULL OR m.content = '' THEN []
           ELSE [{'type': 'text', 'text': m.content, 'tool_call_id': CAST(NULL AS VARCHAR)}] END) AS blocks
       FROM m LEFT JOIN pb USING (store_id, message_id)),
s AS (SELECT DISTINCT store_id, summary_id, content FROM summaries),
t AS (SELECT ci.*, mb.role, mb.blocks FROM ci JOIN mb ON mb.store_id = ci.store_id AND mb.message_id = ci.message_id
      WHERE ci.item_type = 'message'
      UNION ALL
      SELECT ci.*, 'user', [{'type': 'text', 'text': coalesce(s.content, ''), 'tool_call_id': CAST(NULL AS VARCHAR)}]
      FROM ci JOIN s ON s.store_id = ci.store_id AND s.summary_id = ci.summary_id WHERE ci.item_type = 'summary'),
k AS (SELECT * FROM t WHERE NOT (role IS NOT NULL AND role = 'assistant' AND len(blocks) = 0))
SELECT store_id, conversation_id,
  CAST(row_number() OVER (PARTITION BY store_id, conversation_id
    ORDER BY ordinal, item_type NULLS FIRST, message_id NULLS FIRST, summary_id NULLS FIRST) - 1 AS BIGINT) AS position,
  item_type, role, blocks
FROM k
"""
