"""Audit jobs over a folder of store tables: ``job(spark, root) -> DataFrame``.

Each job reads the tables it needs under ``root`` with fixed schemas and runs
the audit operators. SQL constants beside a job state the same result for
DuckDB over the same tables (registered as views under their names); tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.operators import audit as A
from storewarden.sources.tables import STORE_TABLES, load_store, read_table, store_filter

ITEM_COLS = ["store_id", "conversation_id", "ordinal", "item_type", "message_id", "summary_id"]
SCAN_STORE_IDS = ("hub-main",)
SCAN_STORE_PREFIXES = ("st-00",)


def scan_stores(spark: SparkSession, root: str, store_ids=SCAN_STORE_IDS, prefixes=None) -> DataFrame:
    """Rows per selected store and store table, repeats included; absent tables give 0.

    ``store_ids`` None means all stores, unless ``prefixes`` choose some. The
    default is the hub and the first hundred stores.

    All six tables are unioned as (store_id, table index) and counted in one
    aggregation with one column per table, so a store present anywhere gets a
    count for every table without pairing stores and tables up front.
    """
    if prefixes is None:
        prefixes = SCAN_STORE_PREFIXES if store_ids is SCAN_STORE_IDS else ()
    pred = store_filter(store_ids, prefixes)
    tagged = None
    for i, name in enumerate(STORE_TABLES):
        t = read_table(spark, root, name)
        if pred is not None:
            t = t.filter(pred)
        t = t.select("store_id", F.lit(i).alias("_t"))
        tagged = t if tagged is None else tagged.unionByName(t)
    wide = tagged.groupBy("store_id").agg(
        *[F.count_if(F.col("_t") == F.lit(i)).alias(n) for i, n in enumerate(STORE_TABLES)]
    )
    return wide.select(
        "store_id",
        F.explode(F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(n).alias("row_count")) for n in STORE_TABLES])).alias("e"),
    ).select("store_id", "e.table_name", "e.row_count")


SCAN_STORES_SQL = """
WITH t AS (
  SELECT store_id, 'store_conversations' AS table_name FROM store_conversations
  UNION ALL SELECT store_id, 'messages' FROM messages
  UNION ALL SELECT store_id, 'message_parts' FROM message_parts
  UNION ALL SELECT store_id, 'context_items' FROM context_items
  UNION ALL SELECT store_id, 'summaries' FROM summaries
  UNION ALL SELECT store_id, 'summary_links' FROM summary_links
), s AS (
  SELECT DISTINCT store_id FROM t WHERE store_id = 'hub-main' OR starts_with(store_id, 'st-00')
), n AS (SELECT * FROM (VALUES ('store_conversations'), ('messages'), ('message_parts'),
  ('context_items'), ('summaries'), ('summary_links')) v(table_name))
SELECT s.store_id, n.table_name,
  CAST((SELECT count(*) FROM t WHERE t.store_id = s.store_id AND t.table_name = n.table_name) AS BIGINT) AS row_count
FROM s, n
"""


def blank_assistant(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "messages")
    return A.blank_assistant(m).select("store_id", "message_id", "conversation_id", "content")


BLANK_ASSISTANT_SQL = """
SELECT DISTINCT store_id, message_id, conversation_id, content FROM messages
WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))
"""


def scope_by_agent(spark: SparkSession, root: str, agent: str = "main") -> DataFrame:
    m = read_table(spark, root, "messages")
    c = read_table(spark, root, "store_conversations")
    scoped = A.scope_by_agent(m.select("store_id", "message_id", "conversation_id"), c, agent)
    return scoped.dropDuplicates(["store_id", "message_id"]).select("store_id", "message_id", "conversation_id")


SCOPE_BY_AGENT_SQL = """
SELECT DISTINCT m.store_id, m.message_id, m.conversation_id FROM messages m
WHERE EXISTS (SELECT 1 FROM store_conversations c
  WHERE c.store_id = m.store_id AND c.conversation_id = m.conversation_id
    AND translate(c.session_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%main%')
"""


def scope_by_conversation(spark: SparkSession, root: str, conversation_id: int = 1, store_id: str | None = None) -> DataFrame:
    m = read_table(spark, root, "messages").select("store_id", "message_id", "conversation_id", "ordinal")
    return A.scope_by_conversation(m, conversation_id, store_id).dropDuplicates(["store_id", "message_id"])


SCOPE_BY_CONVERSATION_SQL = """
SELECT DISTINCT store_id, message_id, conversation_id, ordinal FROM messages WHERE conversation_id = 1
"""


def part_counts(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return A.part_counts(s.messages, s.parts)


PART_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id, role FROM messages),
p AS (SELECT DISTINCT * FROM message_parts WHERE part_id IS NOT NULL AND message_id IS NOT NULL),
c AS (SELECT store_id, message_id, count(*) AS n FROM p GROUP BY ALL)
SELECT m.store_id, m.message_id, m.conversation_id, m.role, CAST(coalesce(c.n, 0) AS BIGINT) AS part_count
FROM m LEFT JOIN c USING (store_id, message_id)
"""

_CLASS_A_CTE = """
m AS (SELECT DISTINCT * FROM messages),
owned AS (SELECT DISTINCT store_id, message_id FROM message_parts WHERE part_id IS NOT NULL AND message_id IS NOT NULL),
a AS (SELECT m.* FROM m WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))
      AND NOT EXISTS (SELECT 1 FROM owned o WHERE o.store_id = m.store_id AND o.message_id = m.message_id))
"""


def empty_messages(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return A.empty_messages(s.messages, s.parts)


EMPTY_MESSAGES_SQL = f"""
WITH {_CLASS_A_CTE}
SELECT store_id, message_id, conversation_id, role, ordinal,
  CAST(coalesce(length(content), 0) AS INTEGER) AS content_len, content AS content_preview,
  CAST(0 AS BIGINT) AS part_count, created_at
FROM a ORDER BY store_id, created_at DESC NULLS LAST, message_id DESC
"""


def suspect_messages(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    s = load_store(spark, root)
    return A.suspect_messages(s.messages, s.parts, limit)


SUSPECT_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages),
p AS (SELECT DISTINCT * FROM message_parts WHERE part_id IS NOT NULL AND message_id IS NOT NULL),
c AS (SELECT store_id, message_id, count(*) AS n FROM p GROUP BY ALL),
b AS (SELECT m.*, c.n AS part_count FROM m JOIN c USING (store_id, message_id)
      WHERE m.role = 'assistant' AND m.content = '[]'),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY created_at DESC NULLS LAST, message_id DESC) AS rn FROM b)
SELECT store_id, message_id, conversation_id, ordinal, content AS content_preview,
  CAST(part_count AS BIGINT) AS part_count, created_at FROM r WHERE rn <= 20
"""


def orphan_refs(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return A.orphan_refs(s.context_items, s.messages).select(*ITEM_COLS)


ORPHAN_REFS_SQL = """
SELECT DISTINCT ci.* FROM context_items ci
WHERE ci.item_type = 'message' AND (ci.message_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM messages m WHERE m.store_id = ci.store_id AND m.message_id = ci.message_id))
"""


def tool_only_messages(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return A.tool_only_messages(s.messages, s.parts)


TOOL_ONLY_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id FROM messages WHERE role = 'assistant' AND content = ''),
p AS (SELECT DISTINCT * FROM message_parts WHERE part_id IS NOT NULL AND message_id IS NOT NULL),
c AS (SELECT store_id, message_id, count(*) AS n FROM p GROUP BY ALL)
SELECT m.store_id, m.message_id, m.conversation_id, CAST(c.n AS BIGINT) AS part_count
FROM m JOIN c USING (store_id, message_id)
"""


def empty_sample(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    s = load_store(spark, root)
    return A.empty_sample(s.messages, s.parts, k)


EMPTY_SAMPLE_SQL = f"""
WITH {_CLASS_A_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY created_at DESC NULLS LAST, message_id DESC) AS rn,
      count(*) OVER (PARTITION BY store_id) AS total FROM a)
SELECT store_id, message_id, conversation_id, ordinal, coalesce(content, 'NULL') AS content, created_at,
  CAST(greatest(total - 10, 0) AS BIGINT) AS remaining FROM r WHERE rn <= 10
"""


def content_shape_histogram(spark: SparkSession, root: str, empty_only: bool = True) -> DataFrame:
    s = load_store(spark, root)
    return A.content_shape_histogram(s.messages, s.parts, empty_only)


CONTENT_SHAPE_HISTOGRAM_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, role, CAST(length(content) AS INTEGER) AS content_len FROM messages),
p AS (SELECT DISTINCT * FROM message_parts WHERE message_id IS NOT NULL),
c AS (SELECT store_id, message_id, count(*) AS n FROM p GROUP BY ALL)
SELECT m.store_id, m.role, m.content_len, CAST(coalesce(c.n, 0) AS BIGINT) AS parts_count, CAST(count(*) AS BIGINT) AS n
FROM m LEFT JOIN c USING (store_id, message_id)
WHERE m.role = 'assistant' AND m.content_len = 0
GROUP BY ALL
"""


def defect_counts(spark: SparkSession, root: str, agent: str = "main") -> DataFrame:
    return A.defect_counts(load_store(spark, root), agent)


DEFECT_COUNTS_SQL = f"""
WITH {_CLASS_A_CTE},
scoped AS (SELECT DISTINCT store_id, conversation_id FROM store_conversations
  WHERE translate(session_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%main%'),
ids AS (SELECT store_id FROM store_conversations UNION SELECT store_id FROM messages
        UNION SELECT store_id FROM message_parts UNION SELECT store_id FROM context_items),
ca AS (SELECT store_id, count(*) AS n FROM a JOIN scoped USING (store_id, conversation_id) GROUP BY ALL),
cb AS (SELECT m.store_id, count(*) AS n FROM m JOIN scoped USING (store_id, conversation_id)
       WHERE m.role = 'assistant' AND m.content = '[]'
         AND EXISTS (SELECT 1 FROM owned o WHERE o.store_id = m.store_id AND o.message_id = m.message_id)
       GROUP BY ALL),
cc AS (SELECT store_id, count(*) AS n FROM (SELECT DISTINCT * FROM context_items) ci
       WHERE item_type = 'message' AND (message_id IS NULL OR NOT EXISTS (
         SELECT 1 FROM messages x WHERE x.store_id = ci.store_id AND x.message_id = ci.message_id))
       GROUP BY ALL)
SELECT ids.store_id, CAST(coalesce(ca.n, 0) AS BIGINT) AS count_a, CAST(coalesce(cb.n, 0) AS BIGINT) AS count_b,
  CAST(coalesce(cc.n, 0) AS BIGINT) AS count_c
FROM ids LEFT JOIN ca USING (store_id) LEFT JOIN cb USING (store_id) LEFT JOIN cc USING (store_id)
"""


def audit_stores(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_stores(load_store(spark, root))


AUDIT_STORES_SQL = f"""
WITH {_CLASS_A_CTE},
ids AS (SELECT store_id FROM store_conversations UNION SELECT store_id FROM messages
        UNION SELECT store_id FROM message_parts UNION SELECT store_id FROM context_items),
conv AS (SELECT store_id, count(DISTINCT conversation_id) AS n FROM store_conversations GROUP BY ALL),
tm AS (SELECT m.store_id, count(*) AS total, count(*) FILTER (WHERE role = 'assistant') AS am,
         count(*) FILTER (WHERE role = 'user') AS um
       FROM m WHERE EXISTS (SELECT 1 FROM store_conversations c
         WHERE c.store_id = m.store_id AND c.conversation_id = m.conversation_id) GROUP BY ALL),
ca AS (SELECT store_id, count(*) AS n FROM a GROUP BY ALL),
cb AS (SELECT m.store_id, count(*) AS n FROM m WHERE m.role = 'assistant' AND m.content = '[]'
         AND EXISTS (SELECT 1 FROM owned o WHERE o.store_id = m.store_id AND o.message_id = m.message_id) GROUP BY ALL),
cc AS (SELECT store_id, count(*) AS n FROM (SELECT DISTINCT * FROM context_items) ci
       WHERE item_type = 'message' AND (message_id IS NULL OR NOT EXISTS (
         SELECT 1 FROM messages x WHERE x.store_id = ci.store_id AND x.message_id = ci.message_id))
       GROUP BY ALL)
SELECT ids.store_id,
  CAST(coalesce(conv.n, 0) AS BIGINT) AS conversations, CAST(coalesce(tm.total, 0) AS BIGINT) AS total_messages,
  CAST(coalesce(tm.am, 0) AS BIGINT) AS assistant_msgs, CAST(coalesce(tm.um, 0) AS BIGINT) AS user_msgs,
  CAST(coalesce(ca.n, 0) AS BIGINT) AS count_a, CAST(coalesce(cb.n, 0) AS BIGINT) AS count_b,
  CAST(coalesce(cc.n, 0) AS BIGINT) AS count_c
FROM ids LEFT JOIN conv USING (store_id) LEFT JOIN tm USING (store_id) LEFT JOIN ca USING (store_id)
  LEFT JOIN cb USING (store_id) LEFT JOIN cc USING (store_id)
"""


def conversation_overview(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    return A.conversation_overview(read_table(spark, root, "store_conversations"), read_table(spark, root, "messages"), limit)


CONVERSATION_OVERVIEW_SQL = """
WITH c AS (SELECT DISTINCT * FROM store_conversations),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY store_id
          ORDER BY created_at DESC NULLS LAST, conversation_id DESC) AS rn FROM c) WHERE rn <= 20),
m AS (SELECT DISTINCT store_id, message_id, conversation_id, role FROM messages),
n AS (SELECT store_id, conversation_id, count(*) AS t, count(*) FILTER (WHERE role = 'assistant') AS a FROM m GROUP BY ALL)
SELECT top.store_id, top.conversation_id, top.session_key, CAST(coalesce(n.t, 0) AS BIGINT) AS total_messages,
  CAST(coalesce(n.a, 0) AS BIGINT) AS assistant_msgs, top.created_at
FROM top LEFT JOIN n USING (store_id, conversation_id)
"""


def tool_pairing_audit(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return A.tool_pairing_audit(s.messages, s.parts)


TOOL_PAIRING_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT store_id, message_id, conversation_id FROM messages),
p AS (SELECT DISTINCT p.store_id, m.conversation_id, p.tool_call_id, p.part_type FROM message_parts p
      JOIN m ON m.store_id = p.store_id AND m.message_id = p.message_id
      WHERE p.tool_call_id IS NOT NULL AND p.part_type IN ('tool_use', 'tool_result')),
g AS (SELECT store_id, conversation_id, tool_call_id, bool_or(part_type = 'tool_use') AS c,
        bool_or(part_type = 'tool_result') AS r FROM p GROUP BY ALL)
SELECT store_id, conversation_id, tool_call_id,
  CASE WHEN c AND NOT r THEN 'call_without_result' ELSE 'result_without_call' END AS problem
FROM g WHERE c <> r
"""


def summary_link_audit(spark: SparkSession, root: str) -> DataFrame:
    s = load_store(spark, root)
    return A.summary_link_audit(s.summary_links, s.messages, s.parts)


SUMMARY_LINK_AUDIT_SQL = f"""
WITH {_CLASS_A_CTE},
l AS (SELECT DISTINCT store_id, summary_id, message_id FROM summary_links)
SELECT l.*, CASE WHEN NOT EXISTS (SELECT 1 FROM messages x WHERE x.store_id = l.store_id AND x.message_id = l.message_id)
  THEN 'missing_message' ELSE 'would_break' END AS problem
FROM l WHERE NOT EXISTS (SELECT 1 FROM messages x WHERE x.store_id = l.store_id AND x.message_id = l.message_id)
  OR EXISTS (SELECT 1 FROM a WHERE a.store_id = l.store_id AND a.message_id = l.message_id)
"""


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return A.integrity_report(load_store(spark, root))


def scoped_defects(spark: SparkSession, root: str, agent: str | None = "main", conversation_id: int | None = None) -> DataFrame:
    """Every class A and B message of one agent or one conversation, as a look before a scoped repair."""
    s = load_store(spark, root)
    return A.scoped_defects(s.messages, s.parts, s.conversations, agent, conversation_id).select(
        "store_id", "message_id", "defect", "conversation_id", "ordinal", "content", "part_count", "created_at"
    )


SCOPED_DEFECTS_SQL = """
WITH c AS (SELECT DISTINCT store_id, conversation_id FROM store_conversations
           WHERE translate(session_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%main%'),
m AS (SELECT DISTINCT * FROM messages WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))),
p AS (SELECT store_id, message_id, count(*) AS n FROM (SELECT DISTINCT * FROM message_parts WHERE part_id IS NOT NULL) GROUP BY ALL)
SELECT store_id, message_id, CASE WHEN p.n IS NULL THEN 'A' ELSE 'B' END AS defect, conversation_id, ordinal, content,
  CAST(coalesce(p.n, 0) AS BIGINT) AS part_count, created_at
FROM m SEMI JOIN c USING (store_id, conversation_id) LEFT JOIN p USING (store_id, message_id) WHERE p.n IS NULL OR content = '[]'
"""
