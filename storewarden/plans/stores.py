"""Jobs that write changed copies of whole stores: ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storewarden.operators import merging as M
from storewarden.operators import recovery as RC
from storewarden.operators import rows as R
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import load_store, read_table
from storewarden.sources.workspace import new_output_dir


def recover_content(spark: SparkSession, root: str) -> DataFrame:
    """Write all messages with the content of blank ones restored from their parts; the old contents lie beside them."""
    messages, parts = read_table(spark, root, "messages"), read_table(spark, root, "message_parts")
    out = new_output_dir(spark, "recover-content")
    recovered = SN.materialize(spark, RC.lost_content(messages, parts), f"{out}/old-contents")
    SN.write_snapshot(spark, {"messages": RC.with_recovered_content(messages, recovered)}, f"{out}/snapshot")
    return recovered


RECOVER_CONTENT_SQL = """
WITH m AS (SELECT DISTINCT * FROM messages WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))),
p AS (SELECT DISTINCT * FROM message_parts WHERE part_type = 'text' AND text IS NOT NULL AND text NOT IN ('', '[]'))
SELECT m.store_id, m.message_id, m.conversation_id, m.content AS old_content,
  string_agg(p.text, chr(10) ORDER BY p.ordinal, p.part_id NULLS LAST, p.text) AS new_content
FROM m JOIN p USING (store_id, message_id) GROUP BY ALL
"""


def merge_stores(spark: SparkSession, root: str) -> DataFrame:
    """Write all stores as one, with the mapping of ids beside it; fails if a row is lost or a reference breaks or mends."""
    tables = load_store(spark, root).tables()
    out = new_output_dir(spark, "merge-stores")
    mapping = SN.materialize(spark, M.numbered(M.held_ids(tables)), f"{out}/ids")
    SN.write_snapshot(spark, {name: M.merged(df, mapping) for name, df in tables.items()}, f"{out}/snapshot")
    merged = {name: SN.read_snapshot_table(spark, f"{out}/snapshot", name) for name in tables}
    distinct = {name: df.select(*R.digested(df)).distinct() for name, df in tables.items()}
    for name, df in distinct.items():
        if df.count() != merged[name].count():
            raise ValueError(f"merging changed the number of rows of {name}; see {out}")
    if not M.broken_references(distinct).exceptAll(M.broken_references(merged)).isEmpty():
        raise ValueError(f"merging changed the number of broken references; see {out}")
    return mapping
