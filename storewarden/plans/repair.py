"""Repair, snapshot and restore jobs: ``job(spark, root) -> DataFrame``.

Jobs that write put their output in a fresh folder under the session's shared
output root (``spark.checkpoint.dir``) and never write over their input. A
repair run computes the doomed ids once and writes them before anything else,
so every later split reads the same ids from files instead of recomputing
them; quarantined rows carry their table and reason; the kept tables are
published as a snapshot whose manifest is written last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storewarden.operators import audit as A
from storewarden.operators import backup as B
from storewarden.operators import repair as RP
from storewarden.operators import rows as R
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import SCHEMAS, STORE_TABLES, Store, read_table
from storewarden.sources.workspace import at_once, new_output_dir

ITEM_COLS = ["store_id", "conversation_id", "ordinal", "item_type", "message_id", "summary_id"]
PART_COLS = ["store_id", "part_id", "message_id", "ordinal", "part_type"]


def repair_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in RP.REPAIR_TABLES}


def _as_store(spark: SparkSession, tables: dict[str, DataFrame]) -> Store:
    """A Store over the repaired tables; summary tables are empty when not part of the run."""
    full = {
        t: tables[t] if t in tables else spark.createDataFrame([], SCHEMAS[t])
        for t in STORE_TABLES
    }
    return Store(*(full[t] for t in STORE_TABLES))


def write_split(spark: SparkSession, kept: DataFrame, removed: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write kept and removed rows to separate folders and read both back."""
    return SN.materialize(spark, kept, f"{out}/kept"), SN.materialize(spark, removed, f"{out}/removed")


def _doomed(
    spark: SparkSession, tables: dict[str, DataFrame], out: str, conversation_id: int | None = None, agent: str | None = None
) -> DataFrame:
    msgs = tables["messages"]
    if agent is not None:
        msgs = A.scope_by_agent(msgs, tables["store_conversations"], agent)
    if conversation_id is not None:
        msgs = A.scope_by_conversation(msgs, conversation_id)
    return SN.materialize(spark, RP.doomed_messages(msgs, tables["message_parts"]), f"{out}/doomed")


@dataclass(frozen=True)
class RepairRun:
    """Where one repair run wrote its results, and its per-store counts."""

    out: str
    snapshot: str
    quarantine: dict[str, DataFrame]
    kept: dict[str, DataFrame]
    counts: DataFrame


def run_repair(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out: str,
    conversation_id: int | None = None,
    skip_if_no_empty: bool = False,
    agent: str | None = None,
) -> RepairRun:
    """The whole repair: integrity before, doomed ids, quarantine, kept snapshot, integrity after.

    ``conversation_id`` and ``agent`` limit which messages are deleted; the sweep
    of orphan references covers all stores. A run that was stopped continues in
    the same ``out`` with the steps it had not finished.
    """
    _, doomed = at_once(spark, [
        partial(SN.materialize, spark, A.integrity_report(_as_store(spark, tables)), f"{out}/integrity_before"),
        partial(_doomed, spark, tables, out, conversation_id, agent),
    ])
    rep = RP.repair_store(tables, doomed, skip_if_no_empty)
    quarantine = dict(zip(rep.removed, at_once(spark, [
        partial(SN.materialize, spark, df.withColumn("table_name", F.lit(name)), f"{out}/quarantine/{name}")
        for name, df in rep.removed.items()
    ])))
    snapshot = f"{out}/snapshot"
    SN.write_snapshot(spark, rep.kept, snapshot, must_be_new=False)
    kept = {t: SN.read_snapshot_table(spark, snapshot, t) for t in RP.REPAIR_TABLES}
    SN.materialize(spark, A.integrity_report(_as_store(spark, kept)), f"{out}/integrity_after")
    counts = RP.repair_counts(tables, RP.Repair(kept, quarantine))
    return RepairRun(out, snapshot, quarantine, kept, counts)


def repair_stores(spark: SparkSession, root: str) -> DataFrame:
    run = run_repair(spark, repair_inputs(spark, root), new_output_dir(spark, "repair"))
    return run.counts.select(
        "store_id", "deleted_a", "refs_removed", "parts_removed", "deleted_c",
        "messages_kept", "parts_kept", "context_items_kept",
    )


def repair_skip_clean(spark: SparkSession, root: str) -> DataFrame:
    run = run_repair(spark, repair_inputs(spark, root), new_output_dir(spark, "repair-skip-clean"), skip_if_no_empty=True)
    return run.counts.select("store_id", "deleted_a", "deleted_c")


def scoped_repair(spark: SparkSession, root: str, conversation_id: int = 1) -> DataFrame:
    run = run_repair(spark, repair_inputs(spark, root), new_output_dir(spark, "scoped-repair"), conversation_id=conversation_id)
    return run.counts.select("store_id", "deleted_a", "deleted_c")


def repair_agent(spark: SparkSession, root: str, agent: str = "main") -> DataFrame:
    """Repair the conversations of one agent; orphan references are swept in all stores."""
    run = run_repair(spark, repair_inputs(spark, root), new_output_dir(spark, "agent-repair"), agent=agent)
    return run.counts.select("store_id", "deleted_a", "refs_removed", "parts_removed", "deleted_c")


def repair_dry_run(spark: SparkSession, root: str) -> DataFrame:
    return RP.dry_run_counts(repair_inputs(spark, root)).select(
        "store_id", "would_delete_a", "would_remove_refs", "would_delete_c"
    )


_DOOMED_CTE = """
m AS (SELECT DISTINCT * FROM messages),
owned AS (SELECT DISTINCT store_id, message_id FROM message_parts WHERE part_id IS NOT NULL AND message_id IS NOT NULL),
d AS (SELECT store_id, message_id FROM m WHERE role = 'assistant' AND (content IS NULL OR content IN ('', '[]'))
      AND NOT EXISTS (SELECT 1 FROM owned o WHERE o.store_id = m.store_id AND o.message_id = m.message_id)),
ci AS (SELECT DISTINCT * FROM context_items),
ids AS (SELECT store_id FROM store_conversations UNION SELECT store_id FROM messages
        UNION SELECT store_id FROM message_parts UNION SELECT store_id FROM context_items)
"""

REPAIR_DRY_RUN_SQL = f"""
WITH {_DOOMED_CTE},
a AS (SELECT store_id, count(*) AS n FROM d GROUP BY ALL),
r AS (SELECT store_id, count(*) AS n FROM ci WHERE item_type = 'message'
      AND EXISTS (SELECT 1 FROM d WHERE d.store_id = ci.store_id AND d.message_id = ci.message_id) GROUP BY ALL),
c AS (SELECT store_id, count(*) AS n FROM ci WHERE item_type = 'message' AND message_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM m WHERE m.store_id = ci.store_id AND m.message_id = ci.message_id)
      GROUP BY ALL)
SELECT ids.store_id, CAST(coalesce(a.n, 0) AS BIGINT) AS would_delete_a, CAST(coalesce(r.n, 0) AS BIGINT) AS would_remove_refs,
  CAST(coalesce(c.n, 0) AS BIGINT) AS would_delete_c
FROM ids LEFT JOIN a USING (store_id) LEFT JOIN r USING (store_id) LEFT JOIN c USING (store_id)
"""

REPAIR_AGENT_SQL = f"""
WITH {_DOOMED_CTE},
sc AS (SELECT DISTINCT store_id, conversation_id FROM store_conversations
       WHERE translate(session_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%main%'),
ds AS (SELECT d.* FROM d JOIN m USING (store_id, message_id) SEMI JOIN sc USING (store_id, conversation_id)),
a AS (SELECT store_id, count(*) AS n FROM ds GROUP BY ALL),
r AS (SELECT store_id, count(*) AS n FROM ci SEMI JOIN ds USING (store_id, message_id) WHERE item_type = 'message' GROUP BY ALL),
p AS (SELECT store_id, count(*) AS n FROM (SELECT DISTINCT * FROM message_parts) SEMI JOIN ds USING (store_id, message_id) GROUP BY ALL),
c AS (SELECT store_id, count(*) AS n FROM ci ANTI JOIN m USING (store_id, message_id)
      WHERE item_type = 'message' AND message_id IS NOT NULL GROUP BY ALL)
SELECT store_id, CAST(coalesce(a.n, 0) AS BIGINT) AS deleted_a, CAST(coalesce(r.n, 0) AS BIGINT) AS refs_removed,
  CAST(coalesce(p.n, 0) AS BIGINT) AS parts_removed, CAST(coalesce(c.n, 0) AS BIGINT) AS deleted_c
FROM ids LEFT JOIN a USING (store_id) LEFT JOIN r USING (store_id) LEFT JOIN p USING (store_id) LEFT JOIN c USING (store_id)
"""

REPAIR_STORES_SQL = f"""
WITH {_DOOMED_CTE},
p AS (SELECT DISTINCT * FROM message_parts),
a AS (SELECT store_id, count(*) AS n FROM d GROUP BY ALL),
r AS (SELECT store_id, count(*) AS n FROM ci WHERE item_type = 'message'
      AND EXISTS (SELECT 1 FROM d WHERE d.store_id = ci.store_id AND d.message_id = ci.message_id) GROUP BY ALL),
pr AS (SELECT store_id, count(*) AS n FROM p
      WHERE EXISTS (SELECT 1 FROM d WHERE d.store_id = p.store_id AND d.message_id = p.message_id) GROUP BY ALL),
c AS (SELECT store_id, count(*) AS n FROM ci WHERE item_type = 'message' AND message_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM m WHERE m.store_id = ci.store_id AND m.message_id = ci.message_id)
      GROUP BY ALL),
mk AS (SELECT store_id, count(*) AS n FROM m
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.store_id = m.store_id AND d.message_id = m.message_id) GROUP BY ALL),
pk AS (SELECT store_id, count(*) AS n FROM p
      WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.store_id = p.store_id AND d.message_id = p.message_id) GROUP BY ALL),
ck AS (SELECT store_id, count(*) AS n FROM ci WHERE NOT (coalesce(item_type = 'message', false) AND (
        EXISTS (SELECT 1 FROM d WHERE d.store_id = ci.store_id AND d.message_id = ci.message_id)
        OR (message_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m WHERE m.store_id = ci.store_id AND m.message_id = ci.message_id))))
      GROUP BY ALL)
SELECT ids.store_id, CAST(coalesce(a.n, 0) AS BIGINT) AS deleted_a, CAST(coalesce(r.n, 0) AS BIGINT) AS refs_removed,
  CAST(coalesce(pr.n, 0) AS BIGINT) AS parts_removed, CAST(coalesce(c.n, 0) AS BIGINT) AS deleted_c,
  CAST(coalesce(mk.n, 0) AS BIGINT) AS messages_kept, CAST(coalesce(pk.n, 0) AS BIGINT) AS parts_kept,
  CAST(coalesce(ck.n, 0) AS BIGINT) AS context_items_kept
FROM ids LEFT JOIN a USING (store_id) LEFT JOIN r USING (store_id) LEFT JOIN pr USING (store_id)
  LEFT JOIN c USING (store_id) LEFT JOIN mk USING (store_id) LEFT JOIN pk USING (store_id) LEFT JOIN ck USING (store_id)
"""


def repair_report(spark: SparkSession, root: str) -> DataFrame:
    tables = repair_inputs(spark, root)
    run = run_repair(spark, tables, new_output_dir(spark, "repair-report"))
    stores = A.store_ids(*tables.values())
    return RP.repair_report(stores, run.quarantine["messages"], run.quarantine["context_items"]).select(
        "store_id", "deleted_a", "deleted_c"
    )


def restore_stores(spark: SparkSession, root: str, store_ids=None, even_digit_stores: bool = True) -> DataFrame:
    """Repair, then put the quarantined rows of the chosen stores back; count rows per table.

    With no explicit ``store_ids`` and ``even_digit_stores``, the chosen stores
    are those whose id ends in an even digit. All stores are then restored from
    the same repair into a second snapshot, and the job fails unless that holds
    exactly the distinct rows that went into the repair.
    """
    tables = repair_inputs(spark, root)
    out = new_output_dir(spark, "restore")
    run = run_repair(spark, tables, f"{out}/repair")
    stores = A.store_ids(*tables.values())
    if store_ids is None and even_digit_stores:
        store_ids = stores.filter(F.col("store_id").rlike("[02468]$"))
    restorable = "messages", "message_parts", "context_items"
    snapshot, whole = f"{out}/restored", f"{out}/restored-all"
    for target, chosen in ((snapshot, store_ids), (whole, None)):
        SN.write_snapshot(spark, {t: RP.restore_rows(run.kept[t], run.quarantine[t], chosen) for t in restorable}, target)
    for t in restorable:
        if not R.differing_rows(SN.read_snapshot_table(spark, whole, t), tables[t].distinct()).isEmpty():
            raise ValueError(f"restoring all stores did not give back the table {t}; compare {whole} with the input")
    counts = None
    for t in restorable:
        c = SN.read_snapshot_table(spark, snapshot, t).groupBy("store_id").agg(F.count(F.lit(1)).alias("row_count"))
        per = stores.join(c, "store_id", "left").select(
            "store_id", F.lit(t).alias("table_name"), F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count")
        )
        counts = per if counts is None else counts.unionByName(per)
    return counts


def purge_messages(spark: SparkSession, root: str) -> DataFrame:
    tables = repair_inputs(spark, root)
    out = new_output_dir(spark, "purge-messages")
    doomed = _doomed(spark, tables, out)
    kept, removed = write_split(spark, *RP.purge_messages(tables["messages"], doomed), out)
    return removed.select("store_id", "message_id", "conversation_id", "role", "content", "reason")


PURGE_MESSAGES_SQL = f"""
WITH {_DOOMED_CTE}
SELECT m.store_id, m.message_id, m.conversation_id, m.role, m.content, 'class_a' AS reason
FROM m JOIN d USING (store_id, message_id)
"""


def purge_context_refs(spark: SparkSession, root: str) -> DataFrame:
    tables = repair_inputs(spark, root)
    out = new_output_dir(spark, "purge-context-refs")
    doomed = _doomed(spark, tables, out)
    kept, removed = write_split(spark, *RP.purge_context_refs(tables["context_items"], doomed), out)
    return removed.select(*ITEM_COLS)


PURGE_CONTEXT_REFS_SQL = f"""
WITH {_DOOMED_CTE}
SELECT ci.* FROM ci WHERE item_type = 'message'
  AND EXISTS (SELECT 1 FROM d WHERE d.store_id = ci.store_id AND d.message_id = ci.message_id)
"""


def purge_parts(spark: SparkSession, root: str) -> DataFrame:
    tables = repair_inputs(spark, root)
    out = new_output_dir(spark, "purge-parts")
    doomed = _doomed(spark, tables, out)
    kept, removed = write_split(spark, *RP.purge_parts(tables["message_parts"], doomed), out)
    return removed.select(*PART_COLS)


PURGE_PARTS_SQL = f"""
WITH {_DOOMED_CTE}
SELECT p.store_id, p.part_id, p.message_id, p.ordinal, p.part_type FROM (SELECT DISTINCT * FROM message_parts) p
WHERE EXISTS (SELECT 1 FROM d WHERE d.store_id = p.store_id AND d.message_id = p.message_id)
"""


def purge_orphan_refs(spark: SparkSession, root: str) -> DataFrame:
    tables = repair_inputs(spark, root)
    out = new_output_dir(spark, "purge-orphan-refs")
    kept, removed = write_split(spark, *RP.purge_orphan_refs(tables["context_items"], tables["messages"]), out)
    return removed.select(*ITEM_COLS)


PURGE_ORPHAN_REFS_SQL = """
SELECT DISTINCT ci.* FROM context_items ci WHERE item_type = 'message' AND message_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM messages m WHERE m.store_id = ci.store_id AND m.message_id = ci.message_id)
"""


def purge_zero_length(spark: SparkSession, root: str) -> DataFrame:
    tables = repair_inputs(spark, root)
    out = new_output_dir(spark, "purge-zero-length")
    kept, removed = write_split(spark, *RP.purge_zero_length(tables["messages"], tables["message_parts"]), out)
    return removed.select("store_id", "message_id", "conversation_id", "ordinal", "created_at")


PURGE_ZERO_LENGTH_SQL = """
SELECT DISTINCT store_id, message_id, conversation_id, ordinal, created_at FROM messages m
WHERE role = 'assistant' AND content = ''
  AND NOT EXISTS (SELECT 1 FROM message_parts p WHERE p.store_id = m.store_id AND p.message_id = m.message_id)
"""


def snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the six store tables, rows as read, as a new verified snapshot; return its manifest."""
    tables = {t: read_table(spark, root, t) for t in STORE_TABLES}
    manifest = SN.write_snapshot(spark, tables, new_output_dir(spark, "snapshot"))
    return SN.manifest_view(manifest)


def dedupe_store(spark: SparkSession, root: str) -> DataFrame:
    """Collapse exact repeats in every store table, publish the result, report per table and store."""
    tables = {t: read_table(spark, root, t) for t in STORE_TABLES}
    snapshot = new_output_dir(spark, "dedupe")
    SN.write_snapshot(spark, {t: df.distinct() for t, df in tables.items()}, snapshot)
    out = None
    for t, df in tables.items():
        rows_in = df.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = SN.read_snapshot_table(spark, snapshot, t).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows_out"))
        per = rows_in.join(rows_out, "store_id", "left").select(
            F.lit(t).alias("table_name"), "store_id", "rows_in",
            F.coalesce("rows_out", F.lit(0).cast("long")).alias("rows_out"),
        )
        out = per if out is None else out.unionByName(per)
    return out.withColumn("removed", F.col("rows_in") - F.col("rows_out"))


DEDUPE_STORE_SQL = """
WITH t AS (
  SELECT 'store_conversations' AS table_name, store_id, (SELECT count(*) FROM store_conversations x WHERE x.store_id = s.store_id) AS rows_in,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM store_conversations x WHERE x.store_id = s.store_id)) AS rows_out
  FROM (SELECT DISTINCT store_id FROM store_conversations) s
  UNION ALL
  SELECT 'messages', store_id, (SELECT count(*) FROM messages x WHERE x.store_id = s.store_id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM messages x WHERE x.store_id = s.store_id))
  FROM (SELECT DISTINCT store_id FROM messages) s
  UNION ALL
  SELECT 'message_parts', store_id, (SELECT count(*) FROM message_parts x WHERE x.store_id = s.store_id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM message_parts x WHERE x.store_id = s.store_id))
  FROM (SELECT DISTINCT store_id FROM message_parts) s
  UNION ALL
  SELECT 'context_items', store_id, (SELECT count(*) FROM context_items x WHERE x.store_id = s.store_id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM context_items x WHERE x.store_id = s.store_id))
  FROM (SELECT DISTINCT store_id FROM context_items) s
  UNION ALL
  SELECT 'summaries', store_id, (SELECT count(*) FROM summaries x WHERE x.store_id = s.store_id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM summaries x WHERE x.store_id = s.store_id))
  FROM (SELECT DISTINCT store_id FROM summaries) s
  UNION ALL
  SELECT 'summary_links', store_id, (SELECT count(*) FROM summary_links x WHERE x.store_id = s.store_id),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM summary_links x WHERE x.store_id = s.store_id))
  FROM (SELECT DISTINCT store_id FROM summary_links) s
)
SELECT table_name, store_id, CAST(rows_in AS BIGINT) AS rows_in, CAST(rows_out AS BIGINT) AS rows_out,
  CAST(rows_in - rows_out AS BIGINT) AS removed FROM t
"""


def back_up_changes(spark: SparkSession, previous: dict[str, DataFrame], current: dict[str, DataFrame], out: str) -> DataFrame:
    """Write the rows added and removed since the ``previous`` backup below ``out`` and count them per table and store.

    The counts are the manifest. They are written last, once the previous backup
    and the written changes are seen to give the current stores row for row.
    Rows are compared with their long text as a digest.
    """

    def back_up(name: str) -> DataFrame:
        before, now = previous[name].select(*current[name].columns), current[name]
        narrow = R.digested(now)
        compared = SN.materialize(spark, B.compared_rows(before.select(*narrow), now.select(*narrow)), f"{out}/compared/{name}")
        changes = SN.materialize(spark, B.changed_rows(before, now, compared), f"{out}/changes/{name}")
        given_back = B.rebuilt(before.select(*narrow), changes.select(*narrow, "change"))
        if SN.table_digest(given_back).first() != SN.table_digest(now.select(*narrow).distinct()).first():
            raise RuntimeError(f"the backup does not give back {name}")
        per_store = compared.groupBy("store_id").agg(*[F.count_if(F.col("change") == F.lit(c)).alias(c) for c in (B.UNCHANGED, B.ADDED, B.REMOVED)])
        return per_store.select(F.lit(name).alias("table_name"), "*")

    counts = at_once(spark, [partial(back_up, name) for name in current])
    return SN.materialize(spark, reduce(DataFrame.unionByName, counts), f"{out}/manifest")
