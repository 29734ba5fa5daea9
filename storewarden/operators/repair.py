"""Reversible repairs of conversation stores.

Parquet has no DELETE, and inputs are never overwritten. Each purge returns a
pair ``(kept, removed)`` over the distinct input rows; ``removed`` carries a
``reason`` and becomes the quarantine that a restore puts back. Every split is
an anti join / semi join pair on the same key, so kept plus removed is always
exactly the distinct input, and NULL keys land deterministically on the kept
side (three-valued filters would silently drop them). Tables are split as they
are stored and each side is collapsed by itself, so the few removed rows never
wait for the whole table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewarden.operators import audit as A
from storewarden.operators import rows as R

REPAIR_TABLES = ("store_conversations", "messages", "message_parts", "context_items")

REASON_CLASS_A = "class_a"
REASON_CLASS_A_REF = "class_a_ref"
REASON_CLASS_A_PART = "class_a_part"
REASON_CLASS_C = "class_c"
REASON_ZERO_LENGTH = "zero_length"


def _is_message_item() -> Column:
    return F.coalesce(F.col("item_type") == F.lit("message"), F.lit(False))


def _split(rows: DataFrame, doomed: DataFrame, reason: str, copies: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct kept and removed rows; rows equal in ``copies`` (all columns if None) are the same."""
    cols, keys = rows.columns, doomed.select(*R.MESSAGE_KEY)
    kept = rows.join(keys, R.MESSAGE_KEY, "left_anti").select(*cols).dropDuplicates(copies)
    removed = rows.join(keys, R.MESSAGE_KEY, "left_semi").select(*cols).dropDuplicates(copies)
    return kept, removed.withColumn("reason", F.lit(reason))


def doomed_messages(messages: DataFrame, parts: DataFrame) -> DataFrame:
    """(store_id, message_id) of class A: blank assistant messages with no owned part."""
    return A.class_a(messages, parts).select(*R.MESSAGE_KEY)


def purge_messages(messages: DataFrame, doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct messages into kept and removed (reason 'class_a')."""
    return _split(messages, doomed, REASON_CLASS_A, R.MESSAGE_KEY)


def purge_context_refs(context_items: DataFrame, doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove items of type exactly 'message' that point at doomed messages.

    Items of other types (or 'Message') stay even when they carry the same id.
    """
    kept_refs, removed = _split(context_items.filter(_is_message_item()), doomed, REASON_CLASS_A_REF)
    return context_items.filter(~_is_message_item()).distinct().unionByName(kept_refs), removed


def purge_parts(parts: DataFrame, doomed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove every part row (NULL part_id included) whose message is doomed."""
    return _split(parts, doomed, REASON_CLASS_A_PART)


def purge_orphan_refs(
    context_items: DataFrame, messages: DataFrame, only_stores: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Sweep 'message' items whose message_id is set but names no message.

    Items with a NULL message_id stay: they are reported by the audit but a
    sweep never guesses what they meant. ``only_stores`` limits the sweep to
    the listed store_ids.
    """
    items = context_items.distinct()
    candidate = _is_message_item() & F.col("message_id").isNotNull()
    cands = items.filter(candidate)
    rest = items.filter(~candidate)
    if only_stores is not None:
        swept = cands.join(only_stores.select("store_id"), "store_id", "left_semi").select(*items.columns)
        rest = rest.unionByName(cands.join(only_stores.select("store_id"), "store_id", "left_anti"))
        cands = swept
    existing = messages.select(*R.MESSAGE_KEY)
    cols = items.columns
    kept = cands.join(existing, R.MESSAGE_KEY, "left_semi").select(*cols)
    removed = cands.join(existing, R.MESSAGE_KEY, "left_anti").select(*cols).withColumn("reason", F.lit(REASON_CLASS_C))
    return rest.unionByName(kept), removed


def purge_zero_length(messages: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The hand-run cleanup: assistant messages with content '' and no part row at all.

    NULL and '[]' contents are spared, any part row protects a message whatever
    its part_id, and nothing cascades.
    """
    targets = messages.filter(
        F.coalesce((F.col("role") == F.lit("assistant")) & (F.col("content") == F.lit("")), F.lit(False))
    ).select(*R.MESSAGE_KEY)
    any_part = parts.filter(F.col("message_id").isNotNull()).select(*R.MESSAGE_KEY)
    doomed = targets.join(any_part, R.MESSAGE_KEY, "left_anti")
    return _split(messages, doomed, REASON_ZERO_LENGTH, R.MESSAGE_KEY)


@dataclass(frozen=True)
class Repair:
    """Kept tables and quarantined rows of one repair."""

    kept: dict[str, DataFrame]
    removed: dict[str, DataFrame]


def repair_store(
    tables: dict[str, DataFrame],
    doomed: DataFrame,
    skip_if_no_empty: bool = False,
) -> Repair:
    """Apply a repair for a given doomed id set, in the order refs, parts, messages, orphans.

    ``doomed`` is normally class A (optionally scoped), computed once and
    materialised by the caller so every split sees the same ids. The orphan
    sweep covers every store in the input; with ``skip_if_no_empty`` a store
    without doomed messages is left untouched, orphans included.
    """
    items_after_refs, refs_removed = purge_context_refs(tables["context_items"], doomed)
    parts_kept, parts_removed = purge_parts(tables["message_parts"], doomed)
    msgs_kept, msgs_removed = purge_messages(tables["messages"], doomed)
    only = doomed.select("store_id").distinct() if skip_if_no_empty else None
    # References to doomed messages are gone, so the input's keys tell orphans as well as the kept ones.
    items_kept, orphans_removed = purge_orphan_refs(items_after_refs, tables["messages"], only)
    kept = {
        "store_conversations": tables["store_conversations"].distinct(),
        "messages": msgs_kept,
        "message_parts": parts_kept,
        "context_items": items_kept,
    }
    removed = {
        "messages": msgs_removed,
        "message_parts": parts_removed,
        "context_items": refs_removed.unionByName(orphans_removed),
    }
    return Repair(kept, removed)


def repair_counts(inputs: dict[str, DataFrame], repair: Repair) -> DataFrame:
    """Per store in the input: rows removed by reason and rows kept per table."""
    def per_store(df: DataFrame, name: str, cond: Column | None = None) -> DataFrame:
        src = df if cond is None else df.filter(cond)
        return src.groupBy("store_id").agg(F.count(F.lit(1)).alias(name))

    removed_items = repair.removed["context_items"]
    parts = [
        per_store(repair.removed["messages"], "deleted_a"),
        per_store(removed_items, "refs_removed", F.col("reason") == F.lit(REASON_CLASS_A_REF)),
        per_store(repair.removed["message_parts"], "parts_removed"),
        per_store(removed_items, "deleted_c", F.col("reason") == F.lit(REASON_CLASS_C)),
        per_store(repair.kept["messages"], "messages_kept"),
        per_store(repair.kept["message_parts"], "parts_kept"),
        per_store(repair.kept["context_items"], "context_items_kept"),
    ]
    out = A.store_ids(*inputs.values())
    for p in parts:
        out = out.join(p, "store_id", "left")
    names = ["deleted_a", "refs_removed", "parts_removed", "deleted_c", "messages_kept", "parts_kept", "context_items_kept"]
    return out.select("store_id", *[F.coalesce(F.col(n), F.lit(0).cast("long")).alias(n) for n in names])


def repair_report(store_list: DataFrame, removed_messages: DataFrame, removed_items: DataFrame) -> DataFrame:
    """Per store: class A messages and orphan references removed; cascades count in neither."""
    a = removed_messages.groupBy("store_id").agg(F.count_if(F.col("reason") == F.lit(REASON_CLASS_A)).alias("deleted_a"))
    c = removed_items.groupBy("store_id").agg(F.count_if(F.col("reason") == F.lit(REASON_CLASS_C)).alias("deleted_c"))
    out = store_list.select("store_id").distinct().join(a, "store_id", "left").join(c, "store_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("store_id", F.coalesce("deleted_a", zero).alias("deleted_a"), F.coalesce("deleted_c", zero).alias("deleted_c"))


def restore_rows(kept: DataFrame, removed: DataFrame, store_ids=None) -> DataFrame:
    """Put quarantined rows of the chosen stores back into a kept table.

    ``store_ids`` is a list, a DataFrame with a store_id column, or None for all.

    Restoring is idempotent: only rows that the kept table lacks are added. They
    are looked for among the kept rows of the same messages, so the kept table,
    distinct already, is not collapsed again.
    """
    back = removed.drop("reason", "table_name")
    if isinstance(store_ids, DataFrame):
        back = back.join(store_ids.select("store_id").distinct(), "store_id", "left_semi")
    elif store_ids is not None:
        back = back.filter(F.col("store_id").isin(*sorted(set(store_ids))))
    back = back.select(*kept.columns).distinct()
    present = kept.join(back.select(*R.MESSAGE_KEY), R.MESSAGE_KEY, "left_semi").select(*kept.columns)
    return kept.unionByName(back.subtract(present))


def dry_run_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per store, what a repair would remove, computed without writing anything."""
    doomed = doomed_messages(tables["messages"], tables["message_parts"])
    rep = repair_store(tables, doomed)
    counts = repair_counts(tables, rep)
    return counts.select(
        "store_id",
        F.col("deleted_a").alias("would_delete_a"),
        F.col("refs_removed").alias("would_remove_refs"),
        F.col("deleted_c").alias("would_delete_c"),
    )
