"""Snapshots, versioned tables, upserts and restores keep every row and can be reread."""

import tempfile

import pytest
from pyspark.sql import functions as F

from storewarden.operators.repair import restore_rows
from storewarden.operators.upsert import merge_by_key
from storewarden.plans import repair as RJ
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import SCHEMAS, STORE_TABLES, read_table
from storewarden.sources.versioned import VersionedTable

from .conftest import data


def test_snapshot_verifies_and_is_stable(spark):
    root = data("odd")
    tables = {t: read_table(spark, root, t) for t in STORE_TABLES}
    target = tempfile.mkdtemp(prefix="snap-") + "/first"
    manifest = {r["table_name"]: r for r in SN.write_snapshot(spark, tables, target).collect()}
    assert all(r["verified"] for r in manifest.values())
    assert {t: manifest[t]["row_count"] for t in STORE_TABLES} == {t: tables[t].count() for t in STORE_TABLES}
    with pytest.raises(FileExistsError):
        SN.write_snapshot(spark, tables, target)
    reread = {t: SN.read_snapshot_table(spark, target, t) for t in STORE_TABLES}
    again = {r["table_name"]: r for r in SN.write_snapshot(spark, reread, target + "-copy").collect()}
    assert {t: (r["row_count"], r["checksum"]) for t, r in again.items()} == {
        t: (r["row_count"], r["checksum"]) for t, r in manifest.items()
    }
    shuffled = {t: df.repartition(3) for t, df in tables.items()}
    assert SN.table_digest(shuffled["messages"]).collect() == SN.table_digest(tables["messages"]).collect()


def test_unfinished_snapshot_is_completed_by_rerun(spark):
    root = data("odd")
    tables = {"messages": read_table(spark, root, "messages")}
    target = tempfile.mkdtemp(prefix="snap-") + "/t"
    tables["messages"].write.parquet(f"{target}/data-abandoned/messages")
    with pytest.raises(FileNotFoundError):
        SN.read_manifest(spark, target)
    first = SN.write_snapshot(spark, tables, target, must_be_new=False).collect()
    second = SN.write_snapshot(spark, tables, target, must_be_new=False).collect()
    assert first == second


def test_merge_is_idempotent_and_versioned(spark):
    m = read_table(spark, data("odd"), "messages").select("store_id", "message_id", "content", "created_at").distinct()
    target = m.filter(F.col("created_at") < "2026-03-01")
    changes = m.filter(F.col("created_at") >= "2026-02-15").withColumn("content", F.concat("content", F.lit(" [edited]")))
    key = ["store_id", "message_id"]
    once = merge_by_key(target, changes, key)
    twice = merge_by_key(once, changes, key)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="vt-") + "/messages")
    assert table.publish(target) == 0
    assert table.publish(merge_by_key(table.read(), changes, key)) == 1
    assert table.read().count() == once.count()
    assert table.read(0).count() == target.dropDuplicates(key).count()


def test_restore_all_gives_back_the_input(spark):
    root = data("odd")
    tables = RJ.repair_inputs(spark, root)
    run = RJ.run_repair(spark, tables, tempfile.mkdtemp(prefix="repair-") + "/run")
    for t in ("messages", "message_parts", "context_items"):
        restored = restore_rows(run.kept[t], run.quarantine[t])
        want = tables[t].distinct()
        assert sorted(map(tuple, restored.select(*want.columns).collect()), key=repr) == sorted(
            map(tuple, want.collect()), key=repr
        )
        twice = restore_rows(restored, run.quarantine[t])
        assert twice.count() == restored.count()
    again = RJ.run_repair(spark, run.kept, tempfile.mkdtemp(prefix="repair-") + "/again")
    assert all(df.count() == 0 for df in again.quarantine.values())


def test_incremental_backup_gives_back_the_current_rows(spark):
    from storewarden.operators import backup as B
    from storewarden.operators import rows as R

    # Made-up messages for the test: one kept, one edited, one gone, one new, with NULLs and repeats.
    row = lambda i, text: ("s", i, 1, "user", 0, text, None)
    previous = {"messages": spark.createDataFrame([row(1, None), row(1, None), row(2, "a"), row(3, "x")], SCHEMAS["messages"])}
    current = {"messages": spark.createDataFrame([row(1, None), row(2, "b"), row(4, ""), row(4, "")], SCHEMAS["messages"])}
    out = tempfile.mkdtemp(prefix="backup-")
    counts = RJ.back_up_changes(spark, previous, current, f"{out}/first").collect()
    assert [(r["table_name"], r["store_id"], r["unchanged"], r["added"], r["removed"]) for r in counts] == [("messages", "s", 1, 2, 2)]
    again = RJ.back_up_changes(spark, current, current, f"{out}/second").collect()
    assert [(r["unchanged"], r["added"], r["removed"]) for r in again] == [(3, 0, 0)]
    narrow = [df.select(*R.digested(df)) for df in (previous["messages"], current["messages"])]
    changes = B.changed_rows(previous["messages"], current["messages"], B.compared_rows(*narrow))
    assert sorted((r["change"], r["message_id"], r["content"]) for r in changes.collect()) == [
        ("added", 2, "b"), ("added", 4, ""), ("removed", 2, "a"), ("removed", 3, "x")
    ]
    rebuilt = B.rebuilt(previous["messages"], changes)
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, current["messages"].distinct().collect()))


def test_rows_are_compared_by_short_digests(spark):
    from storewarden.operators import rows as R

    long_text = spark.createDataFrame([("s", 1, 1, "user", 0, "made up for the test " * 100, None)], SCHEMAS["messages"])
    assert len(long_text.select(*R.digested(long_text)).first()["content"]) == 32
