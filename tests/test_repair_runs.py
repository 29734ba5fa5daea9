"""Whole repair runs: stopped and continued, scoped to an agent, reported and restored."""

import tempfile

import pytest
from pyspark.sql import functions as F

from storewarden.operators import health as H
from storewarden.operators import repair as RP
from storewarden.plans import audit as AJ
from storewarden.plans import health as HJ
from storewarden.plans import repair as RJ
from storewarden.sources import snapshots as SN
from storewarden.sources.tables import SCHEMAS, read_table

from .conftest import data
from .oracle import duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def counts():
    """Removed rows per store by the reference SQL of the whole repair."""
    rows = duck_rows(duck(data("sf0.01")), RJ.REPAIR_STORES_SQL)
    assert any(r[1] for r in rows) and any(r[4] for r in rows)
    return {r[0]: r[1:] for r in rows}


@pytest.mark.parametrize("stopped_after", ["integrity_before", "doomed", "quarantine/messages", "quarantine/context_items", "snapshot"])
def test_a_stopped_run_continues_in_its_folder(spark, monkeypatch, stopped_after):
    tables = RJ.repair_inputs(spark, data("sf0.001"))
    whole = RJ.run_repair(spark, tables, tempfile.mkdtemp(prefix="repair-") + "/run")
    out = tempfile.mkdtemp(prefix="repair-") + "/run"
    write, publish = SN.materialize, SN.write_snapshot

    def stop(done):
        if done == stopped_after:
            raise KeyboardInterrupt

    def written(spark, df, path):
        result = write(spark, df, path)
        stop(path.removeprefix(f"{out}/"))
        return result

    def published(*args, **kwargs):
        result = publish(*args, **kwargs)
        stop("snapshot")
        return result

    monkeypatch.setattr(SN, "materialize", written)
    monkeypatch.setattr(SN, "write_snapshot", published)
    with pytest.raises(KeyboardInterrupt):
        RJ.run_repair(spark, tables, out)
    monkeypatch.undo()
    again = RJ.run_repair(spark, tables, out)
    digest = lambda run: sorted((r["table_name"], r["checksum"]) for r in SN.read_manifest(spark, run.snapshot).collect())
    assert digest(again) == digest(whole)
    assert spark_rows(again.counts) == spark_rows(whole.counts)


def test_report_and_clean_stores(spark, counts):
    report = {r["store_id"]: (r["deleted_a"], r["deleted_c"]) for r in RJ.repair_report(spark, data("sf0.01")).collect()}
    assert report == {s: (c[0], c[3]) for s, c in counts.items()}
    skipped = {r["store_id"]: (r["deleted_a"], r["deleted_c"]) for r in RJ.repair_skip_clean(spark, data("sf0.01")).collect()}
    assert skipped == {s: (c[0], c[3] if c[0] else 0) for s, c in counts.items()}


def test_scoped_repair_sweeps_references_after_those_of_deleted_messages(spark, counts):
    """A reference to a deleted message goes with it and is no orphan."""
    tables = RJ.repair_inputs(spark, data("sf0.01"))
    doomed = RP.doomed_messages(tables["messages"].filter("conversation_id = 1"), tables["message_parts"])
    deleted = {r["store_id"]: r["count"] for r in doomed.groupBy("store_id").count().collect()}
    got = {r["store_id"]: (r["deleted_a"], r["deleted_c"]) for r in RJ.scoped_repair(spark, data("sf0.01")).collect()}
    assert got == {s: (deleted.get(s, 0), c[3]) for s, c in counts.items()} and deleted


def test_restored_stores_hold_all_their_rows(spark, counts):
    tables = RJ.repair_inputs(spark, data("sf0.01"))
    got = {(r["store_id"], r["table_name"]): r["row_count"] for r in RJ.restore_stores(spark, data("sf0.01")).collect()}
    kept = {"messages": 4, "message_parts": 5, "context_items": 6}
    for name, column in kept.items():
        whole = {r["store_id"]: r["count"] for r in tables[name].distinct().groupBy("store_id").count().collect()}
        for store, c in counts.items():
            expected = whole.get(store, 0) if store[-1] in "02468" else c[column]
            assert got[store, name] == expected


def test_agent_scope_folds_ascii_and_keeps_wildcards(spark):
    # Made-up conversations for the test, each with one blank assistant message.
    keys = ["agent:Main:x", "agent:m_in:x", "AGENT:MAIN", "agent:maïn", "agent:mxin:x", None]
    conversations = spark.createDataFrame([("s", i, k, None) for i, k in enumerate(keys)], SCHEMAS["store_conversations"])
    messages = spark.createDataFrame([("s", 10 + i, i, "assistant", 0, "", None) for i in range(7)], SCHEMAS["messages"])
    items = spark.createDataFrame([("s", 9, 0, "message", 16, None), ("s", 9, 1, "message", 99, None), ("s", 9, 2, "message", 10, None)], SCHEMAS["context_items"])
    tables = {"store_conversations": conversations, "messages": messages, "context_items": items, "message_parts": spark.createDataFrame([], SCHEMAS["message_parts"])}
    for agent, expected in {"main": {10, 12}, "MAIN": {10, 12}, "m_in": {10, 11, 12, 14}}.items():
        run = RJ.run_repair(spark, tables, tempfile.mkdtemp(prefix="repair-") + "/run", agent=agent)
        assert {r["message_id"] for r in run.quarantine["messages"].collect()} == expected
        assert [(r["refs_removed"], r["deleted_c"]) for r in run.counts.collect()] == [(1, 1)]


def test_defects_of_one_conversation(spark):
    rows = AJ.scoped_defects(spark, data("sf0.01"), agent=None, conversation_id=1).collect()
    every = AJ.scoped_defects(spark, data("sf0.01"), agent=None)
    assert rows and sorted(map(repr, rows)) == sorted(map(repr, every.filter("conversation_id = 1").collect()))


def test_results_do_not_depend_on_the_session_time_zone(spark):
    jobs = [HJ.blank_share_daily, HJ.recurrence_check, HJ.recent_summaries, HJ.incident_correlation]
    count = lambda: [spark_rows(job(spark, data("sf0.01")).selectExpr("to_json(struct(*), map('timeZone', 'UTC')) AS row")) for job in jobs]
    utc = count()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert count() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shares_round_half_up_at_any_size(spark):
    from storewarden.functions import predicates as P

    rows = [(2_264_999_996, 10_000_000_000, 22.6), (2265, 10_000, 22.7), (0, 3, 0.0), (1, 0, None), (1, 3, 33.3)]
    got = spark.createDataFrame(rows, "part long, whole long, expected double").select(P.percent_one_decimal("part", "whole").alias("got"), "expected")
    assert all(r["got"] == r["expected"] for r in got.collect())


def test_an_empty_store_list_selects_none_and_no_list_selects_all(spark):
    stores = lambda df: {r["store_id"] for r in df.select("store_id").distinct().collect()}
    every = stores(read_table(spark, data("sf0.01"), "messages"))
    assert stores(AJ.scan_stores(spark, data("sf0.01"), store_ids=None)) >= every
    assert stores(AJ.scan_stores(spark, data("sf0.01"), store_ids=[])) == set()
    assert stores(AJ.scan_stores(spark, data("sf0.01"), store_ids=["hub-main"])) == {"hub-main"}


def test_tool_blocks_of_assembled_turns_are_paired(spark):
    from storewarden.operators import assembly as AS

    # Made-up turns for the test: (position, blocks as (type, call id)).
    turns = [
        (0, [("text", None), ("tool_use", "a"), ("tool_use", "b")]), (1, [("tool_result", "a"), ("tool_result", "c")]), (2, [("tool_result", "d")]),
        (3, [("tool_use", "d"), ("tool_use", None)]), (4, []), (5, [("tool_use", "e"), ("tool_result", "e")]), (6, [("tool_result", "a")]),
    ]
    rows = [("s", 1, p, "message", "user", [(t, "x", c) for t, c in blocks]) for p, blocks in turns]
    df = spark.createDataFrame(rows, f"store_id string, conversation_id long, position long, item_type string, role string, blocks {AS.BLOCK_TYPE}")
    once = AS.pair_tool_blocks(df)
    got = [(r["position"], [(b["type"], b["tool_call_id"]) for b in r["blocks"]]) for r in once.orderBy("position").collect()]
    assert got == [(0, [("text", None), ("tool_use", "a")]), (1, [("tool_result", "a")]), (2, []), (3, [("tool_result", "a")])]
    assert spark_rows(AS.pair_tool_blocks(once)) == spark_rows(once)


def test_unanswered_requests_of_made_up_conversations(spark):
    # Made-up messages for the test: (id, role, content).
    talk = [(1, "user", "q"), (2, "user", "q"), (3, "assistant", ""), (4, "tool", "r"), (5, "user", "q"), (6, "assistant", "a"), (7, None, "x"), (8, "user", "q"), (9, "assistant", "[]")]
    messages = spark.createDataFrame([("s", i, 1, role, i, text, None) for i, role, text in talk] * 2, SCHEMAS["messages"])
    part = lambda i, kind, text: ("s", f"p{i}", i, 0, kind, text, None)
    parts = spark.createDataFrame([part(3, "tool_use", "x"), part(9, "text", "shown")], SCHEMAS["message_parts"])
    got = H.unanswered_requests(messages, parts).select("message_id", "user_messages", "assistant_messages").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1)]
    assert H.unanswered_requests(messages, parts.filter(F.lit(False))).count() == 2
