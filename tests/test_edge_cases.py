"""Hand-built stores covering the decisions behind the audit and repair rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storewarden.operators import audit as A
from storewarden.operators import health as H
from storewarden.operators import repair as RP
from storewarden.operators import rows as R
from storewarden.sources.tables import SCHEMAS, Store

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


DEFAULT = object()


def msg(mid, role, content, conv=1, store="s1", ordinal=None, at=DEFAULT):
    when = T0 + dt.timedelta(minutes=mid) if at is DEFAULT else at
    return (store, mid, conv, role, ordinal if ordinal is not None else mid, content, when)


def part(mid, pid, store="s1", ordinal=0, ptype="text", text=None, call=None):
    return (store, pid, mid, ordinal, ptype, text, call)


def store_of(spark, messages, parts=(), items=(), convs=(), summaries=(), links=()):
    return Store(
        _df(spark, "store_conversations", list(convs)),
        _df(spark, "messages", list(messages)),
        _df(spark, "message_parts", list(parts)),
        _df(spark, "context_items", list(items)),
        _df(spark, "summaries", list(summaries)),
        _df(spark, "summary_links", list(links)),
    )


@pytest.fixture(scope="module")
def shapes(spark):
    """One message per shape of the class rules, each in its own id."""
    messages = [
        msg(1, "assistant", None),          # class A
        msg(2, "assistant", ""),            # class A, also the zero-length cleanup
        msg(3, "assistant", "[]"),          # class A
        msg(4, "assistant", "[]"),          # class B: has a part
        msg(5, "assistant", ""),            # tool-only: 17 parts
        msg(6, "assistant", ""),            # only a part with NULL part_id: still class A
        msg(7, "assistant", " "),           # not blank
        msg(8, "assistant", "[ ]"),         # not blank
        msg(9, "user", ""),                 # wrong role
        msg(10, "Assistant", ""),           # wrong case
        msg(11, None, ""),                  # NULL role
        msg(1, "assistant", None),          # exact repeat of message 1
    ]
    parts = [part(4, "p4")] + [part(5, f"p5-{i}", ordinal=i, ptype="tool_use", call=f"c{i}") for i in range(17)]
    parts += [part(6, None), part(None, "orphan-part")]
    return store_of(spark, messages, parts)


def ids(df, col="message_id"):
    return sorted(r[col] for r in df.select(col).collect())


def test_class_a_rules(shapes):
    assert ids(A.class_a(shapes.messages, shapes.parts)) == [1, 2, 3, 6]


def test_class_b_rules(shapes):
    assert ids(A.class_b(shapes.messages, shapes.parts)) == [4]


def test_tool_only_kept_and_counted(shapes):
    rows = A.tool_only_messages(shapes.messages, shapes.parts).collect()
    assert [(r["message_id"], r["part_count"]) for r in rows] == [(5, 17)]


def test_zero_length_cleanup_spares_null_and_brackets(shapes):
    kept, removed = RP.purge_zero_length(shapes.messages, shapes.parts)
    assert ids(removed) == [2]
    assert kept.count() + removed.count() == R.distinct_messages(shapes.messages).count()


def test_part_counts_ignore_null_part_id(shapes):
    counts = {r["message_id"]: r["part_count"] for r in A.part_counts(shapes.messages, shapes.parts).collect()}
    assert counts[6] == 0 and counts[5] == 17 and counts[4] == 1 and counts[1] == 0


def test_histogram_counts_null_part_id_rows(shapes):
    rows = A.content_shape_histogram(shapes.messages, shapes.parts).collect()
    got = sorted((r["content_len"], r["parts_count"], r["n"]) for r in rows)
    # '' with no part (2), '' with 17 parts (5), '' with one NULL-id part (6)
    assert got == [(0, 0, 1), (0, 1, 1), (0, 17, 1)]


@pytest.mark.parametrize(
    "agent,keys,expected",
    [
        ("main", ["agent:main:x", "agent:Main2:y", "cron:MAIN", "agent:ops:z", None], [1, 2, 3]),
        ("m_in", ["agent:main", "agent:mxin", "agent:min"], [1, 2]),
        ("x%z", ["agent:xyz", "agent:xz", "agent:zx"], [1, 2]),
        ("o'neil", ["agent:o'neil", "agent:oneil"], [1]),
        ("back\\slash", ["agent:back\\slash", "agent:backslash"], [1]),
        ("élan", ["agent:Élan", "agent:élan"], [2]),
    ],
)
def test_agent_scope_like_semantics(spark, agent, keys, expected):
    convs = [("s1", i + 1, k, T0) for i, k in enumerate(keys)]
    messages = [msg(100 + i, "user", "hi", conv=i + 1) for i in range(len(keys))]
    s = store_of(spark, messages, convs=convs)
    got = sorted(r["conversation_id"] for r in A.scope_by_agent(s.messages, s.conversations, agent).collect())
    assert got == expected


def test_both_scopes_chain(spark):
    convs = [("s1", 1, "agent:main:a", T0), ("s1", 2, "agent:main:b", T0), ("s1", 3, "agent:ops:c", T0)]
    messages = [msg(1, "user", "x", conv=1), msg(2, "user", "x", conv=2), msg(3, "user", "x", conv=3)]
    s = store_of(spark, messages, convs=convs)
    scoped = A.scope_by_conversation(A.scope_by_agent(s.messages, s.conversations, "main"), 2)
    assert ids(scoped) == [2]


def test_orphans_include_null_ids_and_ignore_other_types(spark):
    messages = [msg(1, "user", "x")]
    items = [
        ("s1", 1, 0, "message", 1, None),       # resolves
        ("s1", 1, 1, "message", 99, None),      # dangling
        ("s1", 1, 2, "message", None, None),    # NULL id: reported, never swept
        ("s1", 1, 3, "Message", 98, None),      # other type
        ("s1", 1, 4, "summary", 97, 5),         # other type
        ("s2", 1, 0, "message", 1, None),       # id exists only in another store
    ]
    s = store_of(spark, messages, items=items)
    orphans = sorted((r["store_id"], r["ordinal"]) for r in A.orphan_refs(s.context_items, s.messages).collect())
    assert orphans == [("s1", 1), ("s1", 2), ("s2", 0)]
    kept, removed = RP.purge_orphan_refs(s.context_items, s.messages)
    assert sorted((r["store_id"], r["ordinal"]) for r in removed.collect()) == [("s1", 1), ("s2", 0)]
    assert kept.count() + removed.count() == s.context_items.distinct().count()


def test_repair_cascade_and_laws(spark):
    messages = [msg(1, "assistant", None), msg(2, "assistant", ""), msg(3, "user", "q"), msg(4, "assistant", "")]
    parts = [part(1, None), part(4, "p4", ptype="tool_use", call="c")]
    items = [
        ("s1", 1, 0, "message", 1, None),    # ref to doomed 1
        ("s1", 1, 1, "summary", 1, 7),       # same id, other type: stays
        ("s1", 1, 2, "message", 3, None),
        ("s1", 1, 3, "message", 50, None),   # orphan: swept
        ("s1", 1, 4, "message", None, None), # NULL: stays
    ]
    tables = {
        "store_conversations": _df(spark, "store_conversations", [("s1", 1, "agent:main", T0)]),
        "messages": _df(spark, "messages", messages),
        "message_parts": _df(spark, "message_parts", parts),
        "context_items": _df(spark, "context_items", items),
    }
    doomed = RP.doomed_messages(tables["messages"], tables["message_parts"])
    rep = RP.repair_store(tables, doomed)
    assert ids(rep.removed["messages"]) == [1, 2]
    assert ids(rep.removed["message_parts"]) == [1]
    reasons = sorted((r["ordinal"], r["reason"]) for r in rep.removed["context_items"].collect())
    assert reasons == [(0, "class_a_ref"), (3, "class_c")]
    assert ids(rep.kept["messages"]) == [3, 4]
    for t in ("messages", "message_parts", "context_items"):
        total = rep.kept[t].count() + rep.removed[t].count()
        assert total == tables[t].distinct().count()
    again = RP.repair_store(rep.kept, RP.doomed_messages(rep.kept["messages"], rep.kept["message_parts"]))
    assert all(again.removed[t].count() == 0 for t in again.removed)
    for t in ("messages", "message_parts", "context_items"):
        restored = RP.restore_rows(rep.kept[t], rep.removed[t])
        assert sorted(map(tuple, restored.collect()), key=repr) == sorted(map(tuple, tables[t].distinct().collect()), key=repr)


def test_skip_if_no_empty_leaves_clean_store_untouched(spark):
    messages = [msg(1, "assistant", None, store="dirty"), msg(1, "user", "x", store="clean")]
    items = [("dirty", 1, 0, "message", 77, None), ("clean", 1, 0, "message", 88, None)]
    tables = {
        "store_conversations": _df(spark, "store_conversations", []),
        "messages": _df(spark, "messages", messages),
        "message_parts": _df(spark, "message_parts", []),
        "context_items": _df(spark, "context_items", items),
    }
    doomed = RP.doomed_messages(tables["messages"], tables["message_parts"])
    rep = RP.repair_store(tables, doomed, skip_if_no_empty=True)
    swept = sorted(r["store_id"] for r in rep.removed["context_items"].collect())
    assert swept == ["dirty"]


def test_one_store_never_changes_another(spark):
    base = [msg(1, "assistant", None, store="a"), msg(2, "user", "x", store="a")]
    other = [msg(1, "assistant", "", store="b"), msg(3, "assistant", "[]", store="b")]
    alone = A.empty_messages(_df(spark, "messages", base), _df(spark, "message_parts", []))
    together = A.empty_messages(_df(spark, "messages", base + other), _df(spark, "message_parts", []))
    assert alone.collect() == together.filter(F.col("store_id") == "a").collect()


def test_top_k_ties_and_null_times(spark):
    messages = [
        msg(1, "assistant", "[]", at=T0), msg(2, "assistant", "[]", at=T0), msg(3, "assistant", "[]", at=None),
        msg(4, "assistant", "[]", at=T0 - dt.timedelta(days=1)),
    ]
    parts = [part(i, f"p{i}") for i in (1, 2, 3, 4)]
    top = A.suspect_messages(_df(spark, "messages", messages), _df(spark, "message_parts", parts), limit=2)
    assert ids(top) == [1, 2]
    top3 = A.suspect_messages(_df(spark, "messages", messages), _df(spark, "message_parts", parts), limit=3)
    assert ids(top3) == [1, 2, 4]


def test_empty_sample_remaining(spark):
    messages = [msg(i, "assistant", None if i % 2 else "") for i in range(1, 14)]
    rows = A.empty_sample(_df(spark, "messages", messages), _df(spark, "message_parts", []), k=10).collect()
    assert len(rows) == 10 and {r["remaining"] for r in rows} == {3}
    assert {r["content"] for r in rows} == {"NULL", ""}


def test_integrity_reports_every_check_for_every_store(spark):
    s = store_of(spark, [msg(1, "user", "x"), msg(1, "user", "x")], convs=[("s1", 1, "k", T0)])
    rows = A.integrity_report(s).collect()
    assert len(rows) == len(A.INTEGRITY_CHECKS)
    got = {(r["table_name"], r["check_name"]): r["violations"] for r in rows}
    assert got[("messages", "duplicate_key")] == 1
    assert sum(got.values()) == 1


def test_integrity_counts_each_kind_of_violation(spark):
    """Made-up rows with one violation of the first check, two of the second and so on."""
    s = store_of(
        spark,
        [msg(1, "user", "x")] * 3 + [msg(50 + i, "user", "x", conv=99) for i in range(3)],
        parts=[part(1, None, ordinal=i) for i in range(4)] + [part(None, f"n{i}") for i in range(5)] + [part(70 + i, f"d{i}") for i in range(6)],
        items=[("s1", 1, i, "message", None, None) for i in range(7)]
        + [("s1", 1, i, "message", 80 + i, None) for i in range(8)]
        + [("s1", 1, i, "summary", None, 90 + i) for i in range(9)],
        convs=[("s1", 1, "k", T0)] * 2,
        summaries=[("s1", 1, 1, "leaf", "x", T0)] * 11,
        links=[("s1", 1, 60 + i) for i in range(11)],
    )
    got = {(r["table_name"], r["check_name"]): r["violations"] for r in A.integrity_report(s).collect()}
    assert got == {check: i + 1 for i, check in enumerate(A.INTEGRITY_CHECKS)}


def test_wait_curve_keeps_unanswered_calls_at_risk_until_their_conversation_ends(spark):
    # Made-up calls: 'a' is answered after a minute, 'c' after four, 'b' never, in a conversation that ends two minutes later.
    messages = [msg(1, "assistant", "x"), msg(2, "tool", "x"), msg(5, "tool", "x"), msg(11, "assistant", "x", conv=2), msg(13, "user", "x", conv=2)]
    parts = [
        part(1, "p1", ptype="tool_use", call="a"), part(2, "p2", ptype="tool_result", call="a"),
        part(1, "p3", ptype="tool_use", call="c"), part(5, "p4", ptype="tool_result", call="c"),
        part(11, "p5", ptype="tool_use", call="b"),
    ]
    store = store_of(spark, messages * 2, parts * 2)
    curve = H.tool_wait_curve(store.messages, store.parts, store.conversations).orderBy("waited_s").collect()
    assert [(r["agent"], r["waited_s"], r["at_risk"], r["answered"]) for r in curve] == [(None, 60, 3, 1), (None, 240, 1, 1)]
    assert [r["still_waiting"] for r in curve] == pytest.approx([2 / 3, 0])
