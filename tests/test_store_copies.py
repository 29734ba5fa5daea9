"""Whole stores written anew: recovered content and merged stores."""

from storewarden.operators import merging as M
from storewarden.operators import recovery as RC
from storewarden.plans import stores as jobs
from storewarden.sources.tables import SCHEMAS, load_store

from .conftest import data


def test_recovering_twice_changes_nothing_more(spark):
    store = load_store(spark, data("odd"))
    recovered = RC.lost_content(store.messages, store.parts)
    whole = RC.with_recovered_content(store.messages, recovered).cache()
    assert recovered.count() > 0 and whole.count() == store.messages.distinct().count()
    assert whole.exceptAll(store.messages.distinct()).count() == recovered.count()
    assert RC.lost_content(whole, store.parts).count() == 0


def test_recovered_text_keeps_the_order_of_parts(spark):
    message = [("s", 1, 1, "assistant", 0, "[]", None), ("s", 2, 1, "assistant", 1, "", None), ("s", 3, 1, "user", 2, "", None)]
    part = [(None, 1, 1, "text", "last", None), ("b", 1, 1, "text", "second", None), ("z", 1, 0, "text", " first ", None), ("z", 1, 0, "text", " first ", None)]
    part += [("a", 1, 0, "tool_use", "no", "t"), ("a", 2, 0, "text", "[]", None), ("a", 3, 0, "text", "user", None)]
    found = RC.lost_content(
        spark.createDataFrame(message, SCHEMAS["messages"]), spark.createDataFrame([("s", *p) for p in part], SCHEMAS["message_parts"])
    ).collect()
    assert [(r["message_id"], r["old_content"], r["new_content"]) for r in found] == [(1, "[]", " first \nsecond\nlast")]


def test_mapping_ids_back_gives_the_input(spark):
    tables = load_store(spark, data("odd")).tables()
    mapping = jobs.merge_stores(spark, data("odd")).cache()
    ids = mapping.collect()
    assert len({(r["kind"], r["new_id"]) for r in ids}) == len({(r["kind"], r["store_id"], r["old_id"]) for r in ids}) == len(ids) == M.held_ids(tables).count()
    assert min(r["new_id"] for r in ids) > 0
    old = {(r["kind"], r["new_id"]): (r["store_id"], r["old_id"]) for r in ids}
    for name, df in tables.items():
        columns = {c: c[:-3] for c in df.columns if c in ("conversation_id", "message_id", "summary_id")}
        back = []
        for row in M.merged(df, mapping).collect():
            named = {c: old[kind, row[c]] for c, kind in columns.items() if row[c] is not None}
            stores = {s for s, _ in named.values()}
            assert len(stores) <= 1 and row["store_id"] == M.MERGED
            # A part of no message has lost its store.
            back.append(repr([stores.pop() if c == "store_id" and stores else None if c == "store_id" else named[c][1] if c in named else row[c] for c in df.columns]))
        rows = df.distinct().collect()
        nameless = lambda r: all(r[c] is None for c in columns)
        assert sorted(back) == sorted(repr([None if c == "store_id" and nameless(r) else r[c] for c in df.columns]) for r in rows)


def test_neighbouring_ids_are_numbered_together(spark):
    near = [("message", store, i) for store in ("s", "t") for i in range(1, 3000)]
    far = [("message", "s", i) for i in (-(2**63), -1, 0, 2**63 - 1)] + [("summary", "s", 1)]
    found = M.numbered(spark.createDataFrame(near + far, "kind string, store_id string, old_id long").repartition(7)).collect()
    new = {(r["kind"], r["store_id"], r["old_id"]): r["new_id"] for r in found}
    assert len(found) == len(new) == len(near + far) and min(new.values()) > 0
    assert len({(kind, n) for (kind, _, _), n in new.items()}) == len(new)
    assert len({new[k] - k[2] for k in near}) == 2
