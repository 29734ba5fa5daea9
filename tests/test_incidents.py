"""Crashes, new signatures and restored content, on small invented records and against laws that any result must keep."""

import datetime
import re
from collections import Counter

from storewarden.operators import incidents as I
from storewarden.operators import triage as T
from storewarden.plans import incidents as jobs
from storewarden.sources.tables import SCHEMAS

from .conftest import data
from .oracle import duck, duck_rows, spark_rows

START = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)


def at(seconds):
    return START + datetime.timedelta(seconds=seconds)


def test_crashes_are_traced_back_and_forth(spark):
    signatures = spark.createDataFrame([("undefined_property", "boom", "c"), ("auth", "auth", "c"), ("net", "net", "c")], SCHEMAS["log_signatures"])
    lines = [
        (1, "a", 0, "net"), (2, "a", 1, "auth"), (3, "a", 2, "net again"), (4, "a", 301, "boom"), (5, "a", 303, "boom net"), (6, "b", 301, "auth"),
        (7, None, 303, "boom"), (8, "a", None, "boom"), (9, "a", 303, "auth"), (10, "c", 900, "boom"),
    ]
    logs = spark.createDataFrame([(i, "h", agent, ts if ts is None else at(ts), START, line) for i, agent, ts, line in lines], SCHEMAS["gateway_logs"])
    conversations = spark.createDataFrame([("s", i, f"agent:{a}:x", START) for i, a in enumerate("abc")], SCHEMAS["store_conversations"])
    messages = [(1, 0, 302, ""), (2, 0, 303, ""), (3, 0, 304, ""), (4, 0, 304, None), (5, 1, 302, ""), (6, 2, 960, ""), (7, 2, 959, ""), (8, 2, 901, "")]
    messages = spark.createDataFrame([("s", i, c, "assistant", i, text, at(ts)) for i, c, ts, text in messages], SCHEMAS["messages"])
    parts = spark.createDataFrame([("s", None, 8, 0, "text", None, None)], SCHEMAS["message_parts"])
    traced = I.trace_crashes(logs.union(logs), signatures, messages.union(messages), parts, conversations).collect()
    found = {r["log_id"]: (r["lead_up"], r["message_id"]) for r in traced}
    assert len(traced) == len(found)
    # Crash 4 sees the last five minutes only; of two crashes at once the later record wrote the messages.
    assert found == {4: (["auth", "net"], 1), 5: (["auth", "net"], 2), 7: ([], None), 8: ([], None), 10: ([], 7)}


def test_traces_match_reference_sql_where_the_logs_hold_crashes(spark):
    traced = spark_rows(jobs.trace_crashes(spark, data("sf0.1")))
    assert traced and traced == duck_rows(duck(data("sf0.1")), jobs.TRACE_CRASHES_SQL)


def test_proposed_needles_find_all_their_lines(spark):
    root = data("sf0.1")
    logs = {r["log_id"]: r["line"] for r in jobs.read_table(spark, root, "gateway_logs").select("log_id", "line").collect()}
    records = T.G.unknown_error_records(*(jobs.read_table(spark, root, t) for t in ("gateway_logs", "log_signatures"))).collect()
    messages = [r["message"] for r in records]
    places = Counter(p for m in messages for p in enumerate(m.split(" ")))
    fixed = {p for p, n in places.items() if n >= max(5, len(messages) / 100) and p[1] not in ("", "*")}
    template = lambda m: re.sub(r"\*( \*)+", "*", " ".join(w if (i, w) in fixed else "*" for i, w in enumerate(m.split(" "))))
    expected = {t: n for t, n in Counter(map(template, messages)).items() if n >= 5 and t != "*"}
    found = jobs.propose_signatures(spark, root).collect()
    assert expected and {r["template"]: r["n"] for r in found} == expected
    for r in found:
        needles = [x.strip() for x in re.split(r"(?:^| )\*(?= |$)", r["template"])]
        assert r["needle"] == max(needles, key=len)
        assert r["elsewhere"] == sum(r["needle"] in line for line in logs.values()) - r["n"] >= 0


def test_timeout_rates_fit_best_without_falling(spark):
    root = data("sf0.1")
    con = duck(root)
    observed = con.sql(
        """
        WITH c AS (SELECT DISTINCT store_id, conversation_id, regexp_extract(session_key, '^agent:([^:]*)', 1) AS agent
                   FROM store_conversations WHERE starts_with(session_key, 'agent:')),
        m AS (SELECT DISTINCT * FROM messages WHERE created_at IS NOT NULL),
        h AS (SELECT store_id, conversation_id, date_trunc('hour', created_at) AS hour, sum(ceil(coalesce(length(content), 0) / 4)) AS tokens FROM m GROUP BY ALL),
        s AS (SELECT *, sum(tokens) OVER (PARTITION BY store_id, conversation_id ORDER BY hour) AS size FROM h),
        f AS (SELECT DISTINCT agent, date_trunc('hour', ts) AS hour FROM gateway_logs
              WHERE contains(line, (SELECT needle FROM log_signatures WHERE signature = 'summary_timeout')))
        SELECT max(size)::BIGINT AS size, (agent, hour) IN (SELECT (agent, hour) FROM f WHERE agent IS NOT NULL AND hour IS NOT NULL) AS failed
        FROM s JOIN c USING (store_id, conversation_id) GROUP BY agent, hour
        """
    ).fetchall()
    blocks = []  # least size, greatest size, observations, timeouts
    for size in sorted({s for s, _ in observed}):
        at_size = [failed for s, failed in observed if s == size]
        blocks.append((size, size, len(at_size), sum(at_size)))
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            high, low = blocks.pop(), blocks.pop()
            blocks.append((low[0], high[1], low[2] + high[2], low[3] + high[3]))
    found = sorted(map(tuple, jobs.timeout_rate_by_size(spark, root).collect()))
    assert len(found) > 1 and found == [(*b, b[3] / b[2]) for b in blocks]


def test_notes_are_scored_where_their_words_are(spark):
    from storewarden.operators import triage as T

    shapes = spark.createDataFrame([("disk full",), ("no match",)], "shape string")
    notes = spark.createDataFrame([("a.md", "disk disk full"), ("b.md", "disk"), ("c.md", "other")], "path string, text string")
    found = T.suggest_notes(shapes, notes)
    assert [(r["shape"], r["rank"], r["path"]) for r in found.orderBy("rank").collect()] == [("disk full", 1, "a.md"), ("disk full", 2, "b.md")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(path" in plan and "hashpartitioning(word" not in plan
