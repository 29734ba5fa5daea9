"""Gateway log jobs against plain-Python readings of the same records."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from storewarden.functions import signatures as S
from storewarden.operators import gateway as G
from storewarden.operators import health as H
from storewarden.sources.tables import SCHEMAS, read_table

from .conftest import data

LINE = re.compile(r"^(\d{2}:\d{2}:\d{2})([+-]\d{2}:\d{2}) +(\S+) +([^\s\[]+)\[([^\]]*)\]: (.*)$", re.S)


def read_line(line):
    out = dict.fromkeys(
        ["clock", "utc_offset", "level", "channel", "account", "message", "close_code", "cause", "duration_ms", "handshake_ms"]
    )
    m = LINE.match(line)
    doc = None
    if not m:
        try:
            doc = json.loads(line, parse_constant=lambda t: (_ for _ in ()).throw(ValueError(t)))
        except ValueError:
            doc = None
    if m:
        out.update(clock=m[1], utc_offset=m[2], level=m[3].lower(), channel=m[4], account=m[5], message=m[6])
    elif isinstance(doc, dict):
        def s(k):
            return doc.get(k) if isinstance(doc.get(k), str) else None

        def i(k):
            v = doc.get(k)
            return v if isinstance(v, int) and not isinstance(v, bool) else None

        out.update(clock=s("time"), level=s("level") and s("level").lower(), cause=s("cause"),
                   duration_ms=i("durationMs"), handshake_ms=i("handshakeMs"))
    else:
        out["message"] = line
    code = re.search(r"gateway closed \((-?\d+)", line)
    if code:
        out["close_code"] = int(code[1])
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_parse_log_lines(spark, dataset):
    logs = read_table(spark, data(dataset), "gateway_logs")
    got = {r["log_id"]: r.asDict() for r in G.parse_log_lines(logs).collect()}
    lines = {r["log_id"]: r["line"] for r in logs.select("log_id", "line").collect()}
    assert len(got) == len(lines)
    for log_id, line in lines.items():
        want = read_line(line)
        have = {k: v for k, v in got[log_id].items() if k != "log_id"}
        assert have == want, line[:200]


def test_lines_that_only_look_like_json(spark):
    # Made-up log lines for the test.
    lines = ['{"level":"error"} and more text', '{"level":"Error","time":"1"}', '{"level":"a","level":"b"}', "[" * 100_000, '{"cause":"x"}] x', "{}", ""]
    logs = spark.createDataFrame([(i, "h", "a", None, None, ln) for i, ln in enumerate(lines)], SCHEMAS["gateway_logs"])
    got = {r["log_id"]: (r["level"], r["message"]) for r in G.parse_log_lines(logs).collect()}
    # An object that repeats a name is no readable JSON, so its line stays as it is.
    assert got == {i: (None, ln) for i, ln in enumerate(lines)} | {1: ("error", None), 5: (None, None)}


def test_matches_of_short_and_empty_needles(spark):
    # Made-up log lines and needles for the test, with needles of length 0 to 4.
    lines = [(1, "ab"), (2, "xaby"), (3, "b"), (4, ""), (5, None), (6, "abcd abcd"), (7, "zzz")]
    logs = spark.createDataFrame(lines, "log_id long, line string")
    needles = [("empty", ""), ("one", "b"), ("two", "ab"), ("three", "abc"), ("four", "bcd ")]
    sigs = spark.createDataFrame([(s, n, "c") for s, n in needles], "signature string, needle string, category string")
    got = sorted(map(tuple, S.signature_matches(logs, sigs, ["log_id"]).collect()))
    assert got == sorted((i, s, "c") for i, line in lines for s, n in needles if line is not None and n in line)


def test_needle_case_and_multiline(spark):
    # Made-up log lines for the test.
    rows = [(1, "h", "a", None, None, "x\nERR_MODULE_NOT_FOUND y"), (2, "h", "a", None, None, "err_module_not_found")]
    logs = spark.createDataFrame([(i, h, a, t, t, ln) for i, h, a, t, _, ln in rows], SCHEMAS["gateway_logs"])
    sigs = spark.createDataFrame([("module_missing", "ERR_MODULE_NOT_FOUND", "channel")], SCHEMAS["log_signatures"])
    assert [tuple(r) for r in G.match_signatures(logs, sigs).collect()] == [(1, "module_missing", "channel")]


def _within_rank(values, got, q):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, math.floor(0.01 * n))
    allowed = {values[r - 1] for r in range(max(1, exact - slack), min(n, exact + slack) + 1)}
    return got in allowed


def test_handshake_quantiles_within_rank_tolerance(spark):
    logs = read_table(spark, data("sf0.01"), "gateway_logs")
    rows = G.handshake_latency_quantiles(logs).collect()
    assert rows
    recs = {}
    for r in logs.select("log_id", "host", "line").dropDuplicates(["log_id"]).collect():
        p = read_line(r["line"])
        if p["cause"] == "handshake-timeout" and p["handshake_ms"] is not None and p["duration_ms"] is not None:
            recs.setdefault(r["host"], []).append((p["handshake_ms"], p["duration_ms"]))
    for r in rows:
        vals = recs[r["host"]]
        assert r["n"] == len(vals)
        hs, du = [v[0] for v in vals], [v[1] for v in vals]
        assert _within_rank(hs, r["handshake_p50"], 0.5) and _within_rank(hs, r["handshake_p99"], 0.99)
        assert _within_rank(du, r["duration_p50"], 0.5) and _within_rank(du, r["duration_p99"], 0.99)


def test_token_quantiles_within_rank_tolerance(spark):
    m = read_table(spark, data("sf0.01"), "messages")
    c = read_table(spark, data("sf0.01"), "store_conversations")
    per_conv = H.with_agent(H.conversation_tokens(m), c).collect()
    by_agent = {}
    for r in per_conv:
        by_agent.setdefault(r["agent"], []).append(r["est_tokens"])
    rows = H.conversation_token_quantiles(m, c).collect()
    assert len(rows) == len(by_agent)
    for r in rows:
        vals = by_agent[r["agent"]]
        assert r["conversations"] == len(vals)
        assert _within_rank(vals, r["p50"], 0.5) and _within_rank(vals, r["p95"], 0.95)


def test_late_records_and_bursts_consistent(spark):
    logs = read_table(spark, data("sf0.01"), "gateway_logs")
    late = G.late_log_records(logs)
    assert late.count() > 0 and late.filter(F.col("delay_seconds") < 3600).count() == 0
    bursts = G.error_bursts(logs, read_table(spark, data("sf0.01"), "log_signatures"))
    assert bursts.filter((F.col("n") < 3) | (F.col("first_ts") > F.col("last_ts"))).count() == 0


def _brute_bursts(matches, gap_seconds, min_count):
    """Bursts by a plain scan over each (agent, signature) in time order."""
    out = []
    by_key = {}
    for agent, sig, ts in matches:
        by_key.setdefault((agent, sig), []).append(ts)
    for (agent, sig), times in by_key.items():
        times.sort()
        start = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or (times[i] - times[i - 1]).total_seconds() >= gap_seconds:
                if i - start >= min_count:
                    out.append((agent, sig, times[start], times[i - 1], i - start))
                start = i
    return sorted(out)


def test_bursts_match_a_plain_scan_across_chunks_ties_and_exact_gaps(spark):
    import datetime as dt

    # Made-up log lines for the test: one agent floods a signature every 30 seconds for an
    # hour (many one-minute chunks), with repeated timestamps, gaps of exactly five minutes
    # (which split a burst) and gaps just under five minutes (which do not).
    base = dt.datetime(2026, 4, 1, 0, 0, 0)
    times = [base + dt.timedelta(seconds=30 * i) for i in range(120)]
    times += [times[10], times[10], times[50]]
    after = times[119] + dt.timedelta(minutes=5)
    times += [after, after + dt.timedelta(minutes=4, seconds=59), after + dt.timedelta(minutes=9, seconds=58)]
    times += [after + dt.timedelta(minutes=30 + 5 * i) for i in range(4)]
    rows, matches, log_id = [], [], 0
    for agent, needle, sig, ts_list in [
        ("a", "pairing required", "pairing_required", times),
        ("b", "pairing required", "pairing_required", times[::7]),
        ("a", "token mismatch", "token_mismatch", times[::2]),
    ]:
        for ts in ts_list:
            log_id += 1
            rows.append((log_id, "h", agent, ts, ts, f"x {needle} y"))
            matches.append((agent, sig, ts))
    logs = spark.createDataFrame(rows, SCHEMAS["gateway_logs"])
    sigs = spark.createDataFrame(
        [("pairing_required", "pairing required", "gateway"), ("token_mismatch", "token mismatch", "cli")],
        SCHEMAS["log_signatures"],
    )
    got = sorted(tuple(r) for r in G.error_bursts(logs, sigs).collect())
    assert got == _brute_bursts(matches, 300, 3)
    assert len(got) >= 3


def test_compaction_failures_take_the_latest_answer_of_their_agent(spark):
    import datetime as dt

    # Made-up log lines and provider answers for the test.
    at = lambda m: dt.datetime(2026, 4, 1, 12, 0) + dt.timedelta(minutes=m)
    sigs = spark.createDataFrame([("compaction_auth", "auth down", "c"), ("other", "x", "c")], SCHEMAS["log_signatures"])
    logs = [(1, "a", at(0)), (2, "a", at(10)), (2, "a", at(10)), (3, "a", at(500)), (4, "b", at(10)), (5, None, at(10)), (6, "a", None), (7, "c", at(5))]
    rows = [(i, "h", agent, ts, ts, "x auth\ndown" if i == 9 else "x auth down") for i, agent, ts in logs] + [(8, "h", "a", at(1), at(1), "x")]
    answers = [
        (1, "a", at(1), '{"status":401}'), (2, "a", at(10), '{"status":200,"message":"ok"}'), (3, "a", at(10), '{"status":401}'),
        (4, "a", at(499), '{"status":200}'), (5, "b", at(11), '{"status":200}'), (6, "c", at(5), None),
    ]
    responses = spark.createDataFrame([(i, a, "p", ts, body) for i, a, ts, body in answers], SCHEMAS["provider_responses"])
    got = G.compaction_failure_causes(spark.createDataFrame(rows, SCHEMAS["gateway_logs"]), sigs, responses).collect()
    assert sorted((r["log_id"], r["response_id"], r["cause"]) for r in got) == [
        (1, None, "unknown"), (2, 3, "auth_error"), (3, 4, "false_alarm"), (4, None, "unknown"),
        (5, None, "unknown"), (6, None, "unknown"), (7, 6, "other_failure"),
    ]
