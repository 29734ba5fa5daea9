"""Streams equal their batch counterparts, survive restarts and treat late rows as documented."""

import datetime as dt
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from storewarden.plans import gateway as GJ
from storewarden.plans import responses as RJ
from storewarden.plans import streams as ST
from storewarden.sources.tables import SCHEMAS, read_table

from .conftest import data
from .oracle import duck_rows, spark_rows


@pytest.fixture(scope="module")
def live_root(spark):
    """A folder of table folders that the test can append new files to."""
    root = tempfile.mkdtemp(prefix="live-")
    for t in ("messages", "message_parts", "store_conversations", "gateway_logs", "log_signatures", "provider_responses"):
        read_table(spark, data("sf0.01"), t).write.parquet(f"{root}/{t}.parquet")
    return root


def _append(spark, root, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_alerts_restart_and_late_rows(spark, live_root):
    out = tempfile.mkdtemp(prefix="alerts-")
    first = ST.empty_turn_alerts(spark, live_root, out).count()
    assert first > 0
    again = ST.empty_turn_alerts(spark, live_root, out)
    assert again.count() == first
    # Made-up rows for the test: a late blank message and a repeat of an alerted one.
    alerted = again.orderBy("store_id", "message_id").first()
    late = ("st-late", 1, 1, "assistant", 0, None, dt.datetime(2020, 1, 1))
    repeat = (alerted["store_id"], alerted["message_id"], alerted["conversation_id"], "assistant", 0, "", alerted["created_at"])
    _append(spark, live_root, "messages", [late, repeat])
    after = ST.empty_turn_alerts(spark, live_root, out)
    assert after.count() == first + 1
    assert after.filter(F.col("store_id") == "st-late").count() == 1


def test_turn_metric_ignores_rows_behind_the_watermark(spark, live_root):
    out = tempfile.mkdtemp(prefix="metric-")
    before = spark_rows(ST.filtered_turn_metric(spark, live_root, out))
    assert before
    # Made-up late row for the test, hours behind the watermark.
    _append(spark, live_root, "messages", [("st-late", 2, 2, "assistant", 0, "", dt.datetime(2026, 1, 5, 0, 30))])
    after = spark_rows(ST.filtered_turn_metric(spark, live_root, out))
    assert after == before


def test_overdue_calls_wait_for_their_time_and_alert_once(spark):
    root, out = tempfile.mkdtemp(prefix="calls-"), tempfile.mkdtemp(prefix="overdue-")
    noon = dt.datetime(2026, 1, 5, 12)

    def turn(message_id, minutes, conversation_id=1):
        return ("st", message_id, conversation_id, "assistant", message_id, "x", noon + dt.timedelta(minutes=minutes))

    def part(message_id, kind, call):
        return {"store_id": "st", "part_id": f"p{message_id}", "message_id": message_id, "ordinal": 0, "part_type": kind, "tool_call_id": call}

    # Made-up calls for the test: a result exactly in time, one a second late, one in another conversation, one before its call.
    turns = [turn(1, 0), turn(2, 10), turn(3, 0), turn(4, 10 + 1 / 60), turn(5, 0), turn(6, 1, 2), turn(7, 0), turn(8, -10), turn(9, 60)]
    parts = [
        part(1, "tool_use", "a"), part(2, "tool_result", "a"), part(3, "tool_use", "b"), part(4, "tool_result", "b"),
        part(5, "tool_use", "c"), part(6, "tool_result", "c"), part(7, "tool_use", "d"), part(8, "tool_result", "d"),
        part(9, "tool_use", "e"), part(10, "tool_result", "e"), part(11, "tool_use", "f"),
    ]
    spark.createDataFrame(parts * 2, SCHEMAS["message_parts"]).write.parquet(f"{root}/message_parts.parquet")
    _append(spark, root, "messages", turns * 2)

    def calls(df):
        return sorted(r["tool_call_id"] for r in df.collect())

    assert calls(ST.overdue_tool_calls(spark, root, out)) == ["b", "c", "e"]
    assert calls(spark.read.parquet(f"{out}/sink")) == ["b", "c"]
    # The waiting call gets its result in time, and a later message ends the wait of the next one.
    _append(spark, root, "messages", [turn(10, 65), turn(11, 66), turn(12, 120)])
    assert calls(ST.overdue_tool_calls(spark, root, out)) == ["b", "c", "f"]
    assert calls(spark.read.parquet(f"{out}/sink")) == ["b", "c", "f"]


def test_bursts_stream_equals_batch(spark):
    root = data("sf0.01")
    assert spark_rows(ST.error_burst_stream(spark, root)) == spark_rows(GJ.error_bursts(spark, root))


def test_ingest_restart_keeps_one_row_per_log_id(spark, live_root):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ST.ingest_gateway_logs(spark, live_root, out)
    n = first.count()
    assert n == first.select("log_id").distinct().count()
    # Made-up re-shipped copy of an ingested record for the test.
    row = read_table(spark, live_root, "gateway_logs").orderBy("log_id").first()
    _append(spark, live_root, "gateway_logs", [tuple(row)])
    second = ST.ingest_gateway_logs(spark, live_root, out)
    assert second.count() == n == second.select("log_id").distinct().count()


def test_auth_stream_equals_batch(spark):
    root = data("sf0.01")
    stream = ST.auth_error_stream(spark, root).select("response_id", "strict", "deep")
    batch = RJ.classify_provider_responses(spark, root).filter("deep").select("response_id", "strict", "deep")
    assert spark_rows(stream) == spark_rows(batch)


@pytest.fixture(scope="module")
def wide_signature_root(spark):
    """The sf0.01 logs with a large signature table.

    The real signatures are kept, one of them gains a second needle, and
    2,000 made-up needles that occur in no line are added.
    """
    root = tempfile.mkdtemp(prefix="wide-signatures-")
    read_table(spark, data("sf0.01"), "gateway_logs").write.parquet(f"{root}/gateway_logs.parquet")
    sigs = read_table(spark, data("sf0.01"), "log_signatures")
    first = sigs.orderBy("signature").first()
    extra = [(first["signature"], first["needle"][: max(1, len(first["needle"]) // 2)], first["category"])]
    extra += [(f"filler_{i:04d}", f"~never-seen-needle-{i:04d}~", "other") for i in range(2000)]
    sigs.unionByName(spark.createDataFrame(extra, SCHEMAS["log_signatures"])).write.parquet(
        f"{root}/log_signatures.parquet"
    )
    return root


def test_streams_with_a_large_signature_table_equal_batch(spark, wide_signature_root):
    root = wide_signature_root
    bursts = spark_rows(ST.error_burst_stream(spark, root))
    assert bursts and bursts == spark_rows(GJ.error_bursts(spark, root))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("gateway_logs", "log_signatures"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet/*.parquet'")
    counts = spark_rows(ST.signature_counts_stream(spark, root))
    assert counts and counts == duck_rows(con, ST.SIGNATURE_COUNTS_STREAM_SQL)
    labelled = {r["log_id"]: r["signatures"] for r in ST.ingest_gateway_logs(spark, root).collect()}
    matches = {}
    for r in GJ.match_signatures(spark, root).collect():
        matches.setdefault(r["log_id"], set()).add(r["signature"])
    assert labelled == {i: sorted(matches.get(i, ())) for i in labelled} and matches


def test_ingested_fields_equal_the_parsed_lines(spark):
    root = data("sf0.01")
    fields = ["log_id", "level", "channel", "message"]
    assert spark_rows(ST.ingest_gateway_logs(spark, root).select(*fields)) == spark_rows(GJ.parse_log_lines(spark, root).select(*fields))


def test_bursts_at_exact_gaps_are_emitted_once_and_survive_a_restart(spark):
    root, out = tempfile.mkdtemp(prefix="bursts-"), tempfile.mkdtemp(prefix="bursts-out-")
    start = dt.datetime(2026, 4, 1)
    ids = iter(range(1000))

    def ship(minutes):
        # Made-up log lines for the test.
        rows = [(next(ids), "h", "a", ts := start + dt.timedelta(minutes=m), ts, "pairing required") for m in minutes]
        _append(spark, root, "gateway_logs", rows)

    spark.createDataFrame([("pairing_required", "pairing required", "g")], SCHEMAS["log_signatures"]).write.parquet(f"{root}/log_signatures.parquet")
    ship([0, 5, 10, 15, 30, 31, 32, 600, 601, 604.99, 900, 901, 902])
    first = spark_rows(ST.error_burst_stream(spark, root, out))
    assert first == spark_rows(GJ.error_bursts(spark, root)) and len(first) == 3
    closed = spark.read.parquet(f"{out}/sink").count()
    assert closed == 2
    assert spark_rows(ST.error_burst_stream(spark, root, out)) == first
    # The open burst goes on and closes; nothing closed before is emitted again.
    ship([903, 2000])
    assert spark_rows(ST.error_burst_stream(spark, root, out)) == spark_rows(GJ.error_bursts(spark, root))
    assert spark.read.parquet(f"{out}/sink").count() == 3
